"""Test SimHash fingerprints and the Gray-order index against brute-force pairwise comparison."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from paysieve.llm import queries
from paysieve.llm.corpus import read_table
from paysieve.llm.gray_index import gray_rank, find_hamming_edges
from paysieve.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)
from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support import create_df, collect_tuples, values


def compute_expected_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bits = np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    return sum(
        1 << bit
        for bit, votes in enumerate(bits.sum(axis=0))
        if 2 * votes > len(hashes)
    )


def find_close_pairs(
    fingerprints: list[int], max_distance: int
) -> list[tuple[int, int]]:
    """Return the index pairs of all fingerprints within the given Hamming distance."""
    bits = np.array([fp % 2**64 for fp in fingerprints], np.uint64)
    return np.argwhere(
        np.triu(np.bitwise_count(bits[:, None] ^ bits) <= max_distance, 1)
    ).tolist()


def compute_component_ids(num_nodes: int, edges) -> list[int]:
    parent = list(range(num_nodes))

    def find(node: int) -> int:
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return [find(node) for node in range(num_nodes)]


def test_gray_rank_inverts_gray_code(spark):
    ranks = [0, 1, 2, 3, 12_345, 2**40 + 7, 2**63 - 1]
    codes = create_df(
        spark, [{"code": rank ^ rank >> 1} for rank in ranks], {"code": "bigint"}
    )
    assert values(codes.select(gray_rank(F.col("code")).alias("rank")), "rank") == ranks


@pytest.mark.parametrize(
    ("distance", "page_size"), [(4, 32_768), (4, 64), (7, 500), (0, 100)]
)
def test_index_components_match_brute_force(spark, distance, page_size):
    rng = random.Random(distance)

    def flip_bits(bits: int, count: int, positions=range(64)) -> int:
        return bits ^ sum(1 << bit for bit in rng.sample(positions, count))

    fingerprints = {0, 1, 2**63, 2**64 - 1}
    for _ in range(700):
        base = rng.getrandbits(64)
        fingerprints |= {base, flip_bits(base, distance + rng.randrange(2))}
    centre = rng.getrandbits(64)
    fingerprints |= {
        flip_bits(centre, rng.randint(1, 9), range(0, 64, 2)) for _ in range(1_200)
    }
    signed = sorted(fp - 2**64 * (fp >> 63) for fp in fingerprints)

    fingerprints_df = create_df(
        spark, [{"fingerprint": fp} for fp in signed], {"fingerprint": "bigint"}
    )
    edges = collect_tuples(find_hamming_edges(fingerprints_df, distance, page_size))
    node_ids = {fp: i for i, fp in enumerate(signed)}
    actual = compute_component_ids(
        len(signed), [(node_ids[a], node_ids[b]) for a, b in edges]
    )
    assert actual == compute_component_ids(
        len(signed), find_close_pairs(signed, distance)
    )


def test_dense_cluster_produces_far_fewer_edges_than_pairs(spark):
    cluster_df = spark.range(2**14).toDF("fingerprint")
    edges = collect_tuples(find_hamming_edges(cluster_df, 4))
    assert set(compute_component_ids(2**14, edges)) == {0}
    assert len(edges) < 20 * 2**14


def test_fingerprints_match_reference_on_edge_cases(spark):
    texts = [
        None,
        "",
        " \n",
        "One",
        "ÉA b\tC",
        "a b c d e",
        "a b c\x0bd e",
        generate_text(40_000),
    ]
    fingerprints = collect_tuples(documents(spark, texts), "doc_id", fingerprint(4))
    assert [bits % 2**64 for _, bits in fingerprints] == [
        compute_expected_fingerprint(text) for text in texts
    ]


def test_corpus_groups_match_brute_force(spark, history_dir):
    ids, texts = zip(
        *collect_tuples(read_table(spark, history_dir, "documents"), "doc_id", "text")
    )
    fingerprints = [compute_expected_fingerprint(text) for text in texts]
    roots = compute_component_ids(len(ids), find_close_pairs(fingerprints, 4))
    expected = [
        (ids[n], f"{fingerprints[n]:016x}", ids[root]) for n, root in enumerate(roots)
    ]
    assert (
        collect_tuples(queries.near_duplicate_components(spark, history_dir))
        == expected
    )


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    first, second, third = (generate_text(3_000, seed) for seed in range(3))
    rows = [
        (7, first),
        (7, first),
        (8, first + " more"),
        (None, first.upper()),
        (None, second),
    ]
    rows += [(7, third), (2, None), (3, "")]
    docs = documents(spark, [{"doc_id": n, "text": text} for n, text in rows])
    docs = with_conflicting_columns(docs)
    groups = collect_tuples(find_near_duplicate_groups(docs), "doc_id", "component_id")
    assert groups == [(None, None), (None, 7), (2, 2), (3, 2), *[(7, 7)] * 3, (8, 7)]

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert set(values(deduplicated_df, "doc_key")) == {"theirs"}
    assert collect_tuples(deduplicated_df, "doc_id", "text") == [
        (None, second),
        (2, None),
        *sorted([(7, first), (7, third)]),
    ]


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
