"""Test source mixing against iteratively reallocated targets and the words in the output blocks."""

import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from paysieve.llm import queries
from paysieve.llm.crowds import COPIES_PER_TASK
from paysieve.llm.mixing import (
    MixSettings,
    round_robin_weights,
    mix_sources,
    weights_by_source,
    permute_index,
)
from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support import collect_dicts, collect_tuples, values

SMALL_MIX_SETTINGS = MixSettings(block_words=8, shard_blocks=50)


def compute_expected_targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    capped = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        rate = remaining_budget / sum(
            weights[name] for name in names if name not in capped
        )
        targets = {name: rate * weights[name] for name in names} | capped
        if not (
            over_cap := [name for name in names if targets[name] > 2 * sizes[name]]
        ):
            return targets
        capped |= {name: 2 * sizes[name] for name in over_cap}


def assert_targets_are_met(usage: list[dict]) -> None:
    sizes, sampled_counts = Counter(), Counter()
    for row in usage:
        sizes[row["source"]] += row["size"]
        sampled_counts[row["source"]] += row["taken"]
    targets = compute_expected_targets(sizes)
    for row in usage:
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert abs(sampled_counts[row["source"]] - row["target"]) <= 0.5
        assert 0 <= row["taken"] <= 2 * row["size"]


def test_permute_index_gives_uncorrelated_permutations_per_key(spark):
    count = F.explode(F.lit([1, 2, 7, 500])).alias("count")
    cases = (
        spark.range(2)
        .select("id", count)
        .withColumn("index", F.expr("sequence(0, count - 1)"))
    )
    permuted = F.transform(
        "index", lambda index: permute_index(index, F.col("count"), F.col("id"))
    )
    permutations = collect_tuples(cases, "count", permuted)
    assert all(
        sorted(permutation) == list(range(count)) for count, permutation in permutations
    )
    (_, first), (_, second) = permutations[-2:]
    assert abs(statistics.correlation(first, second)) < 0.15
    assert abs(statistics.correlation(first, range(500))) < 0.15


def test_stored_sources_meet_their_targets(spark, history_dir):
    assert_targets_are_met(collect_dicts(queries.source_mix_usage(spark, history_dir)))


def test_blocks_contain_exactly_the_sampled_words_of_edge_case_documents(spark):
    rng = random.Random(3)
    sources = ["hot"] * 6 + ["Z", "é", "", None]
    sizes = [rng.choice([0, 1, 8, 30]) for _ in range(120)] + [5_000]
    rows = [
        {
            "source": rng.choice(sources),
            "text": "\n ".join(f"{n}:{pos}" for pos in range(size)),
        }
        for n, size in enumerate(sizes)
    ]
    rows += [
        {"source": "wordless"},
        *[{"doc_id": None, "source": "tiny", "text": "None:0"}] * 2,
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    mix = mix_sources(docs, round_robin_weights([5, 2, 1]), SMALL_MIX_SETTINGS)
    usage = collect_dicts(mix.usage())
    blocks = collect_dicts(mix.blocks())
    assert len(usage) == len(rows)
    assert_targets_are_met(usage)

    sampled_counts = Counter()
    packed_counts = Counter()
    partial_blocks = Counter()
    for row in usage:
        sampled_counts[str(row["doc_id"])] += row["taken"]
    for block in blocks:
        word_doc_ids = [word.partition(":")[0] for word in block["text"].split(" ")]
        packed_counts.update(word_doc_ids)
        partial_blocks[block["source"]] += (
            len(word_doc_ids) < SMALL_MIX_SETTINGS.block_words
        )
        assert len(word_doc_ids) == block["n_words"] <= SMALL_MIX_SETTINGS.block_words
        assert set(word_doc_ids) == set(map(str, block["doc_ids"]))
    assert packed_counts == +sampled_counts
    assert max(partial_blocks.values()) <= 2
    assert len({(block["shard"], block["position"]) for block in blocks}) == len(blocks)

    repartitioned_mix = mix_sources(
        docs.repartition(7), round_robin_weights([5, 2, 1]), SMALL_MIX_SETTINGS
    )
    assert collect_dicts(repartitioned_mix.blocks()) == blocks


def test_heavily_duplicated_row_is_fully_mixed_in_batches(spark):
    copies = 2 * COPIES_PER_TASK + 1
    duplicates = [
        {"doc_id": None, "source": "a", "text": text} for text in ("x y z", "")
    ] * copies
    docs = documents(spark, [*duplicates, {"source": "a", "text": "other"}])
    mix = mix_sources(
        docs, weights_by_source({"a": 1}), MixSettings(volume=2, block_words=8)
    )
    assert Counter(values(mix.usage(), "taken")) == {6: copies, 0: copies, 2: 1}
    word_counts = Counter(" ".join(values(mix.blocks(), "text")).split(" "))
    assert word_counts == dict.fromkeys("xyz", 2 * copies) | {"other": 2}
    assert (
        max(values(mix.layout.groupBy("doc_key", "batch").count(), "count"))
        == COPIES_PER_TASK
    )


def test_source_counts_per_shard_have_multinomial_variance(spark):
    docs = documents(
        spark, [{"source": name, "text": generate_text(40_000)} for name in "abc"]
    )
    settings = MixSettings(volume=1 / 3, block_words=8, shard_blocks=50)
    blocks = mix_sources(docs, weights_by_source({"a": 3, "b": 1}), settings).blocks()
    counts = defaultdict(list)
    for name, _, count in collect_tuples(blocks.groupBy("source", "shard").count()):
        counts[name].append(count)
    assert {name: sum(per_shard) for name, per_shard in counts.items()} == {
        "a": 3_750,
        "b": 1_250,
    }
    assert statistics.variance(counts["a"]) == pytest.approx(50 * 0.75 * 0.25, rel=0.4)


@pytest.mark.parametrize("texts", [[], [None, " "]], ids=["no rows", "no words"])
def test_empty_input_produces_no_blocks(spark, texts):
    mix = mix_sources(documents(spark, texts), round_robin_weights([5, 2, 1]))
    assert values(mix.usage(), "taken") == [0] * len(texts)
    assert mix.blocks().collect() == []
