"""A hierarchical index for connecting 64-bit fingerprints within a given Hamming distance.

Fingerprints are sorted by Gray code rank, so neighbours share most of their leading bits.
Consecutive fingerprints are grouped under tree nodes, and consecutive nodes under parent nodes.
Each node stores the bits common to all its descendants that no ancestor already stores. A search
accumulates differing bits as it descends and prunes a subtree once they exceed the threshold (Tang,
Yu, Aref, Malluhi and Ouzzani, "Efficient processing of Hamming-distance-based similarity-search
queries over MapReduce", 2015).

This rarely prunes near the root, so a tighter bound is applied there. Split the bits into a ring of
`distance + 1` blocks. For any two fingerprints within the distance, there is a starting block such
that the first k blocks differ in fewer than k bits, for every k (Qin and Xiao, "Pigeonring", 2018).
With one index per starting block, the tighter bound causes no false negatives.

Spark sorts the fingerprints, splits them into pages of bounded size regardless of skew, and prunes
page pairs using the bits stored at their roots. A task then probes one page's index with the
fingerprints of the other.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from operator import and_, itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.sources.scratch import materialize

DEFAULT_PAGE_SIZE = 1 << 15

_FINGERPRINT_BITS = 64
_FAN_OUT = 4
# Bounds the memory used by a search, even for dense clusters of fingerprints.
_NODE_VISITS_PER_BATCH = 1 << 15

_PAGE_SCHEMA = "turn int, page bigint, ends array<bigint>, mask bigint, codes binary"


@dataclass(frozen=True)
class _BlockRotation:
    """Block layout of a fingerprint. A `code` is a fingerprint rotated to put one block first."""

    distance: int

    @property
    def starts(self) -> list[int]:
        num_blocks = self.distance + 1
        return [_FINGERPRINT_BITS * block // num_blocks for block in range(num_blocks)]

    def tails(self, rotation: int) -> list[int]:
        """Return how many bits follow the first 1, 2, ... blocks after rotating by `rotation`."""
        return sorted(
            ((rotation - start) % _FINGERPRINT_BITS for start in self.starts),
            reverse=True,
        )

    def allows(self, diff_bits: np.ndarray, rotation: int) -> np.ndarray:
        counts = (
            np.bitwise_count(diff_bits >> suffix_length)
            for suffix_length in self.tails(rotation)
        )
        return reduce(and_, (count <= limit for limit, count in enumerate(counts)))


def find_hamming_edges(
    fingerprints_df: DataFrame, distance: int, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Return edges `(a, b)` with the same connected components as all pairs within `distance`.

    The `fingerprint` column must be unique and non-null. Each search returns a spanning forest
    instead of every matching pair, so dense clusters of similar fingerprints produce few edges.
    """
    if not 0 <= distance < _FINGERPRINT_BITS:
        raise ValueError(f"distance must be from 0 to {_FINGERPRINT_BITS - 1}")
    ring = _BlockRotation(distance)
    pages_df = materialize(_build_pages(fingerprints_df, ring, page_size))
    index_df = pages_df.select("turn", "page", "codes")
    queries_df = index_df.toDF("turn", "other", "queries")
    page_pairs_df = _find_candidate_page_pairs(pages_df, ring).join(
        index_df, ["turn", "page"]
    )
    page_pairs_df = page_pairs_df.join(queries_df, ["turn", "other"]).repartition(
        "turn", "page", "other"
    )
    self_pairs_df = index_df.select("turn", "codes", F.col("codes").alias("queries"))
    all_pairs_df = self_pairs_df.unionByName(
        page_pairs_df.select(*self_pairs_df.columns)
    )
    return all_pairs_df.mapInArrow(partial(_search_pages, ring), "a bigint, b bigint")


def gray_rank(code: Column) -> Column:
    """Return the rank of a bit pattern in Gray code order: each bit XORed with all higher bits."""
    shifts = F.lit([1, 2, 4, 8, 16, 32])
    return F.aggregate(
        shifts, code, lambda rank, shift: rank.bitwiseXOR(_shift_right(rank, shift))
    )


def _shift_right(bits: Column, shift: Column) -> Column:
    return F.call_function("shiftrightunsigned", bits, shift)


def _build_pages(
    fingerprints_df: DataFrame, ring: _BlockRotation, page_size: int
) -> DataFrame:
    """Split Gray-ordered codes into pages, each keyed by its first code, with its root `mask`."""
    fingerprint = F.col("fingerprint")
    rotation = F.col("turn")
    code = F.call_function("shiftleft", fingerprint, rotation).bitwiseOR(
        _shift_right(fingerprint, _FINGERPRINT_BITS - rotation)
    )
    return (
        fingerprints_df.select(fingerprint, F.explode(F.lit(ring.starts)).alias("turn"))
        .select(rotation, code.alias("code"), gray_rank(code).alias("rank"))
        .repartitionByRange("turn", "rank")
        .sortWithinPartitions("turn", "rank")
        .drop("rank")
        .mapInArrow(partial(_split_into_pages, ring, page_size), _PAGE_SCHEMA)
    )


def _split_into_pages(
    ring: _BlockRotation, page_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def build_page(rotation: int, codes: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "turn": pa.array([rotation], pa.int32()),
                "page": codes[:1],
                "ends": [np.unique(codes[[0, -1]] >> ring.tails(rotation)[0])],
                "mask": [~np.bitwise_or.reduce(codes ^ codes[0])],
                "codes": [codes.tobytes()],
            }
        )

    chunks = (
        (rotation, batch["code"].to_numpy()[batch["turn"].to_numpy() == rotation])
        for batch in batches
        for rotation in batch["turn"].unique().to_pylist()
    )
    for rotation, rotation_chunks in groupby(chunks, itemgetter(0)):
        buffer = np.zeros(0, np.int64)
        for _, codes in rotation_chunks:
            buffer = np.concatenate([buffer, codes])
            while len(buffer) > page_size:
                yield build_page(rotation, buffer[:page_size])
                buffer = buffer[page_size:]
        yield build_page(rotation, buffer)


def _find_candidate_page_pairs(pages_df: DataFrame, ring: _BlockRotation) -> DataFrame:
    """Return the pairs of distinct pages whose root bits do not rule out a match.

    Matching codes have the same leading block, which sorted pages can share only at their
    boundaries.
    """
    roots_df = pages_df.select("turn", F.explode("ends").alias("block"), "page", "mask")
    pairs_df = roots_df.join(
        roots_df.toDF("turn", "block", "other", "other_mask"), ["turn", "block"]
    )
    common_mask = F.col("mask").bitwiseAND(F.col("other_mask"))
    diff_bits = F.col("page").bitwiseXOR(F.col("other")).bitwiseAND(common_mask)
    suffix_lengths = F.coalesce(
        *(
            F.when(F.col("turn") == rotation, F.lit(ring.tails(rotation)))
            for rotation in ring.starts
        )
    )
    prefix_conditions = (
        F.bit_count(_shift_right(diff_bits, suffix_lengths[limit])) <= limit
        for limit in range(ring.distance + 1)
    )
    is_candidate = reduce(and_, prefix_conditions, F.col("page") < F.col("other"))
    return pairs_df.filter(is_candidate).select("turn", "page", "other").distinct()


def _search_pages(
    ring: _BlockRotation, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in zip(*batch.columns):
            rotation, *pages = (value.as_py() for value in row)
            codes, queries = (np.frombuffer(page, np.uint64) for page in pages)
            edges = _find_spanning_edges(codes, queries, ring, rotation)
            a, b = (
                (edges >> rotation) | (edges << (-rotation % _FINGERPRINT_BITS))
            ).view(np.int64)
            yield pa.record_batch({"a": a, "b": b})


def _find_spanning_edges(
    codes: np.ndarray, queries: np.ndarray, ring: _BlockRotation, rotation: int
) -> np.ndarray:
    """Search the tree over `codes` for all queries and return spanning forest edges.

    The result has two rows: vertices and their component representatives. A query skips subtrees
    that exceed the distance bound or already belong to its component.
    """
    vertices, vertex_ids = np.unique(
        np.concatenate([codes, queries]), return_inverse=True
    )
    code_vertex_ids = vertex_ids[: len(codes)]
    query_vertex_ids = vertex_ids[len(codes) :]
    representatives = np.arange(len(vertices))
    levels = _build_tree_levels(codes)
    node_representatives = _find_common_representatives(code_vertex_ids)

    query_indices = np.arange(len(queries))
    stack = [
        (
            len(levels) - 1,
            query_indices,
            np.zeros_like(query_indices),
            np.zeros_like(queries),
        )
    ]
    while stack:
        height, query, node, diff_bits = stack.pop()
        masks, patterns = levels[height]
        diff_bits = diff_bits | ((queries[query] ^ patterns[node]) & masks[node])
        is_unconnected = (
            node_representatives[height][node]
            != representatives[query_vertex_ids[query]]
        )
        active_visits = np.flatnonzero(
            is_unconnected & ring.allows(diff_bits, rotation)
        )
        if height == 0 and active_visits.size:
            _union_components(
                representatives,
                query_vertex_ids[query[active_visits]],
                code_vertex_ids[node[active_visits]],
            )
            node_representatives = _find_common_representatives(
                representatives[code_vertex_ids]
            )
            continue
        for start in range(0, len(active_visits), _NODE_VISITS_PER_BATCH):
            visits = active_visits[start : start + _NODE_VISITS_PER_BATCH]
            children = (node[visits, None] * _FAN_OUT + np.arange(_FAN_OUT)).ravel()
            child_exists = children < len(node_representatives[height - 1])
            visits = np.repeat(visits, _FAN_OUT)[child_exists]
            stack.append(
                (height - 1, query[visits], children[child_exists], diff_bits[visits])
            )

    non_root_ids = np.flatnonzero(representatives != np.arange(len(vertices)))
    return vertices[np.stack([non_root_ids, representatives[non_root_ids]])]


def _aggregate_tree_levels(values: np.ndarray, reducer: np.ufunc) -> list[np.ndarray]:
    """Aggregate `values` into one value per node at each tree level, from leaves to root."""
    levels = [values]
    while len(levels[-1]) > 1:
        levels.append(
            reducer.reduceat(levels[-1], np.arange(0, len(levels[-1]), _FAN_OUT))
        )
    return levels


def _build_tree_levels(codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Build masks and patterns per level. Each bit goes to the highest node whose codes share it."""
    and_levels = _aggregate_tree_levels(codes, np.bitwise_and)
    or_levels = _aggregate_tree_levels(codes, np.bitwise_or)
    common_masks = [
        ~(and_bits ^ or_bits) for and_bits, or_bits in zip(and_levels, or_levels)
    ]
    parent_masks = [*common_masks[1:], np.zeros(1, np.uint64)]
    masks = [
        mask & ~np.repeat(parent_mask, _FAN_OUT)[: len(mask)]
        for mask, parent_mask in zip(common_masks, parent_masks)
    ]
    return list(zip(masks, and_levels))


def _find_common_representatives(representatives: np.ndarray) -> list[np.ndarray]:
    """Return, per level, the representative shared by each node's codes, or -1 if they differ."""
    bounds = zip(
        _aggregate_tree_levels(representatives, np.minimum),
        _aggregate_tree_levels(representatives, np.maximum),
    )
    return [np.where(min_ids == max_ids, min_ids, -1) for min_ids, max_ids in bounds]


def _union_components(
    representatives: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> None:
    """Union each pair's components in place, mapping every vertex to its component's minimum id."""
    while (is_unmerged := representatives[src] != representatives[dst]).any():
        src = representatives[src[is_unmerged]]
        dst = representatives[dst[is_unmerged]]
        np.minimum.at(representatives, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(
            grandparents := representatives[representatives], representatives
        ):
            representatives[:] = grandparents
