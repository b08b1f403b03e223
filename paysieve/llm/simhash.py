"""Near-duplicate detection using SimHash fingerprints of word shingles."""

from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.llm.expressions import document_key, text_bytes, unique_column_name
from paysieve.llm.gray_index import DEFAULT_PAGE_SIZE, find_hamming_edges
from paysieve.operators.graphs import connected_components
from paysieve.sources.scratch import broadcast_if_small, materialize

# Matches the seed of Spark's xxhash64, so that fingerprints can be verified in SQL.
_SEED = 42
# Small enough that a batch's per-bit counts fit in uint16.
_SHINGLES_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class SimHashSettings:
    """Settings for SimHash near-duplicate detection.

    Attributes:
        shingle_words: Words per shingle. A shorter text with at least one word is a single shingle.
        max_distance: Maximum Hamming distance between matching fingerprints.
        page_size: Fingerprints per index page. Controls work partitioning, not the result.
    """

    shingle_words: int = 4
    max_distance: int = 4
    page_size: int = DEFAULT_PAGE_SIZE


def find_near_duplicate_groups(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return `doc_id`, `doc_key`, `fingerprint`, `component_id` and `is_first` for each row.

    A group is a connected component of matching fingerprints. `component_id` is its smallest
    `doc_id`, and `is_first` flags that canonical document. Null ids sort last, and `doc_key` breaks
    ties. Duplicate rows get identical results. Null texts and texts without words have
    fingerprint 0, which is matched like any other. Other input columns are ignored.
    """
    doc_fingerprints = materialize(
        docs.select(
            "doc_id",
            document_key().alias("doc_key"),
            fingerprint(settings.shingle_words).alias("fingerprint"),
        )
    )
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "doc_key")
    # Identical fingerprints are combined map-side before the shuffle and indexed only once.
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("rows")
        )
    )
    edges = find_hamming_edges(
        distinct_fingerprints, settings.max_distance, settings.page_size
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    duplicate_fingerprints = materialize(
        distinct_fingerprints.join(components, "fingerprint", "left")
        .filter(F.col("component").isNotNull() | (F.col("rows") > 1))
        .select(
            "fingerprint",
            "first",
            F.coalesce("component", "fingerprint").alias("component"),
        )
    )
    canonical_docs = materialize(
        duplicate_fingerprints.groupBy("component").agg(F.min("first").alias("first"))
    )
    labels = materialize(
        duplicate_fingerprints.drop("first").join(
            broadcast_if_small(canonical_docs), "component"
        )
    )

    canonical_doc = F.coalesce("first", sort_key)
    return doc_fingerprints.join(
        broadcast_if_small(labels), "fingerprint", "left"
    ).select(
        *doc_fingerprints.columns,
        canonical_doc["doc_id"].alias("component_id"),
        (canonical_doc["doc_key"] == F.col("doc_key")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep only the canonical row of each group from `find_near_duplicate_groups`, unchanged.

    If several rows share its `doc_id` and `text`, an arbitrary one is kept.
    """
    key_counts = (
        find_near_duplicate_groups(docs, settings)
        .groupBy("doc_key", "is_first")
        .count()
    )
    duplicates = materialize(
        key_counts.filter(~F.col("is_first") | (F.col("count") > 1))
    )
    key_col = unique_column_name(docs, "doc_key")
    keyed_docs = docs.withColumn(key_col, document_key())

    def select_join_keys(df: DataFrame) -> DataFrame:
        return broadcast_if_small(df.select(F.col("doc_key").alias(key_col)))

    deduplicated = keyed_docs.join(select_join_keys(duplicates), key_col, "left_anti")
    if not (canonical_duplicates := duplicates.filter("is_first")).isEmpty():
        deduplicated = deduplicated.union(
            keyed_docs.join(
                select_join_keys(canonical_duplicates), key_col, "left_semi"
            ).dropDuplicates([key_col])
        )
    return deduplicated.drop(key_col)


def fingerprint(shingle_words: int) -> Column:
    """Compute the 64-bit SimHash of the full `text`.

    Each bit is set if it is set in more than half of the shingle hashes. Words are split on ASCII
    whitespace, and only ASCII letters are lowercased. Each shingle is joined with spaces, hashed
    with XXH64 and weighted by its frequency.
    """

    @F.arrow_udf("bigint")
    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_fingerprint(text.as_py(), shingle_words) for text in texts
        )
        return pa.array(np.frombuffer(packed, ">i8").astype(np.int64))

    return fingerprint_batch(text_bytes())


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    digests = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while packed := b"".join(islice(digests, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(packed, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()
