"""Deterministic, size-bounded sampling for model training."""

from pyspark.sql import Column, DataFrame


def sample_by_hash(df: DataFrame, row_hash: Column, max_rows: int) -> DataFrame:
    """Return up to `max_rows` rows with the smallest 64-bit hashes.

    A plain top-k would send `max_rows` rows from every partition to a single task. To avoid that,
    rows are first filtered to a hash range expected to contain a small multiple of `max_rows`.
    """
    fraction = min(1.0, (3 * max_rows + 100) / max(df.count(), 1))
    max_hash = int(fraction * 2**64) - 2**63 - 1
    return df.filter(row_hash <= max_hash).orderBy(row_hash).limit(max_rows)
