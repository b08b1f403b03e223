"""Last-write-wins deduplication and upserts."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_HASH_COLUMN = "_contested"
_SAMPLE_ONE_IN = 64


def latest_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key. Rows with a null key are never deduplicated.

    `order_by` must be unique within a key. Spark ranks rows both before and after the shuffle, so
    even a heavily skewed key shuffles only one row per input partition.
    """
    descending_order = [F.desc(name) for name in order_by]
    key_window = Window.partitionBy(*keys, "_keyless").orderBy(*descending_order)
    return (
        df.withColumn("_keyless", null_key_surrogate(keys, order_by))
        .withColumn("_rank", F.row_number().over(key_window))
        .filter(F.col("_rank") == 1)
        .drop("_keyless", "_rank")
    )


def find_conflict_hashes(
    current: DataFrame, changes: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the hashes of keys that are duplicated in `changes` or present in both tables.

    Only hashes are shuffled. `current` is not shuffled at all if the changes are small enough for
    Spark to broadcast.
    """
    key_hash = _key_hash(keys, order_by).alias(_HASH_COLUMN)
    change_counts = changes.groupBy(key_hash).count()
    shared_hashes = current.select(key_hash).join(
        change_counts.filter("count = 1"), _HASH_COLUMN, "left_semi"
    )
    return shared_hashes.union(change_counts.filter("count > 1").select(_HASH_COLUMN))


def estimate_conflict_count(conflict_hashes: DataFrame) -> int:
    """Estimate the row count of `find_conflict_hashes`, sampling by hash to reduce the shuffle."""
    return (
        _SAMPLE_ONE_IN
        * conflict_hashes.filter(F.col(_HASH_COLUMN) % _SAMPLE_ONE_IN == 0).count()
    )


def split_by_conflict(
    current: DataFrame,
    conflict_hashes: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Split `current` into unaffected rows and rows that a change may replace."""
    is_conflict = (_key_hash(keys, order_by) == F.col(_HASH_COLUMN)) & ~_has_null_key(
        keys
    )
    return _split_by_match(current, conflict_hashes, is_conflict)


def apply_changes(
    current: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    conflict_hashes: DataFrame | None = None,
    known_conflicts: DataFrame | None = None,
) -> DataFrame:
    """Upsert `changes` into `current`, keeping the latest row per key. Changes win ties.

    `current` must have one row per key. If `conflict_hashes` (from `find_conflict_hashes`, with a
    broadcast hint) is given, only rows with those hashes are shuffled. Rows are always ranked by
    their actual keys, so hash collisions are safe. `known_conflicts` holds additional current rows
    already selected by `split_by_conflict`; they are not split again.
    """
    if conflict_hashes is None:
        has_null_key = _has_null_key(keys)
        passthrough = current.filter(has_null_key)
        existing = current.filter(~has_null_key)
        incoming = changes
    else:
        unchanged, existing = split_by_conflict(
            current, conflict_hashes, keys, order_by
        )
        inserts, incoming = _split_by_match(
            changes, conflict_hashes, _key_hash(keys, order_by) == F.col(_HASH_COLUMN)
        )
        passthrough = unchanged.unionByName(inserts)
    if known_conflicts is not None:
        existing = existing.unionByName(known_conflicts.select(*existing.columns))
    candidates = existing.withColumn("_new", F.lit(False)).unionByName(
        incoming.withColumn("_new", F.lit(True))
    )
    return passthrough.unionByName(
        latest_by_key(candidates, keys, [*order_by, "_new"]).drop("_new")
    )


def _split_by_match(
    df: DataFrame, other: DataFrame, condition: Column
) -> tuple[DataFrame, DataFrame]:
    return df.join(other, condition, "left_anti"), df.join(
        other, condition, "left_semi"
    )


def _key_hash(keys: Sequence[str], order_by: Sequence[str]) -> Column:
    """Hash the keys. Rows with a null key also hash their `order_by` columns to avoid skew."""
    return F.xxhash64(*keys, null_key_surrogate(keys, order_by))


def null_key_surrogate(keys: Sequence[str], row_id_columns: Sequence[str]) -> Column:
    """Return an extra grouping key that puts each row with a null key in its own group."""
    return F.when(_has_null_key(keys), F.struct(*row_id_columns))


def _has_null_key(keys: Sequence[str]) -> Column:
    return reduce(or_, (F.col(key).isNull() for key in keys))


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the top `limit` rows per group, ranked in `rank_column` and pruned before the shuffle."""
    group_window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_column, F.row_number().over(group_window)).filter(
        F.col(rank_column) <= limit
    )
