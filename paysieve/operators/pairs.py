"""A salted join for keys that may be skewed on both sides."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.session import task_count
from paysieve.sources.scratch import broadcast_if_small, materialize

# Each grid cell gets about this many rows from each side, producing about a million pairs.
ROWS_PER_CELL = 1_000


def salted_grid_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    cell_rows: int = ROWS_PER_CELL,
) -> DataFrame:
    """Inner join two DataFrames, distributing the output of each skewed key across many tasks.

    A key's row pairs form a grid. Each side is split into salt buckets in proportion to its size,
    and each row is replicated across the other side's buckets, so every pair is produced in exactly
    one cell. Adaptive query execution cannot do this, as it detects skew from input size rather
    than output size.

    Skewed keys are computed eagerly and materialized for use by both sides. They are identified by
    hash, which affects only how the work is partitioned; rows are joined on the actual keys.
    """
    salt_columns = ["_left_strip", "_right_strip"]
    tagged_keys = left.select(*keys, F.lit(0).alias("_side")).union(
        right.select(*keys, F.lit(1))
    )
    bucket_counts = (
        F.ceil(F.count_if(F.col("_side") == side) / cell_rows) for side in (0, 1)
    )
    key_hash = F.xxhash64(
        *(F.col(key).cast(tagged_keys.schema[key].dataType) for key in keys)
    )
    skewed_keys = tagged_keys.groupBy(key_hash.alias("_hash")).agg(
        F.array(*bucket_counts).alias("_strips")
    )
    skewed_keys = skewed_keys.filter(
        (F.array_max("_strips") > 1) & (F.array_min("_strips") > 0)
    )
    skewed_keys = broadcast_if_small(materialize(skewed_keys))

    def salt_and_replicate(df: DataFrame, side: int) -> DataFrame:
        bucket_count, replica_count = (
            F.coalesce(F.col("_strips")[index], F.lit(1)) for index in (side, 1 - side)
        )
        return (
            df.join(skewed_keys, key_hash == F.col("_hash"), "left")
            .withColumn(
                salt_columns[side], F.pmod(F.xxhash64(*df.columns), bucket_count)
            )
            .withColumn(
                salt_columns[1 - side],
                F.explode(F.sequence(F.lit(0), replica_count - 1)),
            )
            .drop("_hash", "_strips")
            .repartition(task_count(df.sparkSession), *keys, *salt_columns)
        )

    return (
        salt_and_replicate(left, 0)
        .join(salt_and_replicate(right, 1), [*keys, *salt_columns])
        .drop(*salt_columns)
    )
