"""Handle data skew from hot keys: keys with too many duplicate rows for a single task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.sources.scratch import broadcast_if_small, materialize

COPIES_PER_TASK = 1_024


def find_hot_keys(df: DataFrame) -> DataFrame:
    """Materialize the `doc_key` values whose row count (`copies`) exceeds `COPIES_PER_TASK`."""
    key_counts_df = df.groupBy("doc_key").agg(F.count("*").alias("copies"))
    return materialize(key_counts_df.filter(F.col("copies") > COPIES_PER_TASK))


def deduplicate_hot_keys(df: DataFrame, hot_keys_df: DataFrame) -> DataFrame:
    """Keep one row per hot key and all other rows. Duplicates are dropped map-side first."""
    if hot_keys_df.isEmpty():
        return df
    keys_df = broadcast_if_small(hot_keys_df.select("doc_key"))
    deduplicated_df = df.join(keys_df, "doc_key", "left_semi").dropDuplicates(
        ["doc_key"]
    )
    return df.join(keys_df, "doc_key", "left_anti").union(deduplicated_df)
