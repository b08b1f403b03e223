"""Small general-purpose column helpers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_evaluated_once(
    df: DataFrame, col_name: str, value: Column
) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    Catalyst inlines a projected expression into every filter it pushes below the projection,
    which would parse a payload once per predicate. A generator blocks that predicate pushdown.
    """
    return df.withColumn(col_name, F.explode(F.array(value)))


def serialize_for_hash(*col_names: str) -> Column:
    """Serialize columns to JSON for hashing, since Spark's multi-column hashes skip nulls."""
    return F.to_json(F.struct(*col_names), {"ignoreNullFields": "false"})


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def aggregate_to_rows(df: DataFrame, aggregates: Sequence[Column]) -> DataFrame:
    """Return one row per struct of global aggregates, even if the input is empty."""
    return df.agg(F.array(*aggregates).alias("results")).select(F.inline("results"))
