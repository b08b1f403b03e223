"""Replay historical data to a streaming job in batches."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.times import DAY, EPOCH, instant, period_number
from paysieve.sources.tables import AppendTable, Delivery


def replay(
    df: DataFrame, predicates: Sequence[Column], target: AppendTable
) -> Iterator[int]:
    """Append one batch of unmodified rows per predicate, yielding the batch ID after each."""
    for batch_id, predicate in enumerate(predicates):
        target.append(df.filter(predicate), Delivery("replay", batch_id))
        yield batch_id


def split_at(column: str, boundary: Column) -> list[Column]:
    """Return predicates for rows below `boundary` and for the rest. The column must be non-null."""
    return [F.col(column) < boundary, F.col(column) >= boundary]


def split_in_half(df: DataFrame, column: str) -> list[Column]:
    """Return two predicates that split an integer or timestamp column at its approximate median."""
    median = df.agg(
        F.percentile_approx(F.col(column).cast("bigint"), 0.5, 100)
    ).first()[0]
    return split_at(column, F.lit(median or 0).cast(df.schema[column].dataType))


def days(df: DataFrame, column: str) -> list[Column]:
    """Return one predicate per distinct UTC day in a timestamp column, in chronological order."""
    epoch_days = sorted(
        day for (day,) in df.select(period_number(column, DAY)).distinct().collect()
    )
    ts = F.col(column)
    day_starts = (EPOCH + epoch_day * DAY for epoch_day in epoch_days)
    return [(ts >= instant(day)) & (ts < instant(day + DAY)) for day in day_starts]
