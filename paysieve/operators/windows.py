"""Event-time window aggregations over screened transactions, for both batch and streaming."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.money import finite_or_null
from paysieve.functions.times import interval_text, shift_timestamp
from paysieve.operators.screening import transaction_counts
from paysieve.records import COUNTS_SCHEMA, STATISTICS_SCHEMA
from paysieve.rules import DEFAULT_RULES, Rules

# A stream's watermark starts at 1970, so even its first batch would drop earlier events as late
# (e.g. from a clock reset to 1900). Event times are therefore shifted forward exactly 2000 years
# for windowing. Results are shifted back; only Spark's progress reports show 4024 for 2024.
CLOCK_OFFSET = timedelta(days=730_485)

SESSION_GAP = timedelta(minutes=10)


def compute_window_statistics(
    screened: DataFrame, rules: Rules = DEFAULT_RULES, **extra_aggs: Column
) -> DataFrame:
    """Compute transaction and rejection counts and the sum, mean, min and max amount per non-empty window.

    Every row with an event time is counted, including rejections and duplicates. Null amounts are
    counted but excluded from the amount aggregates. Each of `extra_aggs` is appended as a column.
    """
    measures = [
        *transaction_counts(),
        F.sum("amount").alias("total_amount"),
        F.avg("amount").alias("avg_amount"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    ]
    return aggregate_windows(screened, measures, rules).select(
        *STATISTICS_SCHEMA, *extra_aggs
    )


def compute_clock_guarded_statistics(
    screened: DataFrame, max_clock_skew: timedelta, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute window statistics without letting future-dated events close windows early.

    A row whose event time is more than `max_clock_skew` after its arrival is windowed by arrival
    time instead, and counted in that window's `ahead_count`.
    """
    is_ahead = F.col("event_time") > shift_timestamp("arrived_at", max_clock_skew)
    corrected_time = F.when(is_ahead, F.col("arrived_at")).otherwise(
        F.col("event_time")
    )
    corrected = screened.withColumns(
        {"is_ahead": is_ahead, "event_time": corrected_time}
    )
    return compute_window_statistics(
        corrected, rules, ahead_count=F.count_if("is_ahead")
    )


def aggregate_windows(
    screened: DataFrame,
    measures: Sequence[Column],
    rules: Rules = DEFAULT_RULES,
    keys: Sequence[str] = (),
    slide: timedelta | None = None,
) -> DataFrame:
    """Aggregate per key and epoch-aligned window `[window_start, window_end)`.

    Windows are tumbling unless `slide` is given. In streaming, a window closes once the latest
    event is `rules.delay` past its end, and late rows for closed windows are dropped. Each input
    partition is partially aggregated before the shuffle, so high-volume windows do not cause skew.
    """
    slide = slide or rules.window
    window = F.window(
        "_clock", *map(interval_text, (rules.window, slide, CLOCK_OFFSET % slide))
    )
    aggregated = (
        _with_watermark(screened, rules)
        .groupBy(window.alias("_span"), *keys)
        .agg(*measures)
    )
    return _with_window_bounds(aggregated, "window_start", "window_end")


def build_customer_sessions(
    screened: DataFrame, rules: Rules = DEFAULT_RULES, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Group each customer's transactions into sessions, with consecutive events at most `gap` apart.

    A session ends `gap` after its last transaction. `max_amount` is its largest finite amount.
    """
    transactions = screened.dropna(subset=["customer", "event_time"])
    session_window = F.session_window("_clock", interval_text(gap)).alias("_span")
    aggregated = (
        _with_watermark(transactions, rules)
        .groupBy("customer", session_window)
        .agg(
            *transaction_counts(),
            F.max(finite_or_null(F.col("amount"))).alias("max_amount"),
        )
    )
    return _with_window_bounds(aggregated, "session_start", "session_end").select(
        "customer", "session_start", "session_end", *COUNTS_SCHEMA, "max_amount"
    )


def _with_watermark(screened: DataFrame, rules: Rules) -> DataFrame:
    shifted = screened.withColumn("_clock", shift_timestamp("event_time", CLOCK_OFFSET))
    return shifted.withWatermark("_clock", interval_text(rules.delay))


def _with_window_bounds(
    aggregated: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    bounds = {
        start_col: shift_timestamp("_span.start", -CLOCK_OFFSET),
        end_col: shift_timestamp("_span.end", -CLOCK_OFFSET),
    }
    return aggregated.withColumns(bounds).drop("_span")
