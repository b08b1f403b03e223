"""Retrospective checks on streaming output: overcounted windows, gaps and decision latency."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.times import (
    HOUR,
    MINUTE,
    period_number,
    period_start,
    shift_timestamp,
)
from paysieve.operators.alerts import is_alerting
from paysieve.operators.ordered import Previous, add_group_measures
from paysieve.operators.screening import with_event_time
from paysieve.operators.windows import compute_window_statistics
from paysieve.records import COUNTS_SCHEMA, WINDOW
from paysieve.rules import DEFAULT_RULES, Rules
from paysieve.sources.scratch import materialize


def find_restated_windows(
    screened: DataFrame, ledger: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return streamed and ledger counts for windows inflated by resends and corrections."""

    def count_by_window(df: DataFrame, prefix: str) -> DataFrame:
        statistics = compute_window_statistics(df, rules).select(
            "window_start", *COUNTS_SCHEMA
        )
        return statistics.toDF("window_start", f"{prefix}_count", f"{prefix}_rejected")

    is_withdrawn = is_alerting(rules, "streamed_rejected") & ~is_alerting(
        rules, "ledger_rejected"
    )
    return (
        count_by_window(screened, "streamed")
        .join(count_by_window(ledger, "ledger"), "window_start", "left")
        .fillna(0, ["ledger_count", "ledger_rejected"])
        .filter(F.col("streamed_count") != F.col("ledger_count"))
        .withColumn("alert_withdrawn", is_withdrawn)
    )


def find_window_gaps(
    statistics: DataFrame, min_gap: timedelta = 5 * MINUTE, keys: Sequence[str] = ()
) -> DataFrame:
    """Find outages: gaps of at least `min_gap` between consecutive windows with the same `keys`."""
    windows = materialize(statistics.select(*keys, *WINDOW, "total_transactions"))
    with_previous = add_group_measures(
        windows,
        keys,
        ["window_start"],
        before=Previous(F.struct("window_end", "total_transactions")),
    )
    gap_minutes = period_number("window_start", MINUTE) - period_number(
        "before.window_end", MINUTE
    )
    return with_previous.filter(
        shift_timestamp("before.window_end", min_gap) <= F.col("window_start")
    ).select(
        *keys,
        F.col("before.window_end").alias("gap_start"),
        F.col("window_start").alias("gap_end"),
        gap_minutes.alias("empty_minutes"),
        F.col("before.total_transactions").alias("transactions_before"),
        F.col("total_transactions").alias("transactions_after"),
    )


def compute_decision_timeliness(
    decisions: DataFrame, deadline: timedelta = MINUTE
) -> DataFrame:
    """Count the decisions published within `deadline` of their event time, per publication hour.

    Decisions whose event time is null or later than their arrival time count as `unmeasured`.
    """
    is_measurable = F.coalesce(F.col("event_time") <= F.col("arrived_at"), F.lit(False))
    on_time_count = F.count_if(
        is_measurable & (F.col("arrived_at") <= shift_timestamp("event_time", deadline))
    )
    return (
        with_event_time(decisions)
        .groupBy(period_start("arrived_at", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("decisions"),
            on_time_count.alias("on_time"),
            (F.count_if(is_measurable) - on_time_count).alias("overdue"),
            F.count_if(~is_measurable).alias("unmeasured"),
            F.try_divide(on_time_count, F.count_if(is_measurable)).alias(
                "on_time_share"
            ),
        )
    )
