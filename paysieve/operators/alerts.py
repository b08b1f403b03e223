"""Alerts on windows that exceed the rejection threshold, and analysis of their causes."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.functions.times import (
    HOUR,
    instant,
    to_micros,
    period_number,
    period_start,
    format_utc,
)
from paysieve.operators.latest import top_per_group
from paysieve.operators.ordered import RunningSum, add_group_measures
from paysieve.operators.screening import is_rejected
from paysieve.records import COUNTS_SCHEMA, WINDOW
from paysieve.rules import DEFAULT_RULES, Rules
from paysieve.sources.scratch import materialize

# Monitoring tools match this exact wording. Arguments: count, window start, window end.
ALERT_MESSAGE_TEMPLATE = "ALERTA: %s rechazos en ventana %s - %s"

PARTIES = ("customer", "source_entity", "destination_entity")


def is_alerting(
    rules: Rules = DEFAULT_RULES, count_col: str = "rejected_count"
) -> Column:
    """Return whether a window exceeds the rejection threshold, treating a null count as zero."""
    return F.coalesce(F.col(count_col), F.lit(0)) > rules.max_rejections


def build_alerts(
    statistics: DataFrame,
    rules: Rules = DEFAULT_RULES,
    detected_at: datetime | None = None,
) -> DataFrame:
    """Return the alerting windows with a formatted `message` and `detected_at` (default: now)."""
    bounds = (F.coalesce(format_utc(name), F.lit("null")) for name in WINDOW)
    return statistics.filter(is_alerting(rules)).withColumns(
        {
            "message": F.format_string(
                ALERT_MESSAGE_TEMPLATE, "rejected_count", *bounds
            ),
            "detected_at": (
                instant(detected_at) if detected_at else F.current_timestamp()
            ),
        }
    )


def merge_alerts_into_incidents(
    statistics: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Merge each run of consecutive alerting windows into one incident, with its earliest peak."""
    alerts = materialize(
        statistics.filter(is_alerting(rules)).select(*WINDOW, "rejected_count")
    )
    numbered = add_group_measures(
        alerts, [], ["window_start"], number=RunningSum(F.lit(1))
    )
    # Gaps and islands: window number minus row number is constant within a consecutive run.
    run_id = period_number("window_start", rules.window) - F.col("number")
    peak_order = F.struct(-F.col("rejected_count"), "window_start")
    return (
        numbered.groupBy(run_id.alias("run"))
        .agg(
            F.min("window_start").alias("episode_start"),
            F.max("window_end").alias("episode_end"),
            F.count("*").alias("minutes"),
            F.sum("rejected_count").alias("rejected_count"),
            F.max("rejected_count").alias("peak_rejected"),
            F.min_by("window_start", peak_order).alias("peak_start"),
        )
        .drop("run")
    )


def drill_down(
    screened: DataFrame,
    rules: Rules = DEFAULT_RULES,
    dimensions: Sequence[str] = PARTIES,
    top_n: int = 3,
) -> DataFrame:
    """Return the `top_n` parties by rejection count, with their share, per alert and dimension."""
    rejected = screened.filter(is_rejected() & F.col("event_time").isNotNull()).select(
        period_start("event_time", rules.window).alias("window_start"), *dimensions
    )
    alerts = (
        rejected.groupBy("window_start")
        .agg(F.count("*").alias("all_rejected"))
        .filter(is_alerting(rules, "all_rejected"))
    )
    party_counts = (
        rejected.unpivot("window_start", list(dimensions), "dimension", "party")
        .dropna(subset=["party"])
        .groupBy("window_start", "dimension", "party")
        .agg(F.count("*").alias("rejected_count"))
    )
    order_by = [F.desc("rejected_count"), F.asc("party")]
    top_parties = top_per_group(
        party_counts, ["window_start", "dimension"], order_by, top_n, "party_rank"
    )
    share = (F.col("rejected_count") / F.col("all_rejected")).alias("share")
    return top_parties.join(alerts, "window_start").select(
        "window_start", "dimension", "party_rank", "party", "rejected_count", share
    )


def detect_spikes(
    statistics: DataFrame,
    rules: Rules = DEFAULT_RULES,
    lookback: timedelta = HOUR,
    factor: int = 3,
) -> DataFrame:
    """Compare each alert's rejection rate with that of the preceding `lookback` period.

    `lift` is the ratio of the two rates. An alert is a `spike` if the lift exceeds `factor`, or
    if the lookback period had no rejections.
    """
    # Replicate each window into the next period so every partition contains its full lookback.
    own_period = period_number("window_start", lookback)
    replicated = statistics.withColumn(
        "period", F.explode(F.array(own_period, own_period + 1))
    )
    lookback_window = (
        Window.partitionBy("period")
        .orderBy(F.unix_micros("window_start"))
        .rangeBetween(-to_micros(lookback), -1)
    )
    baseline_cols = {
        "base_transactions": F.coalesce(
            F.sum("total_transactions").over(lookback_window), F.lit(0)
        ),
        "base_rejected": F.coalesce(
            F.sum("rejected_count").over(lookback_window), F.lit(0)
        ),
    }
    observed = F.col("rejected_count").cast("decimal(19,0)") * F.col(
        "base_transactions"
    )
    expected = F.col("base_rejected").cast("decimal(19,0)") * F.col(
        "total_transactions"
    )
    return (
        replicated.withColumns(baseline_cols)
        .filter((F.col("period") == own_period) & is_alerting(rules))
        .select(
            "window_start",
            *COUNTS_SCHEMA,
            *baseline_cols,
            F.try_divide(observed.cast("double"), expected.cast("double")).alias(
                "lift"
            ),
            ((F.col("base_rejected") == 0) | (observed > factor * expected)).alias(
                "spike"
            ),
        )
    )
