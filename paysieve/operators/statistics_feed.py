"""Validate and aggregate decoded statistics messages. Each topic partition belongs to one monitor."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import sum_or_zero
from paysieve.functions.money import finite_or_null
from paysieve.functions.times import HOUR, MINUTE, period_start, shift_timestamp
from paysieve.operators.alerts import is_alerting
from paysieve.operators.hindsight import find_window_gaps
from paysieve.operators.latest import latest_by_key
from paysieve.records import MESSAGE_KEY
from paysieve.rules import DEFAULT_RULES, Rules
from paysieve.sources.scratch import materialize

_MONITOR_WINDOW_KEYS = ["msg_partition", "window_start"]


def audit_statistics(statistics: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return messages that would mislead the alert service, with the first failed check in `finding`."""
    start = F.col("window_start")
    end = F.col("window_end")
    total = F.col("total_transactions")
    rejected = F.col("rejected_count")
    is_aligned = (start == period_start(start, rules.window)) & (
        end == shift_timestamp(start, rules.window)
    )
    finding = (
        F.when(start.isNull() | end.isNull(), "no_window")
        .when(~is_aligned, "bad_window")
        .when(total.isNull() | rejected.isNull(), "no_count")
        .when((total < 1) | (rejected < 0) | (rejected > total), "bad_count")
        .when(
            finite_or_null(F.col("min_amount")) > finite_or_null(F.col("max_amount")),
            "bad_amounts",
        )
    )
    audited = materialize(
        statistics.select(*MESSAGE_KEY, finding.alias("finding"), start, rejected)
    )
    # Join on the first message's unique offset, so a heavily duplicated window is not a hot key.
    first_offsets = audited.groupBy(_MONITOR_WINDOW_KEYS).agg(
        F.min("msg_offset").alias("msg_offset")
    )
    is_valid = F.col("finding").isNull()
    duplicates = audited.filter(is_valid).join(
        first_offsets, list(MESSAGE_KEY), "left_anti"
    )
    return audited.filter(~is_valid).unionByName(
        duplicates.withColumn("finding", F.lit("repeat"))
    )


def deduplicate_windows(statistics: DataFrame) -> DataFrame:
    """Keep the latest message per monitor and window, which supersedes earlier ones."""
    with_window_start = statistics.dropna(subset=["window_start"])
    return latest_by_key(with_window_start, _MONITOR_WINDOW_KEYS, ["msg_offset"])


def find_reporting_gaps(
    statistics: DataFrame,
    rules: Rules = DEFAULT_RULES,
    min_gap: timedelta = 15 * MINUTE,
) -> DataFrame:
    """Find periods that a monitor did not report on, during which it could not raise alerts.

    A message counts as a report only if its `window_start` is aligned to a window boundary.
    A gap is `ongoing` if the monitor has not resumed reporting. It then extends to the end of the
    latest window reported by any monitor.
    """
    start = F.col("window_start")
    reported = deduplicate_windows(
        statistics.filter(start == period_start(start, rules.window))
    )
    end = shift_timestamp(start, rules.window).alias("window_end")
    windows = materialize(
        reported.select(*_MONITOR_WINDOW_KEYS, end, "total_transactions")
    )
    latest_end = windows.agg(F.max("window_end")).scalar()
    sentinels = (
        windows.select("msg_partition")
        .distinct()
        .withColumn("window_start", latest_end)
    )
    with_sentinels = windows.unionByName(sentinels, allowMissingColumns=True)
    gaps = find_window_gaps(with_sentinels, min_gap, keys=["msg_partition"])
    return gaps.withColumn("ongoing", F.col("gap_end") == latest_end)


def build_hourly_rollup(
    statistics: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate statistics by hour across all monitors, counting resent or corrected windows once."""
    amount_aggs = {"total_amount": F.sum, "min_amount": F.min, "max_amount": F.max}
    measures = [
        sum_or_zero("total_transactions").alias("total_transactions"),
        sum_or_zero("rejected_count").alias("rejected_count"),
        *(agg_func(name).alias(name) for name, agg_func in amount_aggs.items()),
    ]
    return (
        deduplicate_windows(statistics)
        .withColumns({name: finite_or_null(F.col(name)) for name in amount_aggs})
        .groupBy("window_start")
        .agg(*measures)
        .groupBy(period_start("window_start", HOUR).alias("hour_start"))
        .agg(
            *measures,
            F.count("*").alias("minutes"),
            F.count_if(is_alerting(rules)).alias("alert_minutes"),
        )
    )
