"""Late data analysis: rows that arrive, in `seq` order, after the watermark closed their window.

A stream closes windows only between micro-batches, so these are worst-case losses.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import aggregate_to_rows, sum_or_zero
from paysieve.functions.times import (
    SECOND,
    to_micros,
    micros_between,
    parse_instant,
    period_number,
    period_start,
    shift_timestamp,
)
from paysieve.operators.alerts import is_alerting
from paysieve.operators.ordered import EarlierMax, LaterMin, add_group_measures
from paysieve.operators.screening import (
    classify,
    is_rejected,
    screen,
    transaction_counts,
)
from paysieve.rules import DEFAULT_RULES, Rules
from paysieve.sources.scratch import broadcast_if_small, materialize

DELAYS_SECONDS = (0, 10, 30, 60, 300, 3600)


def late_rows(archive: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return rows that arrived after their window closed, which a stream may have dropped.

    `seen_until` is the maximum event time among rows with a smaller `seq`.
    """
    id_cols = ["seq", "id", "source_entity"]
    parsed = archive.select(
        *id_cols, "amount", parse_instant(F.col("ts_text")).alias("event_time")
    )
    with_max_time = add_group_measures(
        parsed, [], ["seq"], seen_until=EarlierMax(F.col("event_time"))
    )
    return (
        classify(with_max_time, rules)
        .withColumn("window_start", period_start("event_time", rules.window))
        .filter(
            shift_timestamp("window_start", rules.window + rules.delay)
            <= F.col("seen_until")
        )
        .select(*id_cols, "event_time", "status", "window_start", "seen_until")
    )


def compare_watermark_delays(
    archive: DataFrame,
    rules: Rules = DEFAULT_RULES,
    delays_seconds: Sequence[int] = DELAYS_SECONDS,
) -> DataFrame:
    """Count the rows and alerts that would be lost under each watermark delay.

    A row is late if it arrives after the row that closed its window. Closing rows are derived from
    a per-window aggregate, so the archive is scanned twice and never sorted.
    """

    def count_late_rows(seconds: int) -> Column:
        is_late = F.col("seq") > F.col(f"closed_by_{seconds}")
        counts = F.count_if(is_late).alias("rows"), F.count_if(
            is_late & is_rejected()
        ).alias("rejected")
        return F.struct(*counts).alias(f"lost_{seconds}")

    def build_metrics(seconds: int) -> Column:
        late_counts = F.col(f"lost_{seconds}")
        is_alert_kept = (
            F.col("rejected_count") - late_counts["rejected"] > rules.max_rejections
        )
        return F.struct(
            F.lit(seconds).alias("delay_seconds"),
            sum_or_zero(late_counts["rows"]).alias("late_rows"),
            sum_or_zero(late_counts["rejected"]).alias("late_rejected"),
            F.count_if(is_alert_kept).alias("alerts_kept"),
            F.count_if(is_alerting(rules) & ~is_alert_kept).alias("alerts_lost"),
        )

    # Grouping by the join key `window` would stop Spark from splitting skewed join partitions.
    windows = (
        _with_closing_rows(archive, rules, delays_seconds)
        .groupBy(period_start("event_time", rules.window))
        .agg(
            F.count_if(is_rejected()).alias("rejected_count"),
            *map(count_late_rows, delays_seconds),
        )
    )
    return aggregate_to_rows(
        windows, [build_metrics(seconds) for seconds in delays_seconds]
    )


def attribute_clock_skew_losses(
    archive: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the late rows caused by each source bank whose clock runs ahead.

    A late row is attributed to the row that closed its window, unless it would still be late with
    all event times capped at their arrival times. `max_lead_seconds` is the largest clock skew
    among those closing rows.
    """
    delay = rules.delay // SECOND
    closing_seq = F.col(f"closed_by_{delay}")
    # Also emit each row with its original time and a null `seq`, so every window has a join match.
    time_variants = F.array(
        F.struct(F.least("event_time", "arrived_at").alias("event_time"), "seq"),
        F.struct("event_time", F.lit(None).cast("bigint").alias("seq")),
    )
    corrected = (
        screen(archive, rules)
        .dropna(subset=["event_time"])
        .select(F.inline(time_variants))
    )
    corrected_closing_rows = _find_closing_rows(corrected, rules, [delay]).toDF(
        "window", "rightful_closer"
    )
    on_time_without_skew = F.coalesce(
        F.col("seq") < F.col("rightful_closer"), F.lit(True)
    )
    losses = (
        _with_closing_rows(archive, rules, [delay])
        .filter(F.col("seq") > closing_seq)
        .join(broadcast_if_small(corrected_closing_rows), "window")
        .filter(on_time_without_skew)
        .groupBy(closing_seq.alias("seq"))
        .agg(*transaction_counts())
    )
    lead_seconds = micros_between("arrived_at", "event_time") / to_micros(SECOND)
    return (
        screen(archive, rules)
        .filter(lead_seconds > 0)
        .join(losses, "seq")
        .groupBy("source_entity")
        .agg(
            F.count("*").alias("closing_rows"),
            F.max(lead_seconds).alias("max_lead_seconds"),
            F.sum("total_transactions").alias("late_rows"),
            F.sum("rejected_count").alias("late_rejected"),
        )
    )


def _with_closing_rows(
    archive: DataFrame, rules: Rules, delays_seconds: Sequence[int]
) -> DataFrame:
    """Screen the rows that have an event time and add `closed_by_<delay>` for their window."""
    screened = screen(archive, rules).dropna(subset=["event_time"])
    closing_rows = broadcast_if_small(
        _find_closing_rows(screened, rules, delays_seconds)
    )
    return screened.join(
        closing_rows, period_number("event_time", rules.window) == F.col("window")
    )


def _find_closing_rows(
    df: DataFrame, rules: Rules, delays_seconds: Sequence[int]
) -> DataFrame:
    """Find the `seq` of the first row that advances the watermark past each `window`, per delay."""

    def watermark(seconds: int) -> Column:
        window = period_number(
            shift_timestamp("event_time", -seconds * SECOND), rules.window
        )
        return F.struct(window.alias("window"), F.lit(seconds).alias("delay"))

    def min_seq_for_delay(seconds: int) -> Column:
        return F.min(F.when(F.col("delay") == seconds, F.col("seq"))).alias(
            f"reached_by_{seconds}"
        )

    # A zero delay maps each row to its own window, so every non-empty window gets a row.
    watermarks = F.array(*map(watermark, sorted({0, *delays_seconds})))
    first_seq_by_window = materialize(
        df.groupBy(period_start("event_time", SECOND).alias("event_time"))
        .agg(F.min("seq").alias("seq"))
        .select("seq", F.inline(watermarks))
        .groupBy("window")
        .agg(*map(min_seq_for_delay, delays_seconds))
    )
    closing_measures = {
        f"closed_by_{seconds}": LaterMin(F.col(f"reached_by_{seconds}"))
        for seconds in delays_seconds
    }
    return materialize(
        add_group_measures(
            first_seq_by_window, [], ["window"], **closing_measures
        ).select("window", *closing_measures)
    )
