"""Correct a monitor's statistics to include late messages dropped by the watermark."""

from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.times import instant, shift_timestamp
from paysieve.operators.alerts import is_alerting, build_alerts
from paysieve.operators.messages import decode
from paysieve.operators.screening import screen
from paysieve.operators.windows import compute_window_statistics
from paysieve.records import COUNTS_SCHEMA, ENGLISH, STATISTICS_SCHEMA, WINDOW, Dialect
from paysieve.rules import DEFAULT_RULES, Rules
from paysieve.sources.outputs import alert_table, statistics_csv
from paysieve.sources.scratch import materialize
from paysieve.sources.tables import Delivery

_PUBLISHED_COLUMNS = ["published_transactions", "published_rejected"]


def repair_statistics(
    messages: DataFrame,
    statistics: str,
    alerts: str,
    dialect: Dialect = ENGLISH,
    rules: Rules = DEFAULT_RULES,
    closed_until: datetime | None = None,
) -> DataFrame:
    """Recompute closed windows from all of a topic's messages and replace those that differ.

    Missed alerts are appended to the alert table unless already present. Returns the replaced
    windows with their previously published counts and `missed_alert`. The repair is idempotent,
    and rerunning it completes an interrupted run.

    By default, windows are considered closed up to the watermark derived from `messages`. If the
    monitor lags behind that, `closed_until` must be set to the monitor's watermark.
    """
    spark = messages.sparkSession
    statistics_sink = statistics_csv(statistics, dialect)
    alert_sink = alert_table(alerts, dialect)
    screened_df = screen(
        decode(messages, dialect.transaction.only("ts_text", "amount")), rules
    )
    recomputed_df = materialize(
        compute_window_statistics(screened_df, rules, last_event=F.max("event_time"))
    )
    watermark = recomputed_df.agg(
        shift_timestamp(F.max("last_event"), -rules.delay)
    ).scalar()
    is_closed = F.col("window_end") <= (
        instant(closed_until) if closed_until else watermark
    )

    published_df = (
        statistics_sink.read(spark)
        .select("window_start", *COUNTS_SCHEMA)
        .toDF("window_start", *_PUBLISHED_COLUMNS)
    )
    corrections_df = materialize(
        recomputed_df.filter(is_closed)
        .join(published_df, "window_start", "left")
        .fillna(0, _PUBLISHED_COLUMNS)
        .filter(F.col("total_transactions") != F.col("published_transactions"))
        .withColumn(
            "missed_alert",
            is_alerting(rules) & ~is_alerting(rules, "published_rejected"),
        )
    )
    delivery = Delivery(f"repair-{uuid4().hex}")
    missed_alerts_df = corrections_df.filter("missed_alert").join(
        alert_sink.read(spark), "window_start", "left_anti"
    )
    alert_sink.append(build_alerts(missed_alerts_df, rules), delivery)
    statistics_sink.withdraw(corrections_df.select("window_start"))
    statistics_sink.append(corrections_df, delivery)

    metric_columns = (name for name in STATISTICS_SCHEMA if name not in WINDOW)
    return corrections_df.select(
        "window_start", *_PUBLISHED_COLUMNS, *metric_columns, "missed_alert"
    )
