"""Screening decisions, window statistics, alerts, audits and backtests over the archive."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.operators import alerts, backtests, hindsight, lateness
from paysieve.operators.ledger import build_current_ledger
from paysieve.operators.screening import screen
from paysieve.operators.verdicts import get_latest_verdicts, join_by_id
from paysieve.operators.windows import compute_window_statistics
from paysieve.sources.dataset import Dataset
from paysieve.sources.outputs import alert_table
from paysieve.sources.scratch import scratch_folder
from paysieve.sources.tables import Delivery

DETECTED_AT = datetime(2024, 3, 15, tzinfo=timezone.utc)


def _read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(data_dir).archive.read(spark)


def _load_screened_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return screen(_read_archive(spark, data_dir))


def screen_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every transaction with its event time and amount-limit decision."""
    screened = _load_screened_archive(spark, data_dir)
    return screened.select("seq", "id", "ts_text", "event_time", "amount", "status")


def window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transaction counts, amounts and rejections per one-minute window."""
    return compute_window_statistics(_load_screened_archive(spark, data_dir))


def window_alerts(
    spark: SparkSession, data_dir: str, detected_at: datetime = DETECTED_AT
) -> DataFrame:
    """Write an alert with a message for each one-minute window with more than five rejections."""
    table = alert_table(scratch_folder(spark, "alerts"))
    alerts_df = alerts.build_alerts(
        window_stats(spark, data_dir), detected_at=detected_at
    )
    table.append(alerts_df, Delivery("history"))
    return table.read(spark)


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive alerting windows into incidents so that a long burst is handled once."""
    return alerts.merge_alerts_into_incidents(window_stats(spark, data_dir))


def alert_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alert's top three customers, sending banks and receiving banks by rejections."""
    return alerts.drill_down(_load_screened_archive(spark, data_dir))


def rejection_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each alert's rejection rate to the prior hour to separate spikes from high volume."""
    return alerts.detect_spikes(window_stats(spark, data_dir))


def window_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find windows inflated by duplicates and corrections, and check if their alerts still hold."""
    archive = _read_archive(spark, data_dir)
    return hindsight.find_restated_windows(
        screen(archive), build_current_ledger(archive)
    )


def late_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that arrived after their window closed and may be missing from the statistics."""
    return lateness.late_rows(_read_archive(spark, data_dir))


def watermark_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count worst-case dropped transactions and missed alerts for each of six watermark delays."""
    return lateness.compare_watermark_delays(_read_archive(spark, data_dir))


def fast_clock_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute dropped transactions to the banks whose clock skew closes windows early."""
    return lateness.attribute_clock_skew_losses(_read_archive(spark, data_dir))


def threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejections and alerts for 20 combinations of amount limit and alert threshold."""
    return backtests.compare_thresholds(_load_screened_archive(spark, data_dir))


def limit_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count confirmed frauds and legitimate payments rejected by each of five amount limits."""
    verdicts = get_latest_verdicts(Dataset(data_dir).verdicts.read(spark))
    labelled = join_by_id(
        build_current_ledger(_read_archive(spark, data_dir)), verdicts
    )
    return backtests.evaluate_limits_against_labels(
        labelled.filter(F.col("label").isNotNull())
    )


def traffic_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages of five minutes or more, which produce no rows in the window statistics."""
    return hindsight.find_window_gaps(window_stats(spark, data_dir))
