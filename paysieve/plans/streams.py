"""Run the additional streaming jobs against historical data.

Most jobs read the stored tables directly. Jobs that demonstrate a restart receive the data in two
batches and are restarted between them.
"""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession

from paysieve.functions.times import instant
from paysieve.operators.messages import decode
from paysieve.operators.screening import classify, screen
from paysieve.plans.services import STOP_AT
from paysieve.records import ENGLISH, SPANISH
from paysieve.sources.dataset import Dataset
from paysieve.sources.replay import split_in_half, replay, split_at
from paysieve.sources.scratch import scratch_folder
from paysieve.sources.tables import AppendTable
from paysieve.streaming.duplicates import CrossTopicMatcher, ResendDeduplicator
from paysieve.streaming.group import QueryGroup
from paysieve.streaming.running import AlertCooldown, DailyLimit, LedgerTotals
from paysieve.streaming.watchlist import FraudWatchlist
from paysieve.streaming.windowed import (
    BankAlerts,
    CustomerSessions,
    LiveWindows,
    RejectionLog,
    SlidingAlerts,
)

# Callback that starts a job, given a query group and the job's input streams.
_QueryStarter = Callable[..., None]


def rejection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the rejection count of every closed one-minute window, whether or not it alerts."""
    job = RejectionLog(scratch_folder(spark, "rejection-log"))
    _run_on_archive(spark, data_dir, job.start)
    return job.table.read(spark)


def stream_bank_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert per source and destination bank, so each sees only its own rejection spikes."""
    job = BankAlerts(scratch_folder(spark, "bank-alerts"))
    _run_on_archive(spark, data_dir, job.start)
    return job.table.read(spark)


def stream_sliding_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on one-minute sliding windows with a ten-second slide."""
    job = SlidingAlerts(scratch_folder(spark, "sliding-alerts"))
    _run_on_archive(spark, data_dir, job.start)
    return job.table.read(spark)


def stream_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's closed session windows with their rejection counts."""
    job = CustomerSessions(scratch_folder(spark, "sessions"))
    _run_on_archive(spark, data_dir, job.start)
    return job.table.read(spark)


def stream_live_windows(
    spark: SparkSession, data_dir: str, stop_at: datetime = STOP_AT
) -> DataFrame:
    """Emit per-minute counts immediately and update them with late data for up to an hour."""
    job = LiveWindows(scratch_folder(spark, "live-windows"))
    archive = (
        Dataset(data_dir).archive.read(spark).select("arrived_at", "ts_text", "amount")
    )
    _replay_in_batches(
        archive, split_at("arrived_at", instant(stop_at)), screen, job.start
    )
    return job.read(spark)


def stream_daily_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reject payments that would exceed a customer's daily spending limit."""
    job = DailyLimit(scratch_folder(spark, "daily-limit"))
    _run_on_archive(spark, data_dir, job.start)
    return job.table.read(spark)


def stream_ledger_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain accepted and rejected totals per bank, applying corrections as they arrive."""
    job = LedgerTotals(scratch_folder(spark, "ledger-totals"))
    archive = (
        Dataset(data_dir)
        .archive.read(spark)
        .select("seq", "id", "source_entity", "amount")
    )
    _replay_in_batches(archive, split_in_half(archive, "seq"), classify, job.start)
    return job.table.read(spark)


def stream_alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notify once per spike, with a ten-minute cooldown per monitor after each notification."""
    job = AlertCooldown(scratch_folder(spark, "cooldown"))
    messages = Dataset(data_dir).statistics.table.stream(spark)
    _run_streams(
        job.start,
        decode(messages, SPANISH.statistics.only("window_start", "rejected_count")),
    )
    return job.table.read(spark)


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate English transactions, dropping exact resends but keeping corrections."""
    job = ResendDeduplicator(scratch_folder(spark, "resends"))
    messages = Dataset(data_dir).transactions(ENGLISH).table.stream(spark)
    _run_streams(job.start, decode(messages, ENGLISH.transaction))
    return job.table.read(spark)


def stream_cross_topic_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions sent to both topics within ten minutes, which would be screened twice."""
    job = CrossTopicMatcher(scratch_folder(spark, "cross-topic"))
    dataset = Dataset(data_dir)
    english, spanish = (
        dataset.transactions(dialect).table.stream(spark)
        for dialect in (ENGLISH, SPANISH)
    )
    _run_streams(job.start, english, spanish)
    return job.table.read(spark)


def stream_fraud_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transactions that arrive after a fraud confirmation for the same customer."""
    job = FraudWatchlist(scratch_folder(spark, "watchlist"))
    dataset = Dataset(data_dir)
    _run_streams(
        job.start,
        classify(dataset.archive.stream(spark)),
        dataset.verdicts.stream(spark),
    )
    return job.table.read(spark)


def _run_streams(start: _QueryStarter, *streams: DataFrame) -> None:
    spark = streams[0].sparkSession
    with QueryGroup(spark, scratch_folder(spark, "checkpoint")) as group:
        start(group, *streams)


def _run_on_archive(spark: SparkSession, data_dir: str, start: _QueryStarter) -> None:
    _run_streams(start, screen(Dataset(data_dir).archive.stream(spark)))


def _replay_in_batches(
    rows: DataFrame,
    parts: Sequence[Column],
    transform: Callable[[DataFrame], DataFrame],
    start: _QueryStarter,
) -> None:
    spark = rows.sparkSession
    folder = scratch_folder(spark, "replay")
    source_table = AppendTable(f"{folder}/inbox", dict(rows.dtypes))
    for _ in replay(rows, parts, source_table):
        with QueryGroup(spark, f"{folder}/checkpoint") as group:
            start(group, transform(source_table.stream(spark)))
