"""Run the streaming services on historical data, including restart and crash recovery drills."""

import logging
from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime, timedelta, timezone
from functools import reduce
from itertools import islice

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysieve.functions.columns import sum_or_zero
from paysieve.functions.times import instant, utc_date
from paysieve.jobs.statistics_repair import repair_statistics
from paysieve.operators.messages import decode
from paysieve.operators.screening import is_rejected
from paysieve.records import (
    ENGLISH,
    MESSAGE_KEY,
    SPANISH,
    STATISTICS_SCHEMA,
    TRANSACTION_SCHEMA,
    Dialect,
    Record,
)
from paysieve.sources.dataset import ARCHIVE_SCHEMA, Dataset
from paysieve.sources.outputs import Ledger, alert_table
from paysieve.sources.replay import days, split_in_half, replay, split_at
from paysieve.sources.scratch import scratch_folder
from paysieve.sources.tables import AppendTable, Delivery
from paysieve.sources.topics import FolderTopic, Topic, open_topic
from paysieve.sources.upserts import MaintenancePolicy
from paysieve.streaming.group import QueryGroup, run_once
from paysieve.streaming.monitor import Monitor
from paysieve.streaming.services import (
    AlertService,
    DialectBridge,
    LedgerUpsertService,
    LiveFeed,
    Publisher,
)
from paysieve.streaming.system import System

# Replay split points for the drills: in the middle of a window, and after the first day.
STOP_AT = datetime(2024, 3, 8, 12, 0, 30, tzinfo=timezone.utc)
SUBSCRIBE_AT = datetime(2024, 3, 2, tzinfo=timezone.utc)

MAX_LEAD = timedelta(seconds=10)
PROMPT_UPKEEP = MaintenancePolicy(compact_after=3, grace=timedelta(0))

_DRILL_FAILURE = "planned failure of the crash drill"


def monitor_job_es(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Spanish monitor with ledger and decision sinks, and read its statistics CSV."""
    scratch_dir = scratch_folder(spark, "monitor")
    monitor = _build_monitor(
        Dataset(data_dir).transactions(SPANISH), SPANISH, scratch_dir
    )
    run_once(spark, replace(monitor, alerts=None), f"{scratch_dir}/checkpoint")
    return SPANISH.statistics.spell(monitor.statistics_table.read(spark))


def monitor_job_en(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the English monitor with ledger, decision and statistics sinks, and read its alerts."""
    scratch_dir = scratch_folder(spark, "monitor")
    monitor = _build_monitor(
        Dataset(data_dir).transactions(ENGLISH), ENGLISH, scratch_dir
    )
    run_once(spark, monitor, f"{scratch_dir}/checkpoint")
    return alert_table(monitor.alerts, ENGLISH).read(spark).drop("message")


def stream_publish_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a decision for every Spanish message, and read the decision topic."""
    scratch_dir = scratch_folder(spark, "decisions")
    monitor = Monitor(
        source=Dataset(data_dir).transactions(SPANISH),
        dialect=SPANISH,
        start_from="earliest",
        decisions=FolderTopic(f"{scratch_dir}/decisions"),
    )
    run_once(spark, monitor, f"{scratch_dir}/checkpoint")
    return _read_wire_fields(spark, monitor.decisions, SPANISH.decision).drop(
        *MESSAGE_KEY
    )


def stream_publish_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the English topic's closed windows in the alert service's format and read them."""
    scratch_dir = scratch_folder(spark, "statistics")
    monitor = Monitor(
        source=Dataset(data_dir).transactions(ENGLISH),
        start_from="earliest",
        statistics_topic=FolderTopic(f"{scratch_dir}/statistics"),
        statistics_dialect=SPANISH,
    )
    run_once(spark, monitor, f"{scratch_dir}/checkpoint")
    return decode(monitor.statistics_topic.read(spark), SPANISH.statistics).select(
        *STATISTICS_SCHEMA
    )


def stream_ledger_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the English topic into the opening ledger with one restart, and read the ledger."""
    dataset = Dataset(data_dir)
    scratch_dir = scratch_folder(spark, "ledger")
    ledger = Ledger(f"{scratch_dir}/ledger")
    input_topic = FolderTopic(f"{scratch_dir}/inbox")
    ledger.open_with(dataset.opening_ledger.read(spark))
    monitor = Monitor(source=input_topic, start_from="earliest", ledger=ledger.path)
    messages = dataset.transactions(ENGLISH).read(spark)
    for _ in replay(messages, split_in_half(messages, "arrived_at"), input_topic.table):
        run_once(spark, monitor, f"{scratch_dir}/checkpoint")
    return ledger.read(spark)


def ledger_upkeep_job(
    spark: SparkSession, data_dir: str, upkeep: MaintenancePolicy = PROMPT_UPKEEP
) -> DataFrame:
    """Upsert daily batches into a ledger with one restart; report logical and stored row counts."""
    dataset = Dataset(data_dir)
    scratch_dir = scratch_folder(spark, "upkeep")
    service = LedgerUpsertService(
        source=AppendTable(f"{scratch_dir}/inbox", ARCHIVE_SCHEMA).create(spark),
        ledger=Ledger(f"{scratch_dir}/ledger", upkeep=upkeep),
        audit=f"{scratch_dir}/audit",
    )
    service.ledger.open_with(dataset.opening_ledger.read(spark))
    service.ledger.compact(spark)
    opening_count = service.ledger.read(spark).count()

    archive = dataset.archive.read(spark)
    day_filters = days(archive, "arrived_at")
    batches = replay(archive, day_filters, service.source)
    for max_batches in (len(day_filters) // 2, None):
        with QueryGroup(
            spark, f"{scratch_dir}/checkpoint", interval=timedelta(0)
        ) as group:
            service.start(group)
            for _ in islice(batches, max_batches):
                group.catch_up()
            group.stop()

    previous_count = F.lag("ledger_rows", default=opening_count).over(
        Window.orderBy("batch")
    )
    rows_added = F.col("ledger_rows") - previous_count
    return service.audit_table.read(spark).select(
        utc_date("last_arrival").alias("arrival_date"),
        rows_added.alias("rows_added"),
        (F.col("batch_rows") - rows_added).alias("rows_replaced"),
        "ledger_rows",
        "rejected_count",
        "stored_rows",
    )


def monitor_restart(
    spark: SparkSession, data_dir: str, stop_at: datetime = STOP_AT
) -> DataFrame:
    """Restart the monitor mid-window and report which run closed each window."""
    return _run_with_restart(
        Dataset(data_dir).transactions(ENGLISH).read(spark), stop_at
    )[1]


def monitor_clock_guard(
    spark: SparkSession,
    data_dir: str,
    max_lead: timedelta = MAX_LEAD,
    stop_at: datetime = STOP_AT,
) -> DataFrame:
    """Run and restart a monitor that falls back to arrival time for future-dated messages."""
    return _run_with_restart(
        Dataset(data_dir).drifting_transactions.read(spark), stop_at, max_lead
    )[1]


def stats_repair_job(
    spark: SparkSession, data_dir: str, stop_at: datetime = STOP_AT
) -> DataFrame:
    """Repair the statistics of windows that closed before all their messages arrived."""
    messages = Dataset(data_dir).transactions(ENGLISH).read(spark)
    monitor, _ = _run_with_restart(messages, stop_at)
    return repair_statistics(messages, monitor.statistics, monitor.alerts)


def monitor_crash_replay(
    spark: SparkSession, data_dir: str, stop_at: datetime = STOP_AT
) -> DataFrame:
    """Crash the monitor between a write and its checkpoint, restart, and return control totals."""
    scratch_dir = scratch_folder(spark, "crash")
    input_topic = FolderTopic(f"{scratch_dir}/inbox")
    monitor = _build_monitor(input_topic, SPANISH, scratch_dir)
    messages = Dataset(data_dir).transactions(SPANISH).read(spark)

    for batch_index in replay(
        messages, split_at("arrived_at", instant(stop_at)), input_topic.table
    ):
        if batch_index > 0:
            _crash_after_writing(spark, monitor, f"{scratch_dir}/checkpoint")
        run_once(spark, monitor, f"{scratch_dir}/checkpoint")
    alerts = alert_table(monitor.alerts, SPANISH).read(spark)
    return _compute_control_totals({**_read_outputs(spark, monitor), "alerts": alerts})


def monitor_from_latest(
    spark: SparkSession, data_dir: str, subscribe_at: datetime = SUBSCRIBE_AT
) -> DataFrame:
    """Subscribe from the latest offsets, skipping a one-day backlog, and screen new messages."""
    scratch_dir = scratch_folder(spark, "from-latest")
    input_topic = FolderTopic(f"{scratch_dir}/inbox")
    monitor = Monitor(
        source=input_topic, decisions=FolderTopic(f"{scratch_dir}/decisions")
    )
    messages = Dataset(data_dir).transactions(ENGLISH).read(spark)
    for _ in replay(
        messages, split_at("arrived_at", instant(subscribe_at)), input_topic.table
    ):
        run_once(spark, monitor, f"{scratch_dir}/checkpoint")
    return _read_wire_fields(
        spark, monitor.decisions, ENGLISH.decision.only("id", "amount", "status")
    )


def monitor_live_broker(
    spark: SparkSession, data_dir: str, broker: str | None = None
) -> DataFrame:
    """Run a monitor on live messages from the latest offsets, and read its decisions.

    If `broker` is set (`kafka://host:port`), subscribe without publishing any input and run until
    interrupted. Otherwise, use file-backed topics in a scratch directory: publish the English
    history in two batches and stop the monitor once it has caught up.
    """
    scratch_dir = scratch_folder(spark, "live")
    monitor = Monitor(
        source=open_topic(f"{broker or scratch_dir}/{ENGLISH.transactions_topic}"),
        decisions=open_topic(f"{broker or scratch_dir}/{ENGLISH.decisions_topic}"),
        ledger=f"{scratch_dir}/ledger",
    )
    monitor.source.create(spark)
    with QueryGroup(spark, f"{scratch_dir}/checkpoint", interval=timedelta(0)) as group:
        monitor.start(group)
        if broker is None:
            group.catch_up()
            messages = Dataset(data_dir).transactions(ENGLISH).read(spark)
            for batch_index, predicate in enumerate(
                split_in_half(messages, "arrived_at")
            ):
                monitor.source.publish(
                    messages.filter(predicate), Delivery("senders", batch_index)
                )
            group.catch_up()
            group.stop()
    return _read_wire_fields(spark, monitor.decisions, ENGLISH.decision)


def alert_service_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the alert service over the statistics topic, and read its alert table."""
    scratch_dir = scratch_folder(spark, "alert-service")
    service = AlertService(
        source=Dataset(data_dir).statistics,
        alerts=f"{scratch_dir}/alerts",
        start_from="earliest",
    )
    run_once(spark, service, f"{scratch_dir}/checkpoint")
    return service.table.read(spark)


def live_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live feed over the decision topic, and read the latest 100 decisions."""
    scratch_dir = scratch_folder(spark, "live-feed")
    feed = LiveFeed(
        source=Dataset(data_dir).decisions,
        feed=f"{scratch_dir}/feed",
        start_from="earliest",
    )
    run_once(spark, feed, f"{scratch_dir}/checkpoint")
    return feed.table.read(spark).drop("arrived_at")


def publish_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive to a topic and return each message's raw payload and decoded fields."""
    scratch_dir = scratch_folder(spark, "publisher")
    publisher = Publisher(
        source=Dataset(data_dir).archive, topic=FolderTopic(f"{scratch_dir}/topic")
    )
    run_once(spark, publisher, f"{scratch_dir}/checkpoint")
    return decode(publisher.topic.read(spark), ENGLISH.transaction).select(
        F.col("msg_offset").alias("seq"),
        F.col("payload").cast("string"),
        *TRANSACTION_SCHEMA,
    )


def bridge_topic_en_to_es(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the English topic for the Spanish monitor, and read the new topic."""
    scratch_dir = scratch_folder(spark, "bridge")
    bridge = DialectBridge(
        source=Dataset(data_dir).transactions(ENGLISH),
        target=FolderTopic(f"{scratch_dir}/topic"),
        set_aside=f"{scratch_dir}/set-aside",
        start_from="earliest",
    )
    run_once(spark, bridge, f"{scratch_dir}/checkpoint")
    return _read_wire_fields(spark, bridge.target, SPANISH.transaction)


def end_to_end_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline over the archive and return control totals for every output."""
    scratch_dir = scratch_folder(spark, "system")
    system = System(source=Dataset(data_dir).archive, output=scratch_dir)
    run_once(spark, system, f"{scratch_dir}/checkpoint")
    return _compute_control_totals(
        {
            "transactions": system.publisher.topic.read(spark),
            **_read_outputs(spark, system.monitor),
            "alerts": system.alert_service.table.read(spark),
            "feed": system.live_feed.table.read(spark),
        }
    )


def _build_monitor(source: Topic, dialect: Dialect, output_dir: str) -> Monitor:
    return Monitor(
        source=source,
        dialect=dialect,
        start_from="earliest",
        ledger=f"{output_dir}/ledger",
        decisions=FolderTopic(f"{output_dir}/decisions"),
        statistics=f"{output_dir}/statistics",
        alerts=f"{output_dir}/alerts",
    )


def _run_with_restart(
    messages: DataFrame, stop_at: datetime, max_lead: timedelta | None = None
) -> tuple[Monitor, DataFrame]:
    """Run an English monitor twice; return it and its statistics, tagged with `closed_in_run`."""
    spark = messages.sparkSession
    scratch_dir = scratch_folder(spark, "restart")
    input_topic = FolderTopic(f"{scratch_dir}/inbox")
    monitor = replace(
        _build_monitor(input_topic, ENGLISH, scratch_dir), max_lead=max_lead
    )
    statistics = monitor.statistics_table

    run_dfs = []
    for batch_index in replay(
        messages, split_at("arrived_at", instant(stop_at)), input_topic.table
    ):
        prior_batches = statistics.table.deliveries(spark)
        run_once(spark, monitor, f"{scratch_dir}/checkpoint")
        new_batches = [
            b for b in statistics.table.deliveries(spark) if b not in prior_batches
        ]
        run_dfs.append(
            statistics.read(spark, new_batches).withColumn(
                "closed_in_run", F.lit(batch_index + 1)
            )
        )
    return monitor, reduce(DataFrame.unionByName, run_dfs)


def _crash_after_writing(
    spark: SparkSession, monitor: Monitor, checkpoint: str
) -> None:
    """Inject a failure into the last sinks so that a batch is written but not checkpointed."""

    def fail(batch_df: DataFrame, delivery: Delivery) -> None:
        raise RuntimeError(_DRILL_FAILURE)

    try:
        run_once(
            spark,
            replace(monitor, on_windows=[fail], on_transactions=[fail]),
            checkpoint,
        )
    except StreamingQueryException as exc:
        if _DRILL_FAILURE not in str(exc):
            raise
        logging.getLogger(__name__).warning("the monitor stopped: %s", _DRILL_FAILURE)


def _read_wire_fields(spark: SparkSession, topic: Topic, record: Record) -> DataFrame:
    """Decode a topic using its wire field names, except for the timestamp, which is `ts_text`."""
    decoded = decode(topic.read(spark), record).select(*MESSAGE_KEY, *record.schema)
    return record.spell(decoded).withColumnRenamed(record.key("ts_text"), "ts_text")


def _read_outputs(spark: SparkSession, monitor: Monitor) -> dict[str, DataFrame]:
    return {
        "decisions": decode(
            monitor.decisions.read(spark), monitor.dialect.decision.only("status")
        ),
        "ledger": Ledger(monitor.ledger, monitor.dialect).read(spark),
        "statistics": monitor.statistics_table.read(spark),
    }


def _compute_control_totals(outputs: Mapping[str, DataFrame]) -> DataFrame:
    """Return each output's row count and rejection count (null if it has no decision columns)."""

    def compute_totals(name: str, df: DataFrame) -> DataFrame:
        if "status" in df.columns:
            rejected_count = F.count_if(is_rejected())
        elif "rejected_count" in df.columns:
            rejected_count = sum_or_zero("rejected_count")
        else:
            rejected_count = F.lit(None).cast("bigint")
        totals = df.agg(F.lit(name), F.count("*"), rejected_count)
        return totals.toDF("output_name", "row_count", "rejected_count")

    return reduce(
        DataFrame.unionByName, (compute_totals(*output) for output in outputs.items())
    )
