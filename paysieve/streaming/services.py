"""Supporting services: publisher, alerting, live feed, dialect bridge and ledger upserts."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from paysieve.functions.times import parse_instant, format_utc
from paysieve.operators.alerts import build_alerts
from paysieve.operators.feed import (
    FEED_SIZE,
    format_for_display,
    get_latest_arrivals,
    newest,
)
from paysieve.operators.messages import with_arrival_columns, decode, encode
from paysieve.operators.screening import classify, is_rejected
from paysieve.records import (
    ENGLISH,
    MESSAGE_SCHEMA,
    SPANISH,
    TRANSACTION_SCHEMA,
    WINDOW,
    Dialect,
)
from paysieve.rules import DEFAULT_RULES, Rules
from paysieve.sources.outputs import (
    Ledger,
    RecordTable,
    feed_table,
    message_alert_table,
)
from paysieve.sources.scratch import cached
from paysieve.sources.tables import AppendTable, Delivery, SnapshotTable
from paysieve.sources.topics import StartFrom, Topic
from paysieve.streaming.group import QueryGroup


@dataclass(frozen=True, kw_only=True)
class Publisher:
    """Publishes each row of a transaction table once, as a JSON message, in `seq` order.

    Files added to the table later are also published.
    """

    source: AppendTable
    topic: Topic
    dialect: Dialect = ENGLISH

    def start(self, group: QueryGroup) -> None:
        self.topic.create(group.spark)
        transactions_df = with_arrival_columns(
            self.source.stream(group.spark), F.col("seq")
        )
        group.start(
            "publisher",
            encode(transactions_df, self.dialect.published),
            self.topic.publish,
        )


@dataclass(frozen=True, kw_only=True)
class AlertService:
    """Logs an alert for every statistics message that reports too many rejections.

    Alerts are evaluated per message, not per window, so duplicate messages produce duplicate
    alerts. A message with unparseable window bounds still alerts; one with an unparseable count
    does not.
    """

    source: Topic
    alerts: str
    dialect: Dialect = SPANISH
    rules: Rules = DEFAULT_RULES
    start_from: StartFrom = "latest"

    @property
    def table(self) -> RecordTable:
        return message_alert_table(self.alerts, self.dialect)

    def start(self, group: QueryGroup) -> None:
        checkpoint_dir = group.progress_folder("alert-service")
        messages_df = self.source.subscribe(
            group.spark, self.start_from, checkpoint_dir
        )
        statistics_df = decode(
            messages_df, self.dialect.statistics.only(*WINDOW, "rejected_count")
        )
        alerts_df = build_alerts(statistics_df, self.rules).select(
            *self.table.record.schema
        )
        group.start("alert-service/alerts", alerts_df, self.table.append)


@dataclass(frozen=True, kw_only=True)
class LiveFeed:
    """Maintains a table of the latest decisions by arrival, formatted for a dashboard."""

    source: Topic
    feed: str
    size: int = FEED_SIZE
    dialect: Dialect = SPANISH
    start_from: StartFrom = "latest"

    @cached_property
    def table(self) -> SnapshotTable:
        return feed_table(self.feed)

    def start(self, group: QueryGroup) -> None:
        checkpoint_dir = group.progress_folder("live-feed")
        messages_df = self.source.subscribe(
            group.spark, self.start_from, checkpoint_dir
        )
        group.start("live-feed/rows", messages_df.drop("key"), self._refresh)

    def _refresh(self, messages_df: DataFrame, delivery: Delivery) -> None:
        # The latest messages almost always fill the feed; parse the whole batch only as a fallback.
        with cached(
            self._shown(get_latest_arrivals(messages_df, 2 * self.size))
        ) as latest_df:
            incoming_df = (
                latest_df
                if latest_df.count() >= self.size
                else self._shown(messages_df)
            )

            def merge_into_feed(feed_df: DataFrame) -> DataFrame:
                return newest(
                    feed_df.drop("feed_rank").unionByName(incoming_df), self.size
                )

            self.table.update(messages_df.sparkSession, delivery, merge_into_feed)

    def _shown(self, messages_df: DataFrame) -> DataFrame:
        return format_for_display(decode(messages_df, self.dialect.decision))


@dataclass(frozen=True, kw_only=True)
class DialectBridge:
    """Republishes transactions in another dialect, with UTC event times at second precision.

    Corrupt and all-null messages are written byte for byte to the dead-letter path `set_aside`.
    """

    source: Topic
    target: Topic
    set_aside: str
    source_dialect: Dialect = ENGLISH
    target_dialect: Dialect = SPANISH
    start_from: StartFrom = "latest"

    def start(self, group: QueryGroup) -> None:
        self.target.create(group.spark)
        source = self.source.uncut()
        messages_df = source.subscribe(
            group.spark, self.start_from, group.progress_folder("bridge")
        )
        has_fields = F.greatest(
            *(F.col(name).isNotNull() for name in TRANSACTION_SCHEMA)
        )
        flagged_df = (
            decode(messages_df, self.source_dialect.transaction)
            .withColumn("usable", has_fields & ~F.col("corrupt"))
            .withColumn("payload", F.when(~F.col("usable"), F.col("payload")))
        )
        sinks = self._republish, self._put_aside
        group.start("bridge/messages", flagged_df, *sinks, stateless=True)

    def _republish(self, batch_df: DataFrame, delivery: Delivery) -> None:
        utc_ts_text = format_utc(parse_instant(F.col("ts_text")), separator="T")
        valid_df = batch_df.filter("usable").withColumn("ts_text", utc_ts_text)
        self.target.publish(encode(valid_df, self.target_dialect.transaction), delivery)

    def _put_aside(self, batch_df: DataFrame, delivery: Delivery) -> None:
        AppendTable(self.set_aside, MESSAGE_SCHEMA).append(
            batch_df.filter(~F.col("usable")), delivery
        )


@dataclass(frozen=True, kw_only=True)
class LedgerUpsertService:
    """Screens new rows of a transaction table and upserts them into an auto-compacted ledger.

    Later batches overwrite rows from earlier ones; within a batch, `seq` determines precedence.
    If `audit` is set, full ledger counts are appended to a table at that path after each batch.
    """

    source: AppendTable
    ledger: Ledger
    rules: Rules = DEFAULT_RULES
    audit: str | None = None

    @property
    def audit_table(self) -> AppendTable:
        bigint_cols = (
            "batch",
            "batch_rows",
            "ledger_rows",
            "rejected_count",
            "stored_rows",
        )
        schema = {"last_arrival": "timestamp", **dict.fromkeys(bigint_cols, "bigint")}
        return AppendTable(self.audit, schema)

    def start(self, group: QueryGroup) -> None:
        if self.audit:
            self.audit_table.create(group.spark)
        screened_df = classify(self.source.stream(group.spark), self.rules)
        timestamped_df = screened_df.withColumn("received_at", F.col("arrived_at"))
        group.start(
            "ledger-keeper",
            with_arrival_columns(timestamped_df, F.col("seq")),
            self._take_in,
        )

    def _take_in(self, batch_df: DataFrame, delivery: Delivery) -> None:
        if not self.audit:
            self.ledger.upsert(batch_df, delivery)
            return
        # Collect batch metrics during the write, since each extra action would rescan the batch.
        spark = batch_df.sparkSession
        observation = Observation()
        max_received_micros = F.unix_micros(F.max("received_at")).alias("last")
        self.ledger.upsert(
            batch_df.observe(
                observation, max_received_micros, F.count("*").alias("rows")
            ),
            delivery,
        )
        counts_df = self.ledger.read(spark).agg(
            F.count("*").alias("ledger_rows"),
            F.count_if(is_rejected()).alias("rejected_count"),
        )
        audit_metrics = {
            "last_arrival": F.timestamp_micros(F.lit(observation.get["last"])),
            "batch": F.lit(delivery.number),
            "batch_rows": F.lit(observation.get["rows"]),
            "stored_rows": self.ledger.table.stored(spark).groupBy().count().scalar(),
        }
        self.audit_table.append(counts_df.withColumns(audit_metrics), delivery)
