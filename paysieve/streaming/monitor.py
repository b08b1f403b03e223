"""Streaming monitor that screens a transaction topic and keeps its derived outputs up to date."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.operators.alerts import build_alerts
from paysieve.operators.messages import with_arrival_columns, decode, encode
from paysieve.operators.screening import classify, screen
from paysieve.operators.windows import (
    compute_clock_guarded_statistics,
    compute_window_statistics,
)
from paysieve.records import ARRIVAL_SCHEMA, ENGLISH, LEDGER_SCHEMA, Dialect
from paysieve.rules import DEFAULT_RULES, Rules
from paysieve.sources.outputs import Ledger, RecordTable, alert_table, statistics_csv
from paysieve.sources.tables import Delivery
from paysieve.sources.topics import StartFrom, Topic
from paysieve.sources.upserts import MaintenancePolicy
from paysieve.streaming.group import QueryGroup, Sink

TRANSACTION_QUERY = "monitor/transactions"
WINDOW_QUERY = "monitor/windows"


@dataclass(frozen=True, kw_only=True)
class Monitor:
    """Configures and runs a transaction monitor. Omitted outputs are not computed.

    The monitor runs two queries. A stateless, shuffle-free query writes every message, including
    late and undecodable ones, to the ledger and the decisions topic. A stateful query aggregates
    windows and emits each once, when it closes. Both ignore the source's rate limit and read all
    available input as one batch, since splitting it could make rows late or emit a correction
    before its original. The ledger is loaded in chunks only if it is the sole row-level output.

    Attributes:
        source: Input transaction topic.
        dialect: Naming convention of the source and all outputs.
        start_from: Starting position, which determines if the first run skips existing messages.
        max_lead: If set, an event time more than this far ahead of its arrival time is replaced by
            the arrival time. Otherwise one fast clock closes every producer's windows early.
        ledger: Ledger directory.
        upkeep: Policy for compacting the ledger and cleaning up superseded files.
        decisions: Output topic with one decision per message.
        statistics: CSV output directory for closed windows.
        statistics_topic: Output topic with one message per closed window.
        statistics_dialect: Dialect of `statistics_topic`, if it differs from `dialect`.
        alerts: Alert table directory.
        on_transactions: Additional sinks for each batch of screened transactions.
        on_windows: Additional sinks for each batch of closed windows.
    """

    source: Topic
    dialect: Dialect = ENGLISH
    rules: Rules = DEFAULT_RULES
    start_from: StartFrom = "latest"
    max_lead: timedelta | None = None
    ledger: str | None = None
    upkeep: MaintenancePolicy = MaintenancePolicy()
    decisions: Topic | None = None
    statistics: str | None = None
    statistics_topic: Topic | None = None
    statistics_dialect: Dialect | None = None
    alerts: str | None = None
    on_transactions: Sequence[Sink] = ()
    on_windows: Sequence[Sink] = ()

    @property
    def statistics_table(self) -> RecordTable:
        return statistics_csv(
            self.statistics, self.dialect, guarded=self.max_lead is not None
        )

    def start(self, group: QueryGroup) -> None:
        row_sinks = self._row_sinks()
        window_sinks = self._window_sinks()
        if not (row_sinks or window_sinks):
            raise ValueError("a monitor needs at least one output")
        for topic in filter(None, (self.decisions, self.statistics_topic)):
            topic.create(group.spark)

        spark = group.spark
        checkpoint_dir = group.progress_folder("monitor")
        if window_sinks:
            messages_df = self.source.uncut().subscribe(
                spark, self.start_from, checkpoint_dir
            )
            group.start(WINDOW_QUERY, self._closed_windows(messages_df), *window_sinks)
        if row_sinks:
            requires_ordering = self.decisions or self.on_transactions
            source = (
                self.source.uncut()
                if requires_ordering
                else self.source.in_portions(spark)
            )
            messages_df = source.subscribe(spark, self.start_from, checkpoint_dir)
            screened_df = classify(
                decode(messages_df, self.dialect.transaction), self.rules
            )
            output_df = screened_df.select(*ARRIVAL_SCHEMA, *LEDGER_SCHEMA)
            group.start(TRANSACTION_QUERY, output_df, *row_sinks, stateless=True)

    def _closed_windows(self, messages_df: DataFrame) -> DataFrame:
        record_format = self.dialect.transaction.only("ts_text", "amount")
        screened_df = screen(decode(messages_df, record_format), self.rules)
        if self.max_lead is None:
            return compute_window_statistics(screened_df, self.rules)
        return compute_clock_guarded_statistics(screened_df, self.max_lead, self.rules)

    def _row_sinks(self) -> list[Sink]:
        sinks = []
        if self.ledger:
            sinks.append(Ledger(self.ledger, self.dialect, self.upkeep).upsert)
        if self.decisions:
            sinks.append(self._publish_decisions)
        return [*sinks, *self.on_transactions]

    def _window_sinks(self) -> list[Sink]:
        sinks = []
        if self.statistics:
            sinks.append(self.statistics_table.append)
        if self.statistics_topic:
            sinks.append(self._publish_statistics)
        if self.alerts:
            sinks.append(self._log_alerts)
        return [*sinks, *self.on_windows]

    def _publish_decisions(self, screened_df: DataFrame, delivery: Delivery) -> None:
        self.decisions.publish(encode(screened_df, self.dialect.decision), delivery)

    def _publish_statistics(self, windows_df: DataFrame, delivery: Delivery) -> None:
        record_format = (self.statistics_dialect or self.dialect).statistics
        sequenced_df = with_arrival_columns(windows_df, F.unix_micros("window_start"))
        self.statistics_topic.publish(encode(sequenced_df, record_format), delivery)

    def _log_alerts(self, windows_df: DataFrame, delivery: Delivery) -> None:
        alert_table(self.alerts, self.dialect).append(
            build_alerts(windows_df, self.rules), delivery
        )
