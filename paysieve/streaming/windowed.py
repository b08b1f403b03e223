"""Additional event-time aggregations of screened transactions, each streamed to its own table."""

from dataclasses import dataclass, replace
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.times import HOUR, SECOND, shift_timestamp
from paysieve.operators.alerts import is_alerting
from paysieve.operators.screening import transaction_counts
from paysieve.operators.windows import (
    SESSION_GAP,
    aggregate_windows,
    build_customer_sessions,
)
from paysieve.records import COUNTS_SCHEMA, WINDOW
from paysieve.rules import DEFAULT_RULES, Rules
from paysieve.sources.tables import AppendTable, Delivery
from paysieve.sources.upserts import UpsertTable
from paysieve.streaming.group import QueryGroup


@dataclass(frozen=True)
class RejectionLog:
    """Logs the rejection count of every closed window, whether or not it triggers an alert."""

    path: str
    rules: Rules = DEFAULT_RULES

    @property
    def table(self) -> AppendTable:
        schema = {**WINDOW, "rejected_count": "bigint", "logged_at": "timestamp"}
        return AppendTable(self.path, schema)

    def start(self, group: QueryGroup, screened: DataFrame) -> None:
        windows = aggregate_windows(screened, transaction_counts(), self.rules)
        log_entries = windows.withColumn("logged_at", F.current_timestamp())
        group.start("rejection-log", log_entries, self.table.create(group.spark).append)


@dataclass(frozen=True)
class BankAlerts:
    """Raises rejection alerts separately for each source bank and each destination bank."""

    path: str
    rules: Rules = DEFAULT_RULES

    @property
    def table(self) -> AppendTable:
        schema = {
            "window_start": "timestamp",
            "side": "string",
            "bank": "string",
            **COUNTS_SCHEMA,
        }
        return AppendTable(self.path, schema)

    def start(self, group: QueryGroup, screened: DataFrame) -> None:
        self.table.create(group.spark)
        bank_cols = [
            F.col(f"{side}_entity").alias(side) for side in ("source", "destination")
        ]
        unpivoted = screened.unpivot(
            ["event_time", "status"], bank_cols, "side", "bank"
        )
        windows = aggregate_windows(
            unpivoted, transaction_counts(), self.rules, ["side", "bank"]
        )
        group.start(
            "bank-alerts", windows.filter(is_alerting(self.rules)), self._append
        )

    def _append(self, alerts: DataFrame, delivery: Delivery) -> None:
        # Drop rows with a null bank only at the sink, so that they still advance the watermark.
        self.table.append(alerts.dropna(subset=["bank"]), delivery)


@dataclass(frozen=True)
class SlidingAlerts:
    """Evaluates a sliding window every `slide` to catch bursts that span two tumbling windows."""

    path: str
    rules: Rules = DEFAULT_RULES
    slide: timedelta = 10 * SECOND

    @property
    def table(self) -> AppendTable:
        return AppendTable(self.path, {**WINDOW, **COUNTS_SCHEMA})

    def start(self, group: QueryGroup, screened: DataFrame) -> None:
        windows = aggregate_windows(
            screened, transaction_counts(), self.rules, slide=self.slide
        )
        alerts = windows.filter(is_alerting(self.rules))
        group.start("sliding-alerts", alerts, self.table.create(group.spark).append)


@dataclass(frozen=True)
class CustomerSessions:
    """Logs each customer's session windows as they close."""

    path: str
    rules: Rules = DEFAULT_RULES
    gap: timedelta = SESSION_GAP

    @property
    def table(self) -> AppendTable:
        bounds = {"session_start": "timestamp", "session_end": "timestamp"}
        schema = {
            "customer": "string",
            **bounds,
            **COUNTS_SCHEMA,
            "max_amount": "double",
        }
        return AppendTable(self.path, schema)

    def start(self, group: QueryGroup, screened: DataFrame) -> None:
        sessions = build_customer_sessions(screened, self.rules, self.gap)
        group.start(
            "sessions",
            sessions,
            self.table.create(group.spark).append,
            large_state=True,
        )


@dataclass(frozen=True)
class LiveWindows:
    """Upserts each window's counts as events arrive, using `patience` as the watermark delay."""

    path: str
    rules: Rules = DEFAULT_RULES
    patience: timedelta = HOUR

    @cached_property
    def table(self) -> UpsertTable:
        # A window's count increases with every update, so it also serves as the version column.
        schema = {**WINDOW, **COUNTS_SCHEMA, "last_event": "timestamp"}
        return UpsertTable(
            self.path, schema, ["window_start"], order_by=["total_transactions"]
        )

    def start(self, group: QueryGroup, screened: DataFrame) -> None:
        measures = [*transaction_counts(), F.max("event_time").alias("last_event")]
        windows = aggregate_windows(
            screened, measures, replace(self.rules, delay=self.patience)
        )
        group.start("live-windows", windows, self.table.upsert, output_mode="update")

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current counts with `alert` and `settled` (closed by the watermark) flags."""
        windows = self.table.read(spark)
        max_event_time = windows.agg(F.max("last_event")).scalar()
        return windows.select(
            "window_start",
            *COUNTS_SCHEMA,
            is_alerting(self.rules).alias("alert"),
            (shift_timestamp("window_end", self.patience) <= max_event_time).alias(
                "settled"
            ),
        )
