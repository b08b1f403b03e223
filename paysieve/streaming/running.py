"""Streaming jobs that keep their state in a table, which each micro-batch reads and updates.

Spark's per-key stateful operators send all rows for a key to one task. Processing whole batches
instead lets these jobs aggregate before the shuffle and split hot keys across tasks. Each job
writes its results before its state, so a crash in between only replays an idempotent write.
Batches must arrive in input order.
"""

from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.columns import sum_or_zero
from paysieve.functions.money import cents
from paysieve.operators import frequent
from paysieve.operators.alerts import is_alerting
from paysieve.operators.latest import latest_by_key
from paysieve.operators.limits import (
    ALERT_COOLDOWN,
    CUSTOMER_DAY_KEYS,
    apply_cooldown,
    apply_daily_limit,
    select_daily_limit_payments,
)
from paysieve.rules import DEFAULT_RULES, Rules
from paysieve.sources.scratch import cached, scratch_scope
from paysieve.sources.tables import AppendTable, Delivery, SnapshotTable
from paysieve.sources.upserts import PRIVATE_TABLE_POLICY, UpsertTable
from paysieve.streaming.group import QueryGroup

# Amounts of at least this magnitude are treated as data errors and excluded from sums.
_IMPLAUSIBLE_AMOUNT = 1e12
# Date pruning has no benefit for a batch with more distinct days than this.
_MAX_LISTED_DAYS = 100


@dataclass(frozen=True)
class DailyLimit:
    """Applies the amount limit to each customer's running total per UTC event date."""

    path: str
    rules: Rules = DEFAULT_RULES

    @property
    def table(self) -> AppendTable:
        schema = {
            "seq": "bigint",
            "customer": "string",
            "event_date": "date",
            "cents": "bigint",
            "status": "string",
            "spent_cents": "bigint",
        }
        return AppendTable(f"{self.path}/decisions", schema)

    @cached_property
    def state(self) -> UpsertTable:
        # Daily totals never decrease, so the maximum is also the latest value.
        schema = {
            name: self.table.schema[name]
            for name in (*CUSTOMER_DAY_KEYS, "spent_cents")
        }
        return UpsertTable(
            f"{self.path}/spent",
            schema,
            CUSTOMER_DAY_KEYS,
            ["spent_cents"],
            PRIVATE_TABLE_POLICY,
        )

    def start(self, group: QueryGroup, screened_df: DataFrame) -> None:
        self.table.create(group.spark)
        group.start("daily-limit", select_daily_limit_payments(screened_df), self.apply)

    def apply(self, payments_df: DataFrame, delivery: Delivery) -> None:
        spark = payments_df.sparkSession
        with scratch_scope(spark), cached(payments_df), cached(
            self.spent_before(payments_df)
        ) as prior_totals_df:
            self.table.append(
                apply_daily_limit(payments_df, prior_totals_df, self.rules), delivery
            )
        decisions_df = self.table.read(spark, [delivery])
        totals_df = decisions_df.groupBy(CUSTOMER_DAY_KEYS).agg(
            F.max("spent_cents").alias("spent_cents")
        )
        self.state.upsert(totals_df, delivery)

    def spent_before(self, payments_df: DataFrame) -> DataFrame:
        """Return the stored daily totals for these payments, pruning other dates from the scan."""
        prior_totals_df = self.state.look_up(payments_df)
        epoch_days = (
            payments_df.select(F.unix_date("event_date"))
            .distinct()
            .take(_MAX_LISTED_DAYS + 1)
        )
        if len(epoch_days) > _MAX_LISTED_DAYS:
            return prior_totals_df
        dates = [F.date_from_unix_date(F.lit(day)) for (day,) in epoch_days]
        return prior_totals_df.filter(F.col("event_date").isin(dates))


@dataclass(frozen=True)
class AlertCooldown:
    """Notifies once per burst by suppressing a monitor's alerts for `pause` after notifying."""

    path: str
    rules: Rules = DEFAULT_RULES
    pause: timedelta = ALERT_COOLDOWN

    @property
    def table(self) -> AppendTable:
        schema = {
            **self.state.schema,
            "notified": "boolean",
            "notified_offset": "bigint",
        }
        return AppendTable(f"{self.path}/alerts", schema)

    @cached_property
    def state(self) -> SnapshotTable:
        schema = {
            "msg_partition": "int",
            "msg_offset": "bigint",
            "window_start": "timestamp",
            "rejected_count": "bigint",
        }
        return SnapshotTable(f"{self.path}/last-notified", schema)

    def start(self, group: QueryGroup, statistics: DataFrame) -> None:
        self.table.create(group.spark)
        alerts_df = statistics.filter(is_alerting(self.rules)).dropna(
            subset=["window_start"]
        )
        group.start("alert-cooldown", alerts_df.select(*self.state.schema), self.apply)

    def apply(self, alerts_df: DataFrame, delivery: Delivery) -> None:
        spark = alerts_df.sparkSession
        with scratch_scope(spark), cached(alerts_df):
            self.table.append(
                apply_cooldown(alerts_df, self.state.read(spark), self.pause), delivery
            )
        notified_df = (
            self.table.read(spark, [delivery])
            .filter("notified")
            .select(*self.state.schema)
        )

        def merge_notifications(state_df: DataFrame) -> DataFrame:
            return latest_by_key(
                state_df.unionByName(notified_df), ["msg_partition"], ["window_start"]
            )

        self.state.update(spark, delivery, merge_notifications)


@dataclass(frozen=True)
class LedgerTotals:
    """Maintains accepted and rejected totals per bank, retracting superseded versions."""

    path: str

    @cached_property
    def table(self) -> SnapshotTable:
        schema = {
            "source_entity": "string",
            "status": "string",
            "total_transactions": "bigint",
            "total_cents": "bigint",
        }
        return SnapshotTable(f"{self.path}/totals", schema)

    @cached_property
    def state(self) -> UpsertTable:
        schema = {
            "id": "string",
            "seq": "bigint",
            "source_entity": "string",
            "status": "string",
            "cents": "bigint",
        }
        return UpsertTable(
            f"{self.path}/counted", schema, ["id"], ["seq"], PRIVATE_TABLE_POLICY
        )

    def start(self, group: QueryGroup, screened_df: DataFrame) -> None:
        valid_amount = F.when(F.abs("amount") < _IMPLAUSIBLE_AMOUNT, F.col("amount"))
        entries_df = screened_df.withColumn("cents", cents(valid_amount)).select(
            *self.state.schema
        )
        group.start("ledger-totals", entries_df, self.apply)

    def apply(self, entries_df: DataFrame, delivery: Delivery) -> None:
        def update_totals(totals_df: DataFrame) -> DataFrame:
            previous_df = self.state.look_up(entries_df)
            latest_df = latest_by_key(
                entries_df.unionByName(previous_df), ["id"], ["seq"]
            )
            sum_exprs = (
                sum_or_zero(name).alias(name)
                for name in ("total_transactions", "total_cents")
            )
            return (
                totals_df.union(_signed_deltas(latest_df, 1))
                .union(_signed_deltas(previous_df, -1))
                .groupBy("source_entity", "status")
                .agg(*sum_exprs)
                .filter(F.col("total_transactions") > 0)
            )

        with cached(entries_df):
            self.table.update(entries_df.sparkSession, delivery, update_totals)
            self.state.upsert(entries_df.dropna(subset=["id"]), delivery)


def _signed_deltas(entries_df: DataFrame, sign: int) -> DataFrame:
    return entries_df.select(
        "source_entity", "status", F.lit(sign), F.col("cents") * sign
    )


@dataclass(frozen=True)
class HeavyHitterTracker:
    """Tracks a stream's most frequent customers in a summary bounded in size by `counters`."""

    path: str
    counters: int = frequent.MAX_ITEMS_TRACKED

    @cached_property
    def state(self) -> SnapshotTable:
        return SnapshotTable(self.path, frequent.SUMMARY_SCHEMA)

    def start(self, group: QueryGroup, transactions: DataFrame) -> None:
        group.start("heavy-customers", transactions.select("customer"), self.apply)

    def apply(self, batch_df: DataFrame, delivery: Delivery) -> None:
        def merge_batch(summary_df: DataFrame) -> DataFrame:
            return frequent.update_summary(summary_df, batch_df, self.counters)

        self.state.update(batch_df.sparkSession, delivery, merge_batch)

    def read(self, spark: SparkSession, min_share: float = 0.005) -> DataFrame:
        return frequent.heavy_customers(
            self.state.read(spark), min_share, self.counters
        )
