"""Flag transactions from customers with a fraud confirmed before the transaction arrived."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.operators.ordered import EarlierMax, RunningSum, add_group_measures
from paysieve.sources.scratch import cached, materialize, scratch_scope
from paysieve.sources.tables import AppendTable, Delivery, SnapshotTable
from paysieve.sources.upserts import UpsertTable
from paysieve.streaming.group import QueryGroup

_TRANSACTION_SCHEMA = {
    "seq": "bigint",
    "id": "string",
    "customer": "string",
    "status": "string",
}
_REVIEW_SCHEMA = {"review_id": "bigint", "id": "string", "at": "timestamp"}
_LISTING_SCHEMA = {"listed_at": "timestamp", "confirmed_frauds": "bigint"}


@dataclass(frozen=True)
class FraudWatchlist:
    """Maintains a customer watchlist from analyst verdicts and flags matching transactions.

    A fraud verdict is attributed to the customer on the latest version of the transaction as of
    the review time. Later verdicts and corrections do not revert it. The two streams must advance
    together, or the verdict stream must lead: a verdict is buffered until a later transaction
    arrives.

    Each micro-batch writes its flags first, then its state tables in reverse dependency order.
    A retry after a crash therefore reads unchanged state for every write that is still pending.
    """

    path: str

    @property
    def table(self) -> AppendTable:
        return AppendTable(
            f"{self.path}/flags", {**_TRANSACTION_SCHEMA, **_LISTING_SCHEMA}
        )

    @property
    def watchlist(self) -> UpsertTable:
        schema = {"customer": "string", **_LISTING_SCHEMA}
        return UpsertTable(
            f"{self.path}/watchlist", schema, ["customer"], ["confirmed_frauds"]
        )

    @property
    def frauds(self) -> UpsertTable:
        schema = {"customer": "string", "id": "string", "at": "timestamp"}
        return UpsertTable(f"{self.path}/frauds", schema, ["customer", "id"], ["at"])

    @cached_property
    def waiting(self) -> SnapshotTable:
        return SnapshotTable(f"{self.path}/waiting-verdicts", _REVIEW_SCHEMA)

    @property
    def payers(self) -> UpsertTable:
        schema = {name: _TRANSACTION_SCHEMA[name] for name in ("id", "seq", "customer")}
        return UpsertTable(f"{self.path}/payers", schema, ["id"], ["seq"])

    def start(
        self, group: QueryGroup, classified: DataFrame, verdicts: DataFrame
    ) -> None:
        transactions = classified.select(
            *_TRANSACTION_SCHEMA, F.col("arrived_at").alias("at")
        )
        fraud_verdicts = verdicts.filter(F.col("fraud") == 1).dropna(subset=["id"])
        reviews = fraud_verdicts.withColumnRenamed("reviewed_at", "at").select(
            *_REVIEW_SCHEMA
        )
        self.table.create(group.spark)
        events = transactions.unionByName(reviews, allowMissingColumns=True)
        group.start("fraud-watchlist", events, self.apply)

    def apply(self, events: DataFrame, delivery: Delivery) -> None:
        spark = events.sparkSession
        with scratch_scope(spark), cached(events):
            transactions = events.dropna(subset=["seq"]).drop("review_id")
            new_reviews = events.dropna(subset=["review_id"]).select(*_REVIEW_SCHEMA)
            reviews = self.waiting.read(spark).union(new_reviews)
            max_arrival_micros = transactions.agg(F.max(F.unix_micros("at"))).first()[0]
            is_due = F.coalesce(F.unix_micros("at") < max_arrival_micros, F.lit(False))

            frauds = materialize(self._new_frauds(transactions, reviews.filter(is_due)))
            listings = materialize(self._listings(transactions, frauds))
            self.table.append(_flag_transactions(transactions, listings), delivery)
            self.watchlist.upsert(_aggregate_listings(listings, frauds), delivery)
            self.frauds.upsert(frauds, delivery)
            self.waiting.update(spark, delivery, lambda _: reviews.filter(~is_due))
            self.payers.upsert(transactions.dropna(subset=["id"]), delivery)

    def _new_frauds(self, transactions: DataFrame, reviews: DataFrame) -> DataFrame:
        """Return newly confirmed (`customer`, `id`) pairs with their earliest review time, `at`."""
        reviewed = transactions.join(reviews.select("id").distinct(), "id", "left_semi")
        timeline = reviewed.unionByName(reviews, allowMissingColumns=True).withColumns(
            {"is_review": F.isnull("seq"), "number": F.coalesce("seq", "review_id")}
        )
        latest = EarlierMax(F.when(~F.col("is_review"), F.struct("seq", "customer")))
        order_by = ["at", "is_review", "number"]
        with_latest = add_group_measures(
            materialize(timeline), ["id"], order_by, last=latest
        )
        stored = self.payers.look_up(reviews).select(
            "id", F.struct("seq", "customer").alias("old")
        )
        confirmed = (
            with_latest.filter("is_review")
            .join(stored, "id", "left")
            .groupBy(F.greatest("last", "old")["customer"].alias("customer"), "id")
            .agg(F.min("at").alias("at"))
            .dropna(subset=["customer"])
        )
        return confirmed.join(
            self.frauds.look_up(confirmed), ["customer", "id"], "left_anti"
        )

    def _listings(self, transactions: DataFrame, frauds: DataFrame) -> DataFrame:
        """Return stored watchlist entries for the batch's customers, plus one row per new fraud."""
        customers = transactions.select("customer").union(frauds.select("customer"))
        return self.watchlist.look_up(customers).union(
            frauds.select("customer", "at", F.lit(1))
        )


def _aggregate_listings(listings: DataFrame, frauds: DataFrame) -> DataFrame:
    changed = listings.join(
        frauds.select("customer").distinct(), "customer", "left_semi"
    )
    return changed.groupBy("customer").agg(
        F.min("listed_at").alias("listed_at"),
        F.sum("confirmed_frauds").alias("confirmed_frauds"),
    )


def _flag_transactions(transactions: DataFrame, listings: DataFrame) -> DataFrame:
    first_listed = listings.groupBy("customer").agg(
        F.min("listed_at").alias("listed_at")
    )
    flagged = transactions.join(first_listed, "customer").filter(
        F.col("listed_at") < F.col("at")
    )
    listing_events = listings.withColumnRenamed("listed_at", "at")
    timeline = flagged.unionByName(listing_events, allowMissingColumns=True)
    with_totals = add_group_measures(
        materialize(timeline.withColumn("is_listing", F.isnull("seq"))),
        ["customer"],
        ["at", "is_listing"],
        so_far=RunningSum(F.col("confirmed_frauds")),
    )
    return with_totals.filter(~F.col("is_listing")).withColumn(
        "confirmed_frauds", F.col("so_far")
    )
