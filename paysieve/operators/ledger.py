"""Build the ledger, which holds the latest version of each transaction by arrival, and its history."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.functions.columns import sum_or_zero
from paysieve.functions.money import finite_or_null
from paysieve.functions.times import DAY, instant, parse_instant, period_number
from paysieve.operators.latest import null_key_surrogate, latest_by_key
from paysieve.operators.ordered import (
    GroupSum,
    Next,
    Ordering,
    Previous,
    RunningSum,
    add_slice_measures,
    slice_large_groups,
)
from paysieve.operators.screening import classify, is_rejected
from paysieve.records import (
    ARRIVAL_SCHEMA,
    DIALECTS,
    LEDGER_SCHEMA,
    MESSAGE_KEY,
    TRANSACTION_SCHEMA,
)
from paysieve.rules import DEFAULT_RULES, Rules

_NON_KEY_COLUMNS = [name for name in TRANSACTION_SCHEMA if name != "id"]


def build_current_ledger(archive: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Deduplicate the archive by id, keeping the highest `seq`, and classify the result.

    Rows with a null id are all kept. A later row replaces the earlier one entirely, even if it has
    nulls or an older event time.
    """
    # Parse before the shuffle, since a timestamp is a third of the size of its string form.
    parsed = archive.withColumn("event_time", parse_instant(F.col("ts_text")))
    return classify(latest_by_key(parsed, ["id"], ["seq"]), rules)


def build_ledgers_as_of(
    opening: DataFrame,
    archive: DataFrame,
    timestamps: Sequence[datetime],
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build a full ledger snapshot as of each timestamp, with each row's `origin` and `origin_key`.

    The opening rows come first and keep their stored status. Archive rows are then applied in
    `seq` order if they arrived at or before the timestamp.
    """

    def tag_origin(df: DataFrame, origin: str, key: str) -> DataFrame:
        origin_columns = F.lit(origin).alias("origin"), F.col(key).alias("origin_key")
        return df.select(*origin_columns, *LEDGER_SCHEMA, "arrived_at")

    opening_rows = tag_origin(
        opening.withColumn("arrived_at", F.lit(None)), "opening", "row_id"
    )
    snapshot_times = F.array_distinct(
        F.array(*map(instant, timestamps)).cast("array<timestamp>")
    )
    visible_rows = (
        tag_origin(classify(archive, rules), "archive", "seq")
        .union(opening_rows)
        .withColumn("is_later", F.col("origin") == "archive")
        .withColumn("as_of", F.explode(snapshot_times))
        .filter(~F.col("is_later") | (F.col("arrived_at") <= F.col("as_of")))
    )
    snapshots = latest_by_key(visible_rows, ["as_of", "id"], ["is_later", "origin_key"])
    return snapshots.select("as_of", "origin", "origin_key", *LEDGER_SCHEMA)


def build_combined_ledger(
    transactions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build one ledger from all dialects' transactions, with each id's message count per topic."""
    arrival_order = ["arrived_at", "topic", *MESSAGE_KEY]
    counts = {
        f"messages_{name}": F.count_if(F.col("topic") == name) for name in DIALECTS
    }
    latest = (
        transactions.groupBy("id", null_key_surrogate(["id"], arrival_order))
        .agg(
            _last_row_struct(arrival_order, _NON_KEY_COLUMNS),
            *(count.alias(name) for name, count in counts.items()),
        )
        .select("id", "last.*", *counts)
    )
    return classify(latest, rules).select(
        "topic", *MESSAGE_KEY, *LEDGER_SCHEMA, *counts
    )


def build_version_history(
    archive: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build each transaction's SCD Type 2 history, with validity intervals and status changes.

    A row starts a new version if it differs from the previous row for its id. Consecutive
    duplicates are counted in `copies`.
    """
    id_ordering = Ordering(["id"], ["seq"])
    tracked_values = F.struct(*_NON_KEY_COLUMNS, "status")
    with_previous = add_slice_measures(
        slice_large_groups(
            classify(archive.filter(F.col("id").isNotNull()), rules), id_ordering
        ),
        id_ordering,
        previous=Previous(tracked_values),
        number=RunningSum(F.lit(1)),
        all_rows=GroupSum(F.lit(1)),
    )
    status_changed = F.coalesce(
        F.col("status") != F.col("previous.status"), F.lit(False)
    )
    version_starts = with_previous.filter(~tracked_values.eqNullSafe(F.col("previous")))
    versions = add_slice_measures(
        version_starts.withColumn("status_changed", status_changed),
        id_ordering,
        version=RunningSum(F.lit(1)),
        following=Next(F.struct("arrived_at", "number")),
    )
    next_start_row = F.coalesce("following.number", F.col("all_rows") + 1)
    return versions.select(
        "id",
        "version",
        F.col("seq").alias("first_seq"),
        F.col("arrived_at").alias("valid_from"),
        F.col("following.arrived_at").alias("valid_to"),
        (next_start_row - F.col("number")).alias("copies"),
        "amount",
        "status",
        "status_changed",
    )


def compute_daily_closes(archive: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute the ledger's row count and totals at the end of each UTC day on which rows arrived.

    The ledger is not rebuilt for each day. Versions that were never superseded go into a running
    sum, and the others count only on the days they were valid. Nothing is subtracted, so a very
    large amount that was later corrected leaves no residual floating-point error.
    """
    intervals = _aggregate_validity_intervals(archive, rules)
    metrics = ["ledger_rows", "rejected_count", "accepted_amount"]
    is_current = F.col("until").isNull()
    valid_days = F.sequence("since", F.coalesce(F.col("until") - 1, "since"))
    daily_totals = (
        intervals.withColumn("day", F.explode(valid_days))
        .groupBy("day")
        .agg(
            F.bool_or(F.col("day") == F.col("since")).alias("has_arrivals"),
            *(
                sum_or_zero(F.when(is_current, F.col(name))).alias(f"lasting_{name}")
                for name in metrics
            ),
            *(
                sum_or_zero(F.when(~is_current, F.col(name))).alias(name)
                for name in metrics
            ),
        )
        .filter("has_arrivals")
    )
    # An unpartitioned window is safe: only one row per day remains, regardless of data volume.
    day_window = Window.orderBy("day")
    closes = daily_totals.select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("close_date"),
        *(
            (F.sum(f"lasting_{name}").over(day_window) + F.col(name)).alias(name)
            for name in metrics
        ),
    )
    previous_row_count = F.lag("ledger_rows", default=0).over(
        Window.orderBy("close_date")
    )
    return closes.withColumn("new_rows", F.col("ledger_rows") - previous_row_count)


def _aggregate_validity_intervals(archive: DataFrame, rules: Rules) -> DataFrame:
    """Aggregate versions by the range of daily closes, `[since, until)`, at which they were valid."""
    since = period_number("arrived_at", DAY).alias("since")
    daily_latest = latest_by_key(
        archive.select("id", "seq", "amount", since), ["id", "since"], ["seq"]
    )
    id_window = Window.partitionBy("id", null_key_surrogate(["id"], ["seq"])).orderBy(
        "since"
    )
    versions = daily_latest.select(
        "since",
        F.lead("since").over(id_window).alias("until"),
        F.max_by("amount", "seq").over(id_window).alias("amount"),
    )
    return (
        classify(versions, rules)
        .groupBy("since", "until")
        .agg(
            F.count("*").alias("ledger_rows"),
            F.count_if(is_rejected()).alias("rejected_count"),
            F.sum(F.when(~is_rejected(), finite_or_null(F.col("amount")))).alias(
                "accepted_amount"
            ),
        )
    )


def reconcile(
    ledger: DataFrame, order_by: Sequence[str], decisions: DataFrame
) -> DataFrame:
    """Return the ids whose ledger row and latest published decision differ, with a `finding`."""
    compare_columns = ["status", "amount"]
    latest_entries = (
        ledger.dropna(subset=["id"])
        .groupBy("id")
        .agg(_last_row_struct(order_by, compare_columns, "booked"))
    )
    latest_decisions = (
        decisions.dropna(subset=["id"])
        .groupBy("id")
        .agg(
            _last_row_struct(list(ARRIVAL_SCHEMA), compare_columns, "decided"),
            F.count("*").alias("decision_count"),
        )
    )

    def differs(name: str) -> Column:
        return ~F.col("booked")[name].eqNullSafe(F.col("decided")[name])

    finding = (
        F.when(F.col("decided").isNull(), "no_decision")
        .when(F.col("booked").isNull(), "not_in_ledger")
        .when(differs("status"), "status_differs")
        .when(differs("amount"), "amount_differs")
    )
    return (
        latest_entries.join(latest_decisions, "id", "full")
        .select(
            "id",
            finding.alias("finding"),
            *(
                F.col("booked")[name].alias(f"ledger_{name}")
                for name in compare_columns
            ),
            *(
                F.col("decided")[name].alias(f"decision_{name}")
                for name in compare_columns
            ),
            F.coalesce("decision_count", F.lit(0)).alias("decision_count"),
        )
        .dropna(subset=["finding"])
    )


def _last_row_struct(
    order_by: Sequence[str], columns: Sequence[str], alias: str = "last"
) -> Column:
    """Aggregate a group to a struct of the `order_by` columns and `columns` of its last row."""
    return F.max(F.struct(*order_by, *columns)).alias(alias)
