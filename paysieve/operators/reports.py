"""Reports on the ledger by bank and by customer."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysieve.functions.columns import sum_or_zero
from paysieve.functions.money import cents, finite_or_null, is_payment
from paysieve.functions.times import utc_date
from paysieve.operators.latest import top_per_group
from paysieve.operators.ordered import GroupSum, RunningSum, add_group_measures
from paysieve.operators.screening import is_rejected, transaction_counts
from paysieve.records import COUNTS_SCHEMA
from paysieve.sources.scratch import materialize


def filter_interbank_transfers(ledger: DataFrame) -> DataFrame:
    """Return accepted payments between two different banks with a non-null event time."""
    is_interbank = F.col("source_entity") != F.col("destination_entity")
    is_accepted_payment = ~is_rejected() & is_payment(F.col("amount"))
    return ledger.filter(
        is_accepted_payment & is_interbank & F.col("event_time").isNotNull()
    )


def build_bank_report(ledger: DataFrame) -> DataFrame:
    """Aggregate volume and rejections by day, source bank and transaction type, with subtotals.

    `level` is the number of grouping columns, which distinguishes subtotals from null-key groups.
    """
    group_cols = ["event_date", "source_entity", "transaction_type"]
    amount_cols = ["accepted_amount", "rejected_amount"]
    payment_amount = F.when(is_payment(F.col("amount")), F.col("amount"))
    # Pre-aggregate to the finest grain, because a rollup duplicates its input once per level.
    pre_aggregated = (
        ledger.withColumn("event_date", utc_date("event_time"))
        .groupBy(group_cols)
        .agg(
            *transaction_counts(),
            F.sum(F.when(~is_rejected(), payment_amount)).alias("accepted_amount"),
            F.sum(F.when(is_rejected(), payment_amount)).alias("rejected_amount"),
        )
    )
    rolled_up = pre_aggregated.rollup(group_cols).agg(
        (len(group_cols) - F.bit_count(F.grouping_id())).alias("level"),
        *(sum_or_zero(name).alias(name) for name in (*COUNTS_SCHEMA, *amount_cols)),
    )
    rejection_rate = (F.col("rejected_count") / F.col("total_transactions")).alias(
        "rejection_rate"
    )
    return rolled_up.select(
        "level", *group_cols, *COUNTS_SCHEMA, rejection_rate, *amount_cols
    )


def compute_net_flows(ledger: DataFrame) -> DataFrame:
    """Compute daily gross and net flows in cents per bank pair; `bank_a` is the name that sorts first."""
    is_a_to_b = F.col("source_entity") < F.col("destination_entity")
    return (
        filter_interbank_transfers(ledger)
        .withColumn("cents", cents(F.col("amount")))
        .groupBy(
            utc_date("event_time").alias("event_date"),
            F.least("source_entity", "destination_entity").alias("bank_a"),
            F.greatest("source_entity", "destination_entity").alias("bank_b"),
        )
        .agg(
            F.count("*").alias("transfers"),
            sum_or_zero(F.when(is_a_to_b, F.col("cents"))).alias("a_to_b_cents"),
            sum_or_zero(F.when(~is_a_to_b, F.col("cents"))).alias("b_to_a_cents"),
        )
        .withColumn("net_cents", F.col("a_to_b_cents") - F.col("b_to_a_cents"))
    )


def rank_rejected_customers(ledger: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each source bank's `top_n` customers by rejection count, breaking ties by ascending name."""
    rejected_amount = F.when(is_rejected(), finite_or_null(F.col("amount")))
    customer_totals = (
        ledger.dropna(subset=["source_entity", "customer"])
        .groupBy("source_entity", "customer")
        .agg(
            *transaction_counts(), sum_or_zero(rejected_amount).alias("rejected_amount")
        )
        .filter(F.col("rejected_count") > 0)
    )
    order_by = [F.desc("rejected_count"), F.asc("customer")]
    return top_per_group(
        customer_totals, ["source_entity"], order_by, top_n, "customer_rank"
    ).select(
        "source_entity", "customer_rank", "customer", *COUNTS_SCHEMA, "rejected_amount"
    )


def profile_customers(ledger: DataFrame) -> DataFrame:
    """Summarize each customer's activity, amounts (with exact median), destinations and most used bank."""
    payment_amount = F.when(is_payment(F.col("amount")), F.col("amount")).alias("paid")
    transactions = materialize(
        ledger.dropna(subset=["customer"]).select(
            "customer",
            "seq",
            "source_entity",
            "destination_entity",
            "event_time",
            "status",
            payment_amount,
        )
    )
    activity = transactions.groupBy("customer").agg(
        *transaction_counts(),
        F.avg("paid").alias("avg_amount"),
        F.max("paid").alias("max_amount"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        F.count_distinct("destination_entity").alias("destinations"),
    )
    return (
        activity.join(_median_payments(transactions), "customer", "left")
        .join(_most_used_banks(transactions), "customer", "left")
        .select(
            "customer",
            *COUNTS_SCHEMA,
            "avg_amount",
            "median_amount",
            "max_amount",
            "first_seen",
            "last_seen",
            "destinations",
            "usual_bank",
        )
    )


def _median_payments(transactions: DataFrame) -> DataFrame:
    """Compute medians by rank, since Spark's `median` buffers all of a customer's amounts in one task."""
    payments = transactions.select("customer", "paid", "seq").dropna(subset=["paid"])
    ranked = add_group_measures(
        payments,
        ["customer"],
        ["paid"],
        up_to=RunningSum(F.lit(1)),
        among=GroupSum(F.lit(1)),
    )
    lower_median = F.min(F.when(2 * F.col("up_to") >= F.col("among"), F.col("paid")))
    upper_median = F.min(F.when(2 * F.col("up_to") > F.col("among"), F.col("paid")))
    return ranked.groupBy("customer").agg(
        (lower_median / 2 + upper_median / 2).alias("median_amount")
    )


def _most_used_banks(transactions: DataFrame) -> DataFrame:
    bank_counts = (
        transactions.dropna(subset=["source_entity"])
        .groupBy("customer", "source_entity")
        .count()
    )
    most_used = F.min(F.struct(-F.col("count"), "source_entity"))["source_entity"]
    return bank_counts.groupBy("customer").agg(most_used.alias("usual_bank"))


def stratified_sample(
    ledger: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Randomly sample up to `sample_size` rows per event date and status.

    Rows are ranked by a hash of `seq` and the seed, so the sample is reproducible and independent
    of row order. `weight` is the number of rows that each sampled row represents.
    """
    strata_cols = ["event_date", "status"]
    transactions = ledger.withColumn("event_date", utc_date("event_time"))
    hash_order = [F.xxhash64("seq", F.lit(seed)), F.col("seq")]
    sampled = top_per_group(transactions, strata_cols, hash_order, sample_size, "lot")
    stratum_counts = transactions.groupBy(strata_cols).agg(
        F.count("*").alias("stratum_rows")
    )

    stratum_key = F.struct(*strata_cols).alias("stratum")
    sample_index = (
        F.row_number()
        .over(Window.partitionBy(strata_cols).orderBy("seq"))
        .alias("draw")
    )
    weight = F.col("stratum_rows") / F.least("stratum_rows", F.lit(sample_size))
    return (
        sampled.select(stratum_key, *strata_cols, sample_index, "seq", "id", "amount")
        .join(stratum_counts.select(stratum_key, "stratum_rows"), "stratum")
        .withColumn("weight", weight)
        .drop("stratum")
    )
