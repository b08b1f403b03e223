"""Detect suspicious customer transaction patterns that the amount limit alone does not catch."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.money import cents, is_payment, limit_in_cents
from paysieve.functions.times import DAY, HOUR, MINUTE, to_micros, micros_between
from paysieve.operators.ordered import (
    Next,
    Previous,
    RunningSum,
    add_group_measures,
    add_trailing_sums,
)
from paysieve.operators.screening import is_rejected
from paysieve.rules import DEFAULT_RULES, Rules
from paysieve.sources.scratch import materialize

_ROUTE_KEYS = ["customer", "destination_entity"]


def detect_velocity_breaches(
    ledger: DataFrame, lookback: timedelta = MINUTE, max_count: int = 5
) -> DataFrame:
    """Return transactions where the customer's rolling count over `lookback` exceeds `max_count`."""
    output_cols = ["seq", "id", "customer", "event_time"]
    transactions = ledger.dropna(subset=["customer", "event_time"]).select(
        *output_cols, is_rejected().cast("int").alias("rejected")
    )
    sum_exprs = {"recent_count": F.lit(1), "recent_rejected": F.col("rejected")}
    rolling_counts = add_trailing_sums(
        materialize(transactions), ["customer"], lookback, **sum_exprs
    )
    return rolling_counts.filter(F.col("recent_count") > max_count).select(
        *output_cols, *sum_exprs
    )


def detect_split_payments(
    ledger: DataFrame, rules: Rules = DEFAULT_RULES, lookback: timedelta = DAY
) -> DataFrame:
    """Return accepted payments where a customer's total to one bank over `lookback` exceeds the limit."""
    output_cols = ["seq", *_ROUTE_KEYS, "event_time"]
    payments = (
        ledger.filter(~is_rejected() & is_payment(F.col("amount")))
        .dropna(subset=[*_ROUTE_KEYS, "event_time"])
        .select(*output_cols, cents(F.col("amount")).alias("cents"))
    )
    rolling_totals = add_trailing_sums(
        materialize(payments),
        _ROUTE_KEYS,
        lookback,
        pieces=F.lit(1),
        total_cents=F.col("cents"),
    )
    over_limit = rolling_totals.filter(
        F.col("total_cents") > limit_in_cents(rules.amount_limit)
    )
    return over_limit.select(*output_cols, "pieces", "total_cents")


def match_retries(ledger: DataFrame, max_gap: timedelta = HOUR) -> DataFrame:
    """Match each rejection to the customer's next accepted payment to the same bank within `max_gap`."""
    transactions = (
        ledger.filter(is_rejected() | (F.col("amount") > 0))
        .dropna(subset=[*_ROUTE_KEYS, "event_time"])
        .select(
            *_ROUTE_KEYS, "seq", "event_time", "amount", is_rejected().alias("rejected")
        )
    )
    accepted_payment = F.when(
        ~F.col("rejected"), F.struct("seq", "event_time", "amount")
    )
    # Rejections sort last on timestamp ties, so the next accepted row is strictly later.
    with_next = add_group_measures(
        materialize(transactions),
        _ROUTE_KEYS,
        ["event_time", "rejected", "seq"],
        following=Next(accepted_payment),
    )
    is_within_gap = micros_between("event_time", "following.event_time") <= to_micros(
        max_gap
    )
    retry = F.when(is_within_gap, F.col("following"))
    return with_next.filter("rejected").select(
        "seq",
        "customer",
        "event_time",
        "amount",
        retry["seq"].alias("retry_seq"),
        retry["event_time"].alias("retry_time"),
        retry["amount"].alias("retry_amount"),
    )


def detect_unusual_payments(
    ledger: DataFrame, factor: int = 10, min_history: int = 5
) -> DataFrame:
    """Return accepted payments above `factor` times the mean of the customer's prior accepted payments.

    A customer needs `min_history` prior accepted payments before one can be flagged. Timestamp
    ties are broken by `seq`.
    """
    output_cols = ["seq", "id", "customer", "event_time"]
    payments = (
        ledger.filter(~is_rejected() & is_payment(F.col("amount")))
        .dropna(subset=["customer", "event_time"])
        .select(*output_cols, cents(F.col("amount")).alias("cents"))
    )
    measures = {"payments": RunningSum(F.lit(1)), "spent": RunningSum(F.col("cents"))}
    running_totals = add_group_measures(
        materialize(payments), ["customer"], ["event_time", "seq"], **measures
    )
    prior_count = F.col("payments") - 1
    prior_total = F.col("spent") - F.col("cents")
    is_outlier = (prior_count >= min_history) & (
        F.col("cents") * prior_count > factor * prior_total
    )
    return running_totals.filter(is_outlier).select(
        *output_cols,
        "cents",
        prior_count.alias("earlier_payments"),
        prior_total.alias("earlier_cents")
    )


def detect_duplicate_charges(
    ledger: DataFrame, max_gap: timedelta = MINUTE
) -> DataFrame:
    """Return payments that duplicate an earlier payment under a different id within `max_gap`."""
    payment_keys = [
        "customer",
        "source_entity",
        "destination_entity",
        "transaction_type",
        "amount",
    ]
    payments = (
        ledger.filter(is_payment(F.col("amount")))
        .dropna(subset=["id", "customer", "event_time"])
        .select(*payment_keys, "id", "event_time", "seq")
    )
    with_previous = add_group_measures(
        materialize(payments),
        payment_keys,
        ["event_time", "seq"],
        previous=Previous(F.struct("id", "event_time")),
    )
    return with_previous.filter(
        micros_between("previous.event_time", "event_time") <= to_micros(max_gap)
    ).select(
        "id",
        "customer",
        "amount",
        "event_time",
        F.col("previous.id").alias("previous_id"),
        F.col("previous.event_time").alias("previous_time"),
    )
