"""Classify individual transactions as accepted or rejected."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import with_column_evaluated_once
from paysieve.functions.money import exceeds
from paysieve.functions.times import parse_instant
from paysieve.rules import ACCEPTED, DEFAULT_RULES, REJECTED, Rules


def screen(transactions: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add `event_time` and `status` to every transaction. No rows are dropped."""
    return classify(with_event_time(transactions), rules)


def with_event_time(transactions: DataFrame) -> DataFrame:
    """Add `event_time`, parsed from `ts_text`; invalid timestamps become null."""
    return with_column_evaluated_once(
        transactions, "event_time", parse_instant(F.col("ts_text"))
    )


def classify(transactions: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add `status`: rejected if the amount is above the limit or NaN, else accepted."""
    over_limit = exceeds(F.col("amount"), rules.amount_limit)
    return transactions.withColumn(
        "status", F.when(over_limit, REJECTED).otherwise(ACCEPTED)
    )


def is_rejected() -> Column:
    return F.col("status") == REJECTED


def transaction_counts() -> list[Column]:
    """Return the aggregate expressions for `total_transactions` and `rejected_count`."""
    return [
        F.count("*").alias("total_transactions"),
        F.count_if(is_rejected()).alias("rejected_count"),
    ]
