"""Heavy-hitter customers, estimated from a fixed-size, mergeable summary.

The summary is one row: Spark's frequent-items sketch and the exact transaction count N. With k
counters, a count is never underestimated and is overestimated by at most 2.7 N / k, regardless of
row order or partitioning.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.records import Schema
from paysieve.session import merge_bucket

SUMMARY_SCHEMA: Schema = {
    "customers": (
        "struct<sketch:binary,maxItemsTracked:int,itemDataType:string,itemDataTypeDDL:string>"
    ),
    "total_transactions": "bigint",
}
MAX_ITEMS_TRACKED = 6_000


def update_summary(
    summary: DataFrame, transactions: DataFrame, max_items: int = MAX_ITEMS_TRACKED
) -> DataFrame:
    """Merge the transactions with a non-null customer into `summary`, which may be empty."""
    with_customer = transactions.filter(F.col("customer").isNotNull())
    agg_exprs = F.expr(f"approx_top_k_accumulate(customer, {max_items})"), F.count("*")
    bucketed = with_customer.withColumn(
        "bucket", merge_bucket(transactions.sparkSession)
    )
    partial_summaries = bucketed.groupBy("bucket").agg(*agg_exprs).drop("bucket")
    # Combining requires at least one sketch, so always include an empty one.
    return (
        summary.union(partial_summaries)
        .union(with_customer.limit(0).agg(*agg_exprs))
        .agg(
            F.expr(f"approx_top_k_combine(customers, {max_items})").alias("customers"),
            F.sum("total_transactions").alias("total_transactions"),
        )
    )


def heavy_customers(
    summary: DataFrame, min_share: float, max_items: int = MAX_ITEMS_TRACKED
) -> DataFrame:
    """Return every customer with at least `min_share` of all rows, and possibly some just below.

    `min_share` should be more than twice the sketch's relative error.
    """
    estimates = F.inline(F.expr(f"approx_top_k_estimate(customers, {max_items})"))
    customers = summary.select(
        estimates.alias("customer", "estimated_count"), "total_transactions"
    )
    return customers.filter(
        F.col("estimated_count") / F.col("total_transactions") >= min_share
    )
