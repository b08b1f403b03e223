"""Approximate aggregations using bounded-size sketches that are built per partition and then merged."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.money import is_finite
from paysieve.functions.times import SECOND, to_micros, micros_between, utc_date
from paysieve.records import Schema
from paysieve.rules import DEFAULT_RULES, Rules
from paysieve.session import merge_bucket

CUSTOMER_SKETCH_SCHEMA: Schema = {
    "source_entity": "string",
    "event_date": "date",
    "total_transactions": "bigint",
    "customers": "binary",
}

# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# About 800 KB per KLL sketch. Normalized rank error is within 1/10,000 at 99% confidence.
_AMOUNT_SKETCH_SIZE = 32_768
# Accuracy for `percentile_approx`: the relative rank error is at most 1 / accuracy.
_DELAY_ACCURACY = 2_000


def build_daily_customer_sketches(screened: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of customers per source bank and UTC day."""
    # Hash customer names first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("customer"), _HLL_LG_CONFIG_K)
    return (
        screened.dropna(subset=["source_entity", "customer", "event_time"])
        .groupBy("source_entity", utc_date("event_time").alias("event_date"))
        .agg(F.count("*").alias("total_transactions"), sketch.alias("customers"))
    )


def estimate_active_customers(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct customers per bank for each day and for the `window_days` ending on that day."""
    is_current_day = F.col("age") == 0
    return (
        sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .groupBy("source_entity", F.date_add("event_date", "age").alias("event_date"))
        .agg(
            F.sum(F.when(is_current_day, F.col("total_transactions"))).alias(
                "total_transactions"
            ),
            F.max(F.when(is_current_day, F.hll_sketch_estimate("customers"))).alias(
                "customers_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers_week"),
        )
        .dropna(subset=["total_transactions"])
    )


def estimate_amount_quantiles(
    transactions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the median and upper quantiles of finite amounts per type, and count those over the limit."""
    amount = F.col("amount")
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p999": 0.999}
    merged_sketch = F.kll_merge_agg_double("sketch", _AMOUNT_SKETCH_SIZE)
    quantiles = F.kll_sketch_get_quantile_double(
        merged_sketch, F.lit(list(probabilities.values()))
    )
    return (
        transactions.filter(is_finite(amount))
        .withColumn("bucket", merge_bucket(transactions.sparkSession))
        .groupBy("transaction_type", "bucket")
        .agg(
            F.count("*").alias("amounts"),
            F.count_if(amount > rules.amount_limit).alias("over_limit"),
            F.kll_sketch_agg_double(amount, _AMOUNT_SKETCH_SIZE).alias("sketch"),
        )
        .groupBy("transaction_type")
        .agg(
            *(F.sum(name).alias(name) for name in ("amounts", "over_limit")),
            *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
        )
    )


def estimate_arrival_delays(screened: DataFrame) -> DataFrame:
    """Estimate the delay from event time to arrival per source bank and arrival date.

    A negative delay, counted in `ahead`, indicates clock skew: the sender's clock is ahead.
    """
    delay_seconds = micros_between("event_time", "arrived_at") / to_micros(SECOND)
    return (
        screened.dropna(subset=["event_time"])
        .groupBy("source_entity", utc_date("arrived_at").alias("arrival_date"))
        .agg(
            F.count("*").alias("total_transactions"),
            F.count_if(delay_seconds > 10).alias("over_10_seconds"),
            F.count_if(delay_seconds < 0).alias("ahead"),
            *_quantile_columns(
                delay_seconds, _DELAY_ACCURACY, p50_seconds=0.5, p99_seconds=0.99
            ),
        )
    )


def _quantile_columns(
    column: Column, accuracy: int, **probabilities: float
) -> list[Column]:
    """Return named quantile columns computed from a single sketch, so they are mutually consistent."""
    quantiles = F.percentile_approx(column, list(probabilities.values()), accuracy)
    return [quantiles[index].alias(name) for index, name in enumerate(probabilities)]
