"""Backtests on historical data for tuning the amount limit and the alert threshold.

All settings are computed as columns of one aggregation, so adding settings shuffles no extra rows.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import aggregate_to_rows, sum_or_zero
from paysieve.functions.money import exceeds
from paysieve.functions.times import period_start, utc_date
from paysieve.rules import DEFAULT_RULES, Rules

AMOUNT_LIMITS = (1_000, 5_000, 10_000, 20_000, 50_000)
ALERT_THRESHOLDS = (3, 5, 10, 20)


def compare_thresholds(
    screened: DataFrame,
    rules: Rules = DEFAULT_RULES,
    amount_limits: Sequence[int] = AMOUNT_LIMITS,
    alert_thresholds: Sequence[int] = ALERT_THRESHOLDS,
) -> DataFrame:
    """Count rejections, affected customers and alerts for each amount limit and threshold pair."""
    candidates = screened.filter(_exceeds_limit(min(amount_limits)))
    alerts = _count_alerts_by_setting(
        candidates, rules, amount_limits, alert_thresholds
    )
    return alerts.join(
        _count_customers_by_limit(candidates, amount_limits), "amount_limit"
    ).select(
        "amount_limit",
        "max_rejections",
        "rejected_count",
        "customers_affected",
        "alerts",
        "alert_days",
    )


def evaluate_limits_against_labels(
    labelled: DataFrame, amount_limits: Sequence[int] = AMOUNT_LIMITS
) -> DataFrame:
    """Compute a confusion matrix per amount limit against `label` (1 = fraud, 0 = legitimate).

    `recall` is the share of frauds that the limit rejects, and `precision` is the share of its
    rejections that are frauds. Each is null when its denominator is zero.
    """
    is_fraud = F.col("label") == 1
    is_legit = F.col("label") == 0

    def build_metrics(limit: int) -> Column:
        true_positives, false_positives = (
            F.count_if(has_label & _exceeds_limit(limit))
            for has_label in (is_fraud, is_legit)
        )
        return F.struct(
            F.lit(limit).alias("amount_limit"),
            true_positives.alias("frauds_rejected"),
            (F.count_if(is_fraud) - true_positives).alias("frauds_accepted"),
            false_positives.alias("honest_rejected"),
            (F.count_if(is_legit) - false_positives).alias("honest_accepted"),
            F.try_divide(true_positives, true_positives + false_positives).alias(
                "precision"
            ),
            F.try_divide(true_positives, F.count_if(is_fraud)).alias("recall"),
        )

    return aggregate_to_rows(
        labelled, [build_metrics(limit) for limit in amount_limits]
    )


def _exceeds_limit(limit: int) -> Column:
    return exceeds(F.col("amount"), limit)


def _count_customers_by_limit(df: DataFrame, limits: Sequence[int]) -> DataFrame:
    def count_affected(limit: int) -> Column:
        customer_count = F.count_if(_exceeds_limit(limit)).alias("customers_affected")
        return F.struct(F.lit(limit).alias("amount_limit"), customer_count)

    with_customer = df.dropna(subset=["customer"])
    max_amounts = with_customer.groupBy("customer").agg(F.max("amount").alias("amount"))
    return aggregate_to_rows(max_amounts, [count_affected(limit) for limit in limits])


def _count_alerts_by_setting(
    df: DataFrame, rules: Rules, limits: Sequence[int], thresholds: Sequence[int]
) -> DataFrame:
    """Aggregate by window, then by day, then overall. Rows with no event time get a null window."""
    settings = list(product(limits, thresholds))

    def aggregate_daily(limit: int, threshold: int) -> Column:
        rejected = F.col("rejected")[limits.index(limit)]
        alerts = F.count_if(F.col("window_start").isNotNull() & (rejected > threshold))
        return F.struct(F.sum(rejected).alias("rejected"), alerts.alias("alerts"))

    def aggregate_overall(limit: int, threshold: int) -> Column:
        daily = F.col("settings")[settings.index((limit, threshold))]
        return F.struct(
            F.lit(limit).alias("amount_limit"),
            F.lit(threshold).alias("max_rejections"),
            sum_or_zero(daily["rejected"]).alias("rejected_count"),
            sum_or_zero(daily["alerts"]).alias("alerts"),
            F.count_if(daily["alerts"] > 0).alias("alert_days"),
        )

    daily_counts = (
        df.groupBy(period_start("event_time", rules.window).alias("window_start"))
        .agg(
            F.array(*(F.count_if(_exceeds_limit(limit)) for limit in limits)).alias(
                "rejected"
            )
        )
        .groupBy(utc_date("window_start"))
        .agg(
            F.array(*(aggregate_daily(*setting) for setting in settings)).alias(
                "settings"
            )
        )
    )
    return aggregate_to_rows(
        daily_counts, [aggregate_overall(*setting) for setting in settings]
    )
