"""Unsupervised anomaly detection on window statistics."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.money import finite_or_null
from paysieve.functions.times import utc_date, utc_hour
from paysieve.operators.ordered import RunningSum, add_group_measures
from paysieve.records import COUNTS_SCHEMA
from paysieve.sources.scratch import materialize

# The 99.9th percentile of the Mahalanobis distance for a five-dimensional normal distribution.
_OUTLIER_THRESHOLD = 4.53
# Tukey's fence on a log scale, in interquartile ranges beyond the upper quartile.
_IQR_MULTIPLIER = 1.5
# The fraction of windows trimmed before estimating the covariance, and the factor that corrects for
# the resulting loss of variance in normally distributed data.
_SUSPECTED_OUTLIER_FRACTION = 0.1
_TRIMMING_CORRECTION = 1.18

_AMOUNT_COLUMNS = ("avg_amount", "min_amount", "max_amount")
_METRICS = ("total_transactions", "rejection_rate", *_AMOUNT_COLUMNS)
_SATURDAY = 5
# One slot per hour of the day, separately for weekdays and weekends.
_NUM_TIME_SLOTS = 48
# Keeps the covariance matrix invertible when metrics are constant or collinear.
_MIN_VARIANCE = 1e-4


def score_windows(window_stats: DataFrame) -> DataFrame:
    """Score each window by how far its statistics deviate from the seasonal baseline.

    The baseline is the median around that hour of day, separately for weekdays and weekends.
    `score` is the Mahalanobis distance from it, which also detects unusual combinations of typical
    values. The covariance is estimated twice, the second time without outliers to prevent masking.

    A window is `anomalous` if its score exceeds both the threshold for normally distributed metrics
    and Tukey's fence on the observed scores, which have heavier tails. There is no cap on the
    number of flagged windows. For triage, `rank` counts the windows that score at least as high,
    and `oddest_measure` names the metric with the largest absolute standardized deviation.
    """
    windows = _with_deviations(window_stats)
    initial_distance = _mahalanobis_distance(_estimate_covariance(windows))
    (trim_cutoff,) = _compute_quantiles(
        windows, initial_distance, 1 - _SUSPECTED_OUTLIER_FRACTION
    )
    covariance = (
        _estimate_covariance(windows.filter(initial_distance <= trim_cutoff))
        * _TRIMMING_CORRECTION
    )
    abs_z_scores = (
        F.struct(
            (F.abs(_deviation(name)) / float(stddev)).alias("size"),
            F.lit(name).alias("name"),
        )
        for name, stddev in zip(_METRICS, np.sqrt(covariance.diagonal()))
    )
    scored = materialize(
        windows.select(
            "window_start",
            *COUNTS_SCHEMA,
            _mahalanobis_distance(covariance).alias("score"),
            F.greatest(*abs_z_scores)["name"].alias("oddest_measure"),
        )
    )
    q1, q3 = _compute_quantiles(scored, F.col("score"), 0.25, 0.75)
    threshold = max(_OUTLIER_THRESHOLD, q3 * (q3 / max(q1, 1.0)) ** _IQR_MULTIPLIER)
    with_sort_key = scored.withColumn("falling", -F.col("score"))
    ranked = add_group_measures(
        with_sort_key, [], ["falling"], rank=RunningSum(F.lit(1))
    ).drop("falling")
    return ranked.withColumn("anomalous", F.col("score") > threshold)


def _compute_quantiles(
    df: DataFrame, column: Column, *probabilities: float
) -> list[float]:
    return df.agg(F.percentile_approx(column, list(probabilities))).first()[0] or [
        0.0
    ] * len(probabilities)


def _with_deviations(window_stats: DataFrame) -> DataFrame:
    """Add each metric's deviation from its time slot's median, or 0 if the metric is missing."""
    # These scales give the same relative change equal weight in low- and high-volume windows.
    # Use absolute amounts because refunds are routine.
    metrics = F.struct(
        F.log1p("total_transactions").alias("total_transactions"),
        F.try_divide("rejected_count", "total_transactions").alias("rejection_rate"),
        *(
            F.asinh(F.abs(finite_or_null(F.col(name)))).alias(name)
            for name in _AMOUNT_COLUMNS
        ),
    ).alias("measured")
    is_weekend = F.weekday(utc_date("window_start")) >= _SATURDAY
    slot = (2 * utc_hour("window_start") + is_weekend.cast("int")).alias("slot")
    windows = materialize(
        window_stats.select("window_start", *COUNTS_SCHEMA, slot, metrics)
    )

    def get_metric(name: str) -> Column:
        return finite_or_null(F.col("measured")[name])

    # Include the adjacent hours so that an hour-long incident does not become its own baseline.
    nearby_slots = F.explode(
        F.array(
            *(
                (F.col("slot") + offset) % _NUM_TIME_SLOTS
                for offset in (0, 2, _NUM_TIME_SLOTS - 2)
            )
        )
    )
    medians = F.struct(
        *(F.percentile_approx(get_metric(name), 0.5).alias(name) for name in _METRICS)
    )
    baselines = (
        windows.withColumn("slot", nearby_slots)
        .groupBy("slot")
        .agg(medians.alias("usual"))
    )

    def get_residual(name: str) -> Column:
        return F.zeroifnull(get_metric(name) - F.col("usual")[name])

    # Downweight metrics based on fewer transactions than usual, as they have more sampling noise.
    count_metric, *other_metrics = _METRICS
    weighted_residuals = (
        (get_residual(name) * F.exp(get_residual(count_metric) / 2)).alias(name)
        for name in other_metrics
    )
    deviation = F.struct(
        get_residual(count_metric).alias(count_metric), *weighted_residuals
    ).alias("deviation")
    with_baselines = windows.join(F.broadcast(baselines), "slot")
    return materialize(with_baselines.select("window_start", *COUNTS_SCHEMA, deviation))


def _deviation(name: str) -> Column:
    return F.col("deviation")[name]


def _estimate_covariance(windows: DataFrame) -> np.ndarray:
    num_metrics = len(_METRICS)
    pairs = list(combinations_with_replacement(range(num_metrics), 2))
    products = (_deviation(_METRICS[i]) * _deviation(_METRICS[j]) for i, j in pairs)
    covariance = np.zeros((num_metrics, num_metrics))
    for (i, j), moment in zip(pairs, windows.agg(*map(F.avg, products)).first()):
        covariance[i, j] = covariance[j, i] = moment or 0.0
    return covariance + _MIN_VARIANCE * np.eye(num_metrics)


def _mahalanobis_distance(covariance: np.ndarray) -> Column:
    whitening_matrix = np.tril(np.linalg.inv(np.linalg.cholesky(covariance)))
    components = (
        sum(
            _deviation(name) * float(weight)
            for name, weight in zip(_METRICS, row)
            if weight
        )
        for row in whitening_matrix
    )
    return F.sqrt(sum(component**2 for component in components))
