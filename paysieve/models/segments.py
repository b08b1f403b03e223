"""Customer segmentation with k-means."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.money import is_payment
from paysieve.operators.screening import is_rejected
from paysieve.session import run_concurrently
from paysieve.sources.scratch import cached, materialize

_FEATURES = ("log_count", "log_amount", "rejection_rate")
_ROWS_PER_TASK = 50_000
_MAX_TASKS = 8_192
_TOLERANCE = 0.01
_MAX_ITERATIONS = 50
# Differences beyond this precision are noise from floating-point summation order.
_ROUNDING_DIGITS = 9


def segment_customers(
    ledger: DataFrame, num_segments: int = 5, restarts: int = 3
) -> DataFrame:
    """Cluster customers by payment count, average amount and rejection rate using k-means.

    Features are standardised and the restart with the lowest cost is kept. Segments are numbered
    from least to most active, and the result is deterministic for a given ledger.
    """
    customers = materialize(
        ledger.filter(F.col("customer").isNotNull() & is_payment(F.col("amount")))
        .groupBy("customer")
        .agg(
            F.log1p(F.count("*")).alias("log_count"),
            F.log1p(F.avg("amount")).alias("log_amount"),
            F.avg(is_rejected().cast("double")).alias("rejection_rate"),
        )
    )
    stat_exprs = (F.struct(F.avg(name), F.stddev_pop(name)) for name in _FEATURES)
    customer_count, *feature_stats = customers.agg(F.count("*"), *stat_exprs).first()
    if customer_count == 0:
        return customers.withColumn("segment", F.lit(0))

    scaled_cols = (
        _standardise(name, *stats) for name, stats in zip(_FEATURES, feature_stats)
    )
    vectorised = customers.withColumn(
        "features", array_to_vector(F.array(*scaled_cols))
    )
    best_model = _fit_best_kmeans(vectorised, customer_count, num_segments, restarts)

    centres = [
        tuple(centre.round(_ROUNDING_DIGITS)) for centre in best_model.clusterCenters()
    ]
    segment_ids = F.lit([sorted(centres).index(centre) for centre in centres])
    segment = F.get(segment_ids, "prediction").alias("segment")
    return best_model.transform(vectorised).select("customer", *_FEATURES, segment)


def _standardise(name: str, mean: float, stddev: float) -> Column:
    if not round(stddev, _ROUNDING_DIGITS):
        return F.lit(0.0)
    return F.round((F.col(name) - mean) / stddev, _ROUNDING_DIGITS)


def _fit_best_kmeans(
    df: DataFrame, row_count: int, k: int, restarts: int
) -> KMeansModel:
    # Initial centres are sampled per partition, so partitioning and order must be deterministic.
    num_partitions = min(row_count // _ROWS_PER_TASK + 1, _MAX_TASKS)
    features = df.repartition(num_partitions, "customer").sortWithinPartitions(
        "customer"
    )
    features = features.select("features")

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=k, seed=seed, tol=_TOLERANCE, maxIter=_MAX_ITERATIONS).fit(
            features
        )

    with cached(features):
        models = run_concurrently(
            df.sparkSession, [partial(fit, seed) for seed in range(restarts)]
        )
    return min(
        models,
        key=lambda model: round(
            model.summary.trainingCost / row_count, _ROUNDING_DIGITS
        ),
    )
