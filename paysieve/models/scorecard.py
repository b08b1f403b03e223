"""A fraud scorecard: weight of evidence (WoE) per feature, combined by logistic regression.

Each feature is hashed into a fixed number of bins, and each bin is assigned points. Model size is
therefore independent of the data, scoring takes a few array lookups inside the JVM, and training
is deterministic.
"""

import json
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.money import is_payment
from paysieve.functions.times import utc_hour
from paysieve.sources.files import Folder
from paysieve.sources.scratch import materialize

INPUT_COLUMNS = (
    "event_time",
    "amount",
    "transaction_type",
    "source_entity",
    "destination_entity",
)

DEFAULT_BINS = 2_048
# Additive smoothing: each bin starts with this many pseudo-observations at the base fraud rate.
_PRIOR_ROWS = 4.0
_REGULARISATION = 0.01
_MAX_ITERATIONS = 15
# Weights are rounded far more coarsely than the noise from floating-point summation order.
_WEIGHT_DIGITS = 4


def _build_features(num_bins: int) -> dict[str, Column]:
    """Build each feature's bin index from the transaction's own fields only, never its id."""
    log_amount = F.when(is_payment(F.col("amount")), F.log10("amount"))
    fine_band = F.floor(log_amount * 8)
    coarse_band = F.floor(log_amount * 2)
    hour_bucket = F.floor(utc_hour("event_time") / 3)
    features = {
        "amount": [fine_band],
        "time_of_day": [hour_bucket],
        "type": ["transaction_type"],
        "source": ["source_entity"],
        "destination": ["destination_entity"],
        "amount_for_type": [coarse_band, "transaction_type"],
        "amount_for_time": [coarse_band, F.lit("at"), hour_bucket],
    }
    return {
        name: F.pmod(F.hash(*cols), F.lit(num_bins)) for name, cols in features.items()
    }


@dataclass(frozen=True)
class Scorecard:
    """A model whose log-odds of fraud are `intercept` plus the points of each feature's bin."""

    intercept: float
    points: dict[str, list[float]]
    bins: int = DEFAULT_BINS

    @classmethod
    def train(cls, labelled: DataFrame, bins: int = DEFAULT_BINS) -> "Scorecard":
        """Train on transactions with an `event_time` and a `label` (1 = fraud, 0 = legitimate).

        Values are hashed into `bins` bins. With n distinct values, each has a collision
        probability of about n / `bins`.
        """
        features = _build_features(bins)
        binned = materialize(
            labelled.select("label", *(c.alias(n) for n, c in features.items()))
        )
        counts = _count_labels(binned, list(features), bins)
        legit_count, fraud_count = next(iter(counts.values())).sum(axis=1)
        if not (legit_count and fraud_count):
            return cls(float(np.log((fraud_count + 1) / (legit_count + 1))), {}, bins)

        prior = (
            _PRIOR_ROWS
            * np.array([[legit_count], [fraud_count]])
            / (legit_count + fraud_count)
        )

        def compute_woe(
            name: str, excluded_counts: tuple[int, int] = (0, 0)
        ) -> np.ndarray:
            observed = np.maximum(counts[name] - np.array(excluded_counts)[:, None], 0)
            log_lift = np.log1p(observed / prior)
            return log_lift[1] - log_lift[0]

        # Leave-one-out encoding avoids target leakage, which makes rare bins look fully predictive.
        woe_cols = (
            F.when(
                F.col("label") == 1, _look_up(compute_woe(name, (0, 1)), F.col(name))
            ).otherwise(_look_up(compute_woe(name, (1, 0)), F.col(name)))
            for name in features
        )
        training = binned.select(
            "label", array_to_vector(F.array(*woe_cols)).alias("features")
        )
        model = LogisticRegression(
            regParam=_REGULARISATION, maxIter=_MAX_ITERATIONS
        ).fit(training)
        weights = np.round(model.coefficients.toArray(), _WEIGHT_DIGITS)
        points = {
            name: (weight * compute_woe(name)).tolist()
            for name, weight in zip(features, weights)
        }
        return cls(round(model.intercept, _WEIGHT_DIGITS), points, bins)

    def score(self, transactions: DataFrame) -> DataFrame:
        """Add `score`, the fraud probability. It is never null, regardless of the input values."""
        features = _build_features(self.bins)
        feature_points = (
            _look_up(points, features[name]) for name, points in self.points.items()
        )
        log_odds = sum(feature_points, F.lit(self.intercept))
        return transactions.withColumn("score", 1 / (1 + F.exp(-log_odds)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a directory that does not already contain one."""
        Folder(spark, path).write_note("scorecard.json", json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scorecard":
        return cls(**json.loads(Folder(spark, path).read_note("scorecard.json")))


def _count_labels(
    binned: DataFrame, feature_names: list[str], num_bins: int
) -> dict[str, np.ndarray]:
    """Count rows by label and bin, collecting at most 2 x `num_bins` counts per feature."""
    counts = {name: np.zeros((2, num_bins)) for name in feature_names}
    bin_counts = (
        binned.unpivot("label", feature_names, "trait", "bin")
        .groupBy("trait", "label", "bin")
        .count()
    )
    for feature, label, bin_index, count in bin_counts.collect():
        counts[feature][label, bin_index] = count
    return counts


def _look_up(values: np.ndarray | list[float], index: Column) -> Column:
    """Index into `values`, passed as one JSON literal that Catalyst constant-folds to an array."""
    values_json = json.dumps(np.round(values, 6).tolist(), separators=(",", ":"))
    return F.get(F.from_json(F.lit(values_json), "array<double>"), index)
