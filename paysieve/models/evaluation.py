"""Evaluate how well a score separates fraudulent from legitimate transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.operators.ordered import RunningSum, add_group_measures
from paysieve.operators.screening import is_rejected
from paysieve.sources.scratch import materialize


def compare_with_limit(predictions: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Compute ROC AUC, precision and recall for the model and the amount limit baseline.

    The AUC is exact, with ties counted as half. A transaction is flagged if its score is at least
    `threshold`; the amount limit scores 1 for a rejection and 0 otherwise.
    """
    score_cols = [
        F.col("score").alias("model"),
        is_rejected().cast("double").alias("amount_limit"),
    ]
    counts_by_score = materialize(
        predictions.dropna(subset=["label"])
        .unpivot("label", score_cols, "method", "level")
        .groupBy("method", "level")
        .agg(F.sum("label").alias("frauds"), F.sum(1 - F.col("label")).alias("honest"))
    )
    cumulative_counts = add_group_measures(
        counts_by_score,
        ["method"],
        ["level"],
        honest_so_far=RunningSum(F.col("honest")),
    )
    positives = F.col("frauds")
    negatives = F.col("honest")
    concordant_pairs = positives * (F.col("honest_so_far") - negatives / 2)
    is_flagged = (F.col("level") >= threshold).cast("int")
    true_positives = F.sum(positives * is_flagged)
    return cumulative_counts.groupBy("method").agg(
        F.sum(positives).alias("frauds"),
        F.sum(negatives).alias("honest"),
        F.try_divide(
            F.sum(concordant_pairs), F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("auc"),
        F.try_divide(true_positives, F.sum((positives + negatives) * is_flagged)).alias(
            "precision"
        ),
        F.try_divide(true_positives, F.sum(positives)).alias("recall"),
    )
