"""Join analyst verdicts to transactions as fraud labels."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.times import instant
from paysieve.operators.latest import latest_by_key


def get_latest_verdicts(verdicts: DataFrame) -> DataFrame:
    """Return the latest conclusive verdict per id; `label` is 1 for fraud and 0 for legitimate."""
    conclusive = verdicts.filter(F.col("id").isNotNull() & F.col("fraud").isin(0, 1))
    latest_verdicts = latest_by_key(conclusive, ["id"], ["reviewed_at", "review_id"])
    return latest_verdicts.select("id", F.col("fraud").alias("label"), "reviewed_at")


def with_labels(
    ledger: DataFrame, verdicts: DataFrame, holdout_start: datetime
) -> DataFrame:
    """Add `label` and `split`: 'unlabelled', 'train', or 'test' if reviewed at or after `holdout_start`."""
    split = (
        F.when(F.col("label").isNull(), "unlabelled")
        .when(F.col("reviewed_at") < instant(holdout_start), "train")
        .otherwise("test")
    )
    labelled = join_by_id(ledger, get_latest_verdicts(verdicts))
    return labelled.withColumn("split", split).drop("reviewed_at")


def join_by_id(ledger: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left-join the ledger to a lookup table with one row per id.

    Any number of ledger rows may have a null id. They never match, and their join key is salted
    with `seq` to avoid skewing the shuffle toward a single task.
    """
    salted_id = F.coalesce("id", F.col("seq").cast("string"))
    join_condition = (salted_id == F.col("_id")) & F.col("id").isNotNull()
    return ledger.join(
        lookup.withColumnRenamed("id", "_id"), join_condition, "left"
    ).drop("_id")
