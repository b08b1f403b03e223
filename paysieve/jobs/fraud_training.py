"""Train the fraud model and evaluate it on held-out verdicts."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.models.evaluation import compare_with_limit
from paysieve.models.scorecard import INPUT_COLUMNS, Scorecard
from paysieve.operators.ledger import build_current_ledger
from paysieve.operators.verdicts import with_labels
from paysieve.rules import DEFAULT_RULES, Rules


def build_labelled_ledger(
    archive_df: DataFrame,
    verdicts_df: DataFrame,
    holdout_start: datetime,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the ledger rows with the model's input columns, `label` and `split`."""
    ledger_df = build_current_ledger(archive_df, rules).select(
        "seq", "id", "status", *INPUT_COLUMNS
    )
    return with_labels(ledger_df, verdicts_df, holdout_start)


def train_and_evaluate(labelled_df: DataFrame, path: str) -> Scorecard:
    """Train on the 'train' split and save the model to the new directory `path`.

    Metrics on the 'test' split, for the model and the amount-limit baseline, go to `path/quality`.
    """
    model = Scorecard.train(labelled_df.filter(F.col("split") == "train"))
    model.save(labelled_df.sparkSession, path)
    scored_test_df = model.score(labelled_df.filter(F.col("split") == "test"))
    compare_with_limit(scored_test_df).write.parquet(f"{path}/quality")
    return model
