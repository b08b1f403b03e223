"""Bulk updates to a stored ledger."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import serialize_for_hash
from paysieve.operators.ledger import build_current_ledger
from paysieve.operators.messages import with_arrival_columns
from paysieve.operators.screening import classify
from paysieve.records import LEDGER_SCHEMA, TRANSACTION_SCHEMA
from paysieve.rules import DEFAULT_RULES, Rules
from paysieve.sources.outputs import Ledger
from paysieve.sources.scratch import materialize
from paysieve.sources.tables import Delivery


def merge_load(
    ledger: Ledger, batch_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Screen a batch of transactions, ordered by `seq`, and upsert it into a ledger.

    The merge is atomic and idempotent. Batches are identified by a content fingerprint, so a replay
    never duplicates rows, even those with a null id. Returns the `action` taken for each id:
    'insert', 'update' or 'unchanged'.
    """
    spark = batch_df.sparkSession
    delivery = Delivery(f"load-{_compute_fingerprint(batch_df)}")
    existing_df = ledger.read(spark)
    if ledger.table.holds(spark, delivery):
        return _compute_changes(
            existing_df,
            existing_df.join(batch_df.select("id").distinct(), "id", "left_semi"),
        )
    incoming_df = materialize(
        build_current_ledger(batch_df, rules).select("seq", *LEDGER_SCHEMA)
    )
    # Materialize the changes first: maintenance after the merge may delete their source files.
    changes_df = materialize(_compute_changes(existing_df, incoming_df))
    ledger.upsert(with_arrival_columns(incoming_df, F.col("seq")), delivery)
    return changes_df


def _compute_fingerprint(batch_df: DataFrame) -> str:
    row_hash = F.xxhash64(serialize_for_hash("seq", *TRANSACTION_SCHEMA))
    count, digest = batch_df.agg(F.count("*"), F.bit_xor(row_hash)).first()
    return f"{count}-{(digest or 0) % 2**64:016x}"


def _compute_changes(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    def to_keyed_struct(df: DataFrame, struct_name: str) -> DataFrame:
        value_columns = (column for column in LEDGER_SCHEMA if column != "id")
        return df.filter(F.col("id").isNotNull()).select(
            "id", F.struct(*value_columns).alias(struct_name)
        )

    action = (
        F.when(F.col("old").isNull(), "insert")
        .when(F.col("old") == F.col("new"), "unchanged")
        .otherwise("update")
    )
    diff_columns = (
        F.col(side)[column].alias(f"{side}_{column}")
        for column in ("amount", "status")
        for side in ("old", "new")
    )
    joined_df = to_keyed_struct(incoming_df, "new").join(
        to_keyed_struct(existing_df, "old"), "id", "left"
    )
    return joined_df.select("id", action.alias("action"), *diff_columns)


def rescreen(
    ledger_df: DataFrame, output_path: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Recompute every status in a ledger table and write it to the new directory `output_path`.

    Returns the rows whose status changed, identified by `row_id`.
    """
    classify(ledger_df, rules).write.parquet(output_path)
    comparison_df = classify(ledger_df.withColumnRenamed("status", "old_status"), rules)
    return comparison_df.filter(
        ~F.col("old_status").eqNullSafe(F.col("status"))
    ).select(
        "row_id", "id", "amount", "old_status", F.col("status").alias("new_status")
    )
