"""Plans that build, maintain and report on the ledger."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.times import DAY, EPOCH, period_number, utc_date
from paysieve.jobs.ledger_upkeep import merge_load, rescreen
from paysieve.operators import ledger, reports
from paysieve.operators.messages import decode, decode_topics
from paysieve.operators.screening import classify, transaction_counts
from paysieve.records import LEDGER_SCHEMA, SPANISH
from paysieve.sources.dataset import ARCHIVE_SCHEMA, Dataset
from paysieve.sources.outputs import Ledger
from paysieve.sources.scratch import scratch_folder
from paysieve.sources.tables import AppendTable, Delivery
from paysieve.sources.upserts import UpsertTable

AUDITED_INSTANTS = (datetime(2024, 3, 8, 12, 0, 30), datetime(2024, 3, 15))


def _load_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.build_current_ledger(Dataset(data_dir).archive.read(spark))


def ledger_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each transaction by arrival order, with its decision."""
    return _load_ledger(spark, data_dir).select("seq", *LEDGER_SCHEMA)


def ledger_as_of(
    spark: SparkSession,
    data_dir: str,
    timestamps: Sequence[datetime] = AUDITED_INSTANTS,
) -> DataFrame:
    """Return ledger snapshots as of the given UTC timestamps, for disputes and audits."""
    dataset = Dataset(data_dir)
    return ledger.build_ledgers_as_of(
        dataset.opening_ledger.read(spark), dataset.archive.read(spark), timestamps
    )


def ledger_both_dialects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one ledger from both topics, deduplicating transactions that were sent to both."""
    topics = Dataset(data_dir).read_transaction_topics(spark)
    combined = ledger.build_combined_ledger(decode_topics(topics))
    table = AppendTable(scratch_folder(spark, "ledger"), dict(combined.dtypes))
    table.append(combined, Delivery("history"))
    return table.read(spark)


def ledger_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the archive into the opening ledger and return the merge action for each id."""
    dataset = Dataset(data_dir)
    ledger_table = Ledger(scratch_folder(spark, "ledger"))
    ledger_table.open_with(dataset.opening_ledger.read(spark))
    return merge_load(ledger_table, dataset.archive.read(spark))


def ledger_rescreen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescreen the opening ledger against the current limit and return the changed decisions."""
    output_path = f"{scratch_folder(spark, 'ledger')}/corrected"
    return rescreen(Dataset(data_dir).opening_ledger.read(spark), output_path)


def ledger_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the archive in daily batches and count rows per day before and after compaction."""
    schema = {**ARCHIVE_SCHEMA, "status": "string"}
    table = UpsertTable(
        scratch_folder(spark, "ledger"), schema, keys=["id"], order_by=["seq"]
    )
    day_number = period_number("arrived_at", DAY) + EPOCH.toordinal()
    table.upsert_each(
        classify(Dataset(data_dir).archive.read(spark)), "archive", day_number
    )
    arrival_date = utc_date("arrived_at").alias("arrival_date")
    log_counts = (
        table.waiting(spark)
        .groupBy(arrival_date)
        .agg(F.count("*").alias("rows_logged"))
    )

    table.compact(spark)
    compacted_counts = (
        table.read(spark).groupBy(arrival_date).agg(*transaction_counts())
    )
    compacted_counts = compacted_counts.toDF(
        "arrival_date", "rows_kept", "rejected_kept"
    )
    return log_counts.join(compacted_counts, "arrival_date", "left").fillna(0)


def ledger_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail of all transaction versions, including those overwritten by upserts."""
    return ledger.build_version_history(Dataset(data_dir).archive.read(spark))


def ledger_daily_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute end-of-day ledger totals, excluding corrections that arrived on later days."""
    return ledger.compute_daily_closes(Dataset(data_dir).archive.read(spark))


def ledger_decision_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the opening ledger with the published decisions and return the mismatches."""
    dataset = Dataset(data_dir)
    decisions = decode(
        dataset.decisions.read(spark), SPANISH.decision.only("id", "amount", "status")
    )
    return ledger.reconcile(dataset.opening_ledger.read(spark), ["row_id"], decisions)


def ledger_bank_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume and rejections by day, sending bank and transaction type, with subtotals."""
    return reports.build_bank_report(_load_ledger(spark, data_dir))


def interbank_net_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily net flow of accepted payments for each pair of banks."""
    return reports.compute_net_flows(_load_ledger(spark, data_dir))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 20 accepted and 20 rejected transactions per day."""
    return reports.stratified_sample(_load_ledger(spark, data_dir))
