"""Customer queries over the ledger: behaviour profiles, suspicious patterns and network analysis."""

from pyspark.sql import DataFrame, SparkSession

from paysieve.operators import networks, patterns, reports
from paysieve.operators.ledger import build_current_ledger
from paysieve.sources.dataset import Dataset


def _load_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_current_ledger(Dataset(data_dir).archive.read(spark))


def top_rejected_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source bank's top ten customers by rejection count."""
    return reports.rank_rejected_customers(_load_ledger(spark, data_dir))


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's typical behaviour as context for reviewing rejections."""
    return reports.profile_customers(_load_ledger(spark, data_dir))


def customer_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions where the customer's rolling one-minute count exceeds five."""
    return patterns.detect_velocity_breaches(_load_ledger(spark, data_dir))


def split_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments that are individually within the limit but whose rolling one-day total exceeds it."""
    return patterns.detect_split_payments(_load_ledger(spark, data_dir))


def retry_after_rejection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each rejection to the customer's next accepted payment to the same bank within an hour."""
    return patterns.match_retries(_load_ledger(spark, data_dir))


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments submitted twice under different ids, which ledger deduplication does not catch."""
    return patterns.detect_duplicate_charges(_load_ledger(spark, data_dir))


def unusual_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments within the limit that exceed ten times the customer's historical mean."""
    return patterns.detect_unusual_payments(_load_ledger(spark, data_dir))


def rejection_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of customers connected by rejections at the same destination bank in the same minute."""
    return networks.find_rejection_rings(_load_ledger(spark, data_dir))


def transfer_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each customer's chains of same-amount interbank transfers back to the root transfer."""
    return networks.find_transfer_chains(_load_ledger(spark, data_dir))


def fraud_risk_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk scores from customers with confirmed fraud to their banks and those banks' other payers."""
    return networks.propagate_risk(
        _load_ledger(spark, data_dir), Dataset(data_dir).verdicts.read(spark)
    )
