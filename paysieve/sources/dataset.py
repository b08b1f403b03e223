"""A screening service's historical data, stored as named Parquet tables in one folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from paysieve.records import (
    DIALECTS,
    LEDGER_SCHEMA,
    TRANSACTION_SCHEMA,
    Dialect,
    Schema,
)
from paysieve.sources.tables import AppendTable
from paysieve.sources.topics import FolderTopic

ARCHIVE_SCHEMA: Schema = {
    "seq": "bigint",
    "arrived_at": "timestamp",
    **TRANSACTION_SCHEMA,
}
OPENING_LEDGER_SCHEMA: Schema = {"row_id": "bigint", **LEDGER_SCHEMA}
VERDICT_SCHEMA: Schema = {
    "review_id": "bigint",
    "id": "string",
    "reviewed_at": "timestamp",
    "fraud": "int",
}

TOPIC_NAMES = ("txn_topic_en", "txn_topic_es", "decision_topic", "stats_topic")


@dataclass(frozen=True)
class Dataset:
    """Tables stored at `<folder>/<name>.parquet`, each a single file or a folder of files."""

    folder: str

    @property
    def archive(self) -> AppendTable:
        """Unscreened transactions, one row per arrival, ordered by the unique `seq`."""
        return AppendTable(self._path("txn_archive"), ARCHIVE_SCHEMA)

    @property
    def opening_ledger(self) -> AppendTable:
        """The initial ledger from a previous deployment, ordered by the unique `row_id`."""
        return AppendTable(self._path("ledger_opening"), OPENING_LEDGER_SCHEMA)

    @property
    def verdicts(self) -> AppendTable:
        """Analysts' fraud reviews of transactions: `fraud` is 1, 0 or undecided."""
        return AppendTable(self._path("fraud_reviews"), VERDICT_SCHEMA)

    @property
    def decisions(self) -> FolderTopic:
        return self.topic("decision_topic")

    @property
    def statistics(self) -> FolderTopic:
        return self.topic("stats_topic")

    @property
    def drifting_transactions(self) -> FolderTopic:
        """English transactions from producers subject to clock drift."""
        return self.topic("txn_topic_drift")

    def transactions(self, dialect: Dialect) -> FolderTopic:
        return self.topic(f"txn_topic_{dialect.name}")

    def read_transaction_topics(self, spark: SparkSession) -> dict[str, DataFrame]:
        """Read the messages of every transaction topic, keyed by dialect name."""
        return {
            name: self.transactions(dialect).read(spark)
            for name, dialect in DIALECTS.items()
        }

    def topic(self, name: str) -> FolderTopic:
        return FolderTopic(self._path(name))

    def _path(self, name: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"
