"""Output tables written by the services, stored with dialect-specific column names."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.operators.feed import DISPLAY_SCHEMA
from paysieve.records import (
    ARRIVAL_SCHEMA,
    DIALECTS,
    ENGLISH,
    LEDGER_SCHEMA,
    MESSAGE_KEY,
    Dialect,
    Record,
)
from paysieve.sources.files import Folder
from paysieve.sources.tables import AppendTable, Delivery, SnapshotTable
from paysieve.sources.upserts import MaintenancePolicy, UpsertTable

_DIALECT_MARKER_PREFIX = "_dialect-"


@dataclass(frozen=True)
class Ledger:
    """The latest version of each transaction by arrival order, plus all rows with a null id.

    Writers compact the table according to the `upkeep` policy. The first write records the
    dialect. Other dialects are rejected because their column names would read as nulls.
    """

    path: str
    dialect: Dialect = ENGLISH
    upkeep: MaintenancePolicy = MaintenancePolicy()

    @classmethod
    def existing(cls, spark: SparkSession, path: str) -> "Ledger":
        """Open the existing ledger at `path` using its stored dialect."""
        if (dialect := _read_stored_dialect(Folder(spark, path))) is None:
            raise FileNotFoundError(f"there is no ledger at {path}")
        return cls(path, dialect)

    @property
    def table(self) -> UpsertTable:
        schema = {**self.dialect.ledger_row.spelled_schema, **ARRIVAL_SCHEMA}
        return UpsertTable(self.path, schema, ["id"], list(ARRIVAL_SCHEMA), self.upkeep)

    def read(self, spark: SparkSession) -> DataFrame:
        self._check_dialect(Folder(spark, self.path))
        return self._canonical(self.table.read(spark))

    def compact(self, spark: SparkSession) -> int:
        """Compact the change log into a snapshot and return the number of deliveries merged."""
        self._check_dialect(Folder(spark, self.path))
        return self.table.compact(spark)

    def upsert(self, screened_df: DataFrame, delivery: Delivery) -> None:
        """Upsert screened transactions, which must include the arrival columns."""
        folder = Folder(screened_df.sparkSession, self.path)
        self._check_dialect(folder)
        (folder / f"{_DIALECT_MARKER_PREFIX}{self.dialect.name}").create()
        self.table.upsert(self.dialect.ledger_row.spell(screened_df), delivery)

    def open_with(self, initial_df: DataFrame) -> None:
        """Bootstrap once from a previous ledger. Its rows sort as the first arrivals, by `row_id`."""
        arrival_cols = dict(
            zip(ARRIVAL_SCHEMA, (F.lit(None), F.lit(0), F.col("row_id")))
        )
        self.upsert(initial_df.withColumns(arrival_cols), Delivery("opening"))

    def _canonical(self, df: DataFrame) -> DataFrame:
        return self.dialect.ledger_row.canonical(df).select(*LEDGER_SCHEMA)

    def _check_dialect(self, folder: Folder) -> None:
        if (stored := _read_stored_dialect(folder)) not in (None, self.dialect):
            raise ValueError(
                f"the ledger at {self.path} is kept in dialect {stored.name!r}"
            )


def _read_stored_dialect(folder: Folder) -> Dialect | None:
    markers = folder.names(_DIALECT_MARKER_PREFIX)
    return (
        DIALECTS[markers[0].removeprefix(_DIALECT_MARKER_PREFIX)] if markers else None
    )


@dataclass(frozen=True)
class RecordTable:
    """An append-only table that accepts and returns DataFrames with canonical column names."""

    path: str
    record: Record
    file_format: str = "parquet"

    @property
    def table(self) -> AppendTable:
        return AppendTable(self.path, self.record.spelled_schema, self.file_format)

    def append(self, df: DataFrame, delivery: Delivery) -> None:
        self.table.append(self.record.spell(df), delivery)

    def withdraw(self, deletes_df: DataFrame) -> None:
        self.table.withdraw(self.record.spell(deletes_df))

    def read(
        self, spark: SparkSession, deliveries: Sequence[Delivery] | None = None
    ) -> DataFrame:
        """Read the whole table or the given deliveries. A missing table reads as empty."""
        to_read = deliveries if Folder(spark, self.path).exists() else []
        return self.record.canonical(self.table.read(spark, to_read))


def statistics_csv(
    path: str, dialect: Dialect = ENGLISH, guarded: bool = False
) -> RecordTable:
    """Return the CSV table of closed-window statistics, with headers and UTC window bounds.

    If the monitor is `guarded` against clocks running ahead, `ahead_count` is the last column.
    """
    schema = {
        **dialect.statistics.schema,
        **({"ahead_count": "bigint"} if guarded else {}),
    }
    return RecordTable(path, replace(dialect.statistics, schema=schema), "csv")


def feed_table(path: str) -> SnapshotTable:
    """Return the dashboard table of recent decisions, where `feed_rank` 1 is the latest."""
    return SnapshotTable(path, {"feed_rank": "int", **ARRIVAL_SCHEMA, **DISPLAY_SCHEMA})


def alert_table(path: str, dialect: Dialect = ENGLISH) -> RecordTable:
    return RecordTable(path, dialect.alert)


def message_alert_table(path: str, dialect: Dialect = ENGLISH) -> RecordTable:
    """Return an alert table that also identifies the statistics message behind each alert."""
    key_schema = {name: ARRIVAL_SCHEMA[name] for name in MESSAGE_KEY}
    return RecordTable(
        path, replace(dialect.alert, schema={**key_schema, **dialect.alert.schema})
    )
