"""File-based tables with atomic, idempotent writes.

Spark writes each change to a hidden staging directory, which is committed by renaming it. Readers
never see a partial change, and existing data is never overwritten. Like Spark's own streaming
checkpoints, this requires a file system with atomic renames.
"""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.records import Schema, to_ddl
from paysieve.sources.files import Folder, FolderSequence

_FORMAT_OPTIONS = {"parquet": {}, "csv": {"header": "true", "timeZone": "UTC"}}
_DELIVERY_LABEL_FORMAT = "%s_%010d"
_APPLIED_METADATA_FILE = "_applied.json"

# Number of its own versions that each writer retains for in-flight readers.
RETAINED_VERSIONS = 16


@dataclass(frozen=True, order=True)
class Delivery:
    """Identifies one write, such as a micro-batch. Batch IDs (`number`) increase per writer."""

    writer: str
    number: int = 0

    @property
    def folder(self) -> str:
        return "delivery=" + _DELIVERY_LABEL_FORMAT % (self.writer, self.number)

    @classmethod
    def of_folder(cls, name: str) -> "Delivery":
        writer, _, batch_id = name.removeprefix("delivery=").rpartition("_")
        return cls(writer, int(batch_id))

    @staticmethod
    def last_numbers(deliveries: Iterable["Delivery"]) -> dict[str, int]:
        return {delivery.writer: delivery.number for delivery in sorted(deliveries)}

    def is_among(self, last_batch_ids: Mapping[str, int]) -> bool:
        """Return whether this delivery is at or below its writer's high-water mark."""
        return self.number <= last_batch_ids.get(self.writer, -1)


@dataclass(frozen=True)
class AppendTable:
    """An append table with one directory per delivery. Also reads externally written tables."""

    path: str
    schema: Schema
    file_format: str = "parquet"

    def read(
        self, spark: SparkSession, deliveries: Sequence[Delivery] | None = None
    ) -> DataFrame:
        """Read the whole table or only the given deliveries."""
        if deliveries is None:
            return self._load(spark.read, self.path, self._is_partitioned(spark))
        paths = (
            f"{self.path}/{delivery.folder}" for delivery in sorted(set(deliveries))
        )
        existing = [path for path in paths if Folder(spark, path).exists()]
        return (
            self._load(spark.read, existing)
            if existing
            else empty_dataframe(spark, self.schema)
        )

    def stream(
        self,
        spark: SparkSession,
        max_files: int | None = None,
        max_bytes: int | None = None,
    ) -> DataFrame:
        """Stream existing and new rows, limiting batches by `max_files` if set, else `max_bytes`."""
        path = self.path
        if Folder(spark, path).is_file():
            # The file stream source accepts a directory or glob, but not a single file path.
            parent, sep, name = path.rpartition("/")
            path = f"{parent}{sep}{{{name}}}"
        reader = spark.readStream
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        elif max_bytes:
            reader = reader.option("maxBytesPerTrigger", max_bytes)
        return self._load(reader, path, self._is_partitioned(spark))

    def create(self, spark: SparkSession) -> "AppendTable":
        """Create an empty, readable table if it does not exist."""
        folder = Folder(spark, self.path)
        if not folder.exists():
            folder.create()
        return self

    def deliveries(self, spark: SparkSession) -> list[Delivery]:
        return [
            Delivery.of_folder(name)
            for name in Folder(spark, self.path).names("delivery=")
        ]

    def append(self, rows: DataFrame, delivery: Delivery) -> None:
        """Append rows. An empty or already committed delivery leaves the table unchanged."""
        self.append_each(rows, delivery.writer, F.lit(delivery.number))

    def append_each(
        self, rows: DataFrame, writer: str, batch_id: Column
    ) -> list[Delivery]:
        """Append one delivery per distinct `batch_id` in a single pass and return the new ones."""
        label = F.format_string(_DELIVERY_LABEL_FORMAT, F.lit(writer), batch_id).alias(
            "delivery"
        )
        table_dir = Folder(rows.sparkSession, self.path)
        with table_dir.staging() as staging_dir:
            names = self._write(
                rows.select(*_cast_columns(self.schema), label), staging_dir
            )
            committed = [
                name for name in names if (staging_dir / name).move_to(table_dir / name)
            ]
        return [Delivery.of_folder(name) for name in committed]

    def withdraw(self, deletes_df: DataFrame) -> None:
        """Delete rows that match a row of `deletes_df` on all of its columns.

        Affected deliveries are replaced one at a time and keep their names. The originals are
        archived in the hidden `_withdrawn` directory.
        """
        spark = deletes_df.sparkSession
        if not Folder(spark, self.path).any_name():
            return
        label_col = F.regexp_extract(
            "_metadata.file_path", "/delivery=([^/]+)/[^/]+$", 1
        )
        existing_df = self.read(spark).withColumn("delivery", label_col)
        labels_df = (
            existing_df.join(deletes_df, deletes_df.columns, "left_semi")
            .select("delivery")
            .distinct()
        )
        names = [f"delivery={label}" for (label,) in labels_df.collect()]
        if not names:
            return
        affected_df = self.read(spark, [Delivery.of_folder(name) for name in names])
        retained_df = affected_df.withColumn("delivery", label_col).join(
            deletes_df, deletes_df.columns, "left_anti"
        )
        table_dir = Folder(spark, self.path)
        with table_dir.staging() as staging_dir:
            self._write(retained_df.select(*self.schema, "delivery"), staging_dir)
            archive_dir = (table_dir / "_withdrawn" / uuid4().hex).create()
            for name in names:
                (table_dir / name).move_to(archive_dir / name)
                (staging_dir / name).create().move_to(table_dir / name)

    def _write(self, df: DataFrame, staging_dir: Folder) -> list[str]:
        """Write `df` partitioned by `delivery` and return the partition directory names."""
        options = _FORMAT_OPTIONS[self.file_format]
        df.write.save(
            staging_dir.path, self.file_format, "append", "delivery", **options
        )
        return staging_dir.names("delivery=")

    def _is_partitioned(self, spark: SparkSession) -> bool:
        """Return whether the table is partitioned by a data column, e.g. `msg_partition=3`."""
        name = Folder(spark, self.path).any_name()
        return "=" in name and not name.startswith("delivery=")

    def _load(
        self, reader, path: str | list[str], partitioned: bool = False
    ) -> DataFrame:
        options = {
            "recursiveFileLookup": not partitioned,
            **_FORMAT_OPTIONS[self.file_format],
        }
        return reader.load(
            path, self.file_format, to_ddl(self.schema), **options
        ).select(*self.schema)


@dataclass(frozen=True)
class Snapshot:
    """One version of a snapshot table, with the last applied batch ID for each writer."""

    version: int
    rows: DataFrame
    applied: dict[str, int]


@dataclass(frozen=True)
class SnapshotTable:
    """A table rewritten in full, with one directory per version. Reads use the latest version."""

    path: str
    schema: Schema

    @cached_property
    def versions(self) -> FolderSequence:
        return FolderSequence(self.path, "version=", RETAINED_VERSIONS)

    def current(self, spark: SparkSession) -> Snapshot:
        """Return the latest snapshot, or an empty version 0 if none has been written."""
        version = self.versions.last_number(spark)
        if not version:
            return Snapshot(0, empty_dataframe(spark, self.schema), {})
        version_dir = self.versions.folder(spark, version)
        rows = spark.read.schema(to_ddl(self.schema)).parquet(version_dir.path)
        return Snapshot(
            version, rows, json.loads(version_dir.read_note(_APPLIED_METADATA_FILE))
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self.current(spark).rows

    def replace(
        self, base: Snapshot, rows: DataFrame, deliveries: Iterable[Delivery]
    ) -> None:
        """Commit `rows`, the result of applying `deliveries` to `base`, as the next version."""
        applied = base.applied | Delivery.last_numbers(deliveries)
        with self.versions.adding(rows.sparkSession, after=base.version) as staging_dir:
            rows.select(*_cast_columns(self.schema)).write.parquet(
                staging_dir.path, mode="append"
            )
            staging_dir.write_note(_APPLIED_METADATA_FILE, json.dumps(applied))

    def update(
        self,
        spark: SparkSession,
        delivery: Delivery,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the table using `transform`, unless this delivery has already been applied."""
        base = self.current(spark)
        if not delivery.is_among(base.applied):
            self.replace(base, transform(base.rows), [delivery])


def empty_dataframe(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return an empty DataFrame that Catalyst can prune from joins and unions."""
    null_cols = (F.lit(None).cast(dtype).alias(name) for name, dtype in schema.items())
    # Catalyst infers emptiness only from limit(0), which it would drop as redundant on range(0).
    return spark.range(1).select(*null_cols).limit(0)


def _cast_columns(schema: Schema) -> list[Column]:
    return [F.col(name).cast(dtype) for name, dtype in schema.items()]
