"""A merge-on-read table of the latest row per key: a change log on top of a compacted snapshot.

    log/after=<version>/delivery=<writer>_<number>/   rows appended while that snapshot was current
    parts/<run>-<bucket>[-<revision>]/                compaction output, bucketed by key hash
    snapshots/version=<version>/                      manifest listing the snapshot's parts

Writes append to the log, and reads list only the latest log segments. Lookups scan only the buckets
for their keys, and compaction rewrites only the necessary parts, so the cost of a small change does
not scale with table size. For large changes, unaffected rows are identified by key hash and are
read or copied without a shuffle.
"""

import json
import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.operators.latest import (
    apply_changes,
    find_conflict_hashes,
    estimate_conflict_count,
    null_key_surrogate,
    latest_by_key,
    split_by_conflict,
)
from paysieve.records import Schema, to_ddl
from paysieve.sources.files import Folder, Janitor, FolderSequence
from paysieve.sources.scratch import MAX_BROADCAST_ROWS, cached
from paysieve.sources.tables import AppendTable, Delivery, empty_dataframe

_SNAPSHOT_METADATA_FILE = "_snapshot.json"
# Merging runs requires a shuffle, so defer it until this many can be merged at once.
_RUNS_PER_MERGE = 8


@dataclass(frozen=True)
class MaintenancePolicy:
    """Compaction and file retention settings for a table's writer.

    Attributes:
        compact_after: Compact when this many deliveries are pending, or their total size reaches
            this multiple of the latest delivery's size. None disables automatic compaction.
        grace: How long to retain superseded files for in-flight readers.
    """

    compact_after: int | None = 32
    grace: timedelta = timedelta(hours=1)


# For job-internal state, which has no other readers.
PRIVATE_TABLE_POLICY = MaintenancePolicy(grace=timedelta(0))


class Part(NamedTuple):
    """One bucket of a compaction run: the rows whose key hash modulo `buckets` equals `bucket`.

    A part rewritten to drop superseded rows gets a new `revision`.
    """

    run: str
    bucket: int
    buckets: int
    size: int = 0
    revision: str = ""

    @property
    def name(self) -> str:
        return f"{self.run}-{self.bucket}-{self.revision}".removesuffix("-")


@dataclass(frozen=True)
class _TableState:
    """A snapshot, its last applied batch ID per writer, and the paths of pending deliveries."""

    version: int
    parts: list[Part]
    applied: dict[str, int]
    pending: dict[Delivery, str]

    def holds(self, delivery: Delivery) -> bool:
        return delivery.is_among(self.applied) or delivery in self.pending


@dataclass(frozen=True)
class UpsertTable:
    """A table that keeps the latest row per key according to `order_by`, regardless of write order.
    Rows with a null key are never deduplicated.
    """

    path: str
    schema: Schema
    keys: Sequence[str]
    order_by: Sequence[str]
    upkeep: MaintenancePolicy = MaintenancePolicy()

    def upsert(self, df: DataFrame, delivery: Delivery) -> None:
        """Upsert rows unless the delivery is already committed, then run any maintenance due."""
        spark = df.sparkSession
        state = self._contents(spark)
        if state.holds(delivery):
            # A stateful stream commits its state only if the batch is evaluated.
            df.write.save(format="noop", mode="append")
        log_version = state.version if state.holds(delivery) else None
        # Retry if needed: concurrent compactions may have skipped the segment just written to.
        while log_version != state.version and not delivery.is_among(state.applied):
            log_version = state.version
            self._append(df, log_version, delivery.writer, F.lit(delivery.number))
            state = self._contents(spark)
        if self._is_due(spark, state, delivery):
            self._compact(spark, state)
        self._sweep(spark)

    def upsert_each(self, df: DataFrame, writer: str, batch_id: Column) -> None:
        """Load one delivery per distinct `batch_id` in one pass. Unsafe with concurrent writers."""
        self._append(df, self._contents(df.sparkSession).version, writer, batch_id)

    def holds(self, spark: SparkSession, delivery: Delivery) -> bool:
        return self._contents(spark).holds(delivery)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current rows. Immediately after compaction this is a plain scan.

        Otherwise, pending changes are counted eagerly to choose a join strategy.
        """
        state = self._contents(spark)
        base_df = self._scan(spark, self._paths(state.parts))
        if not state.pending:
            return base_df
        changes_df = self._scan(spark, state.pending.values())
        hashes_df = find_conflict_hashes(base_df, changes_df, self.keys, self.order_by)
        is_small_change = changes_df.count() <= MAX_BROADCAST_ROWS
        can_broadcast = (
            is_small_change or estimate_conflict_count(hashes_df) <= MAX_BROADCAST_ROWS
        )
        broadcast_hashes_df = F.broadcast(hashes_df) if can_broadcast else None
        return apply_changes(
            base_df, changes_df, self.keys, self.order_by, broadcast_hashes_df
        )

    def waiting(self, spark: SparkSession) -> DataFrame:
        """Read all rows from deliveries pending compaction."""
        return self._scan(spark, self._contents(spark).pending.values())

    def stored(self, spark: SparkSession) -> DataFrame:
        """Read all retained data files, including superseded row versions and stale copies."""
        return AppendTable(self.path, self.schema).create(spark).read(spark)

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in `keys_df`."""
        spark = keys_df.sparkSession
        keys = list(self.keys)
        state = self._contents(spark)
        paths = [
            *self._paths(self._may_hold(keys_df, state.parts)),
            *state.pending.values(),
        ]
        matched_df = self._scan(spark, paths).join(
            keys_df.select(keys).distinct(), keys, "left_semi"
        )
        return latest_by_key(matched_df, keys, self.order_by)

    def compact(self, spark: SparkSession) -> int:
        """Compact pending deliveries into a new snapshot and return how many were merged.

        Compaction does not change what readers see, and upserts may run concurrently.
        """
        state = self._contents(spark)
        if state.pending:
            self._compact(spark, state)
        self._sweep(spark)
        return len(state.pending)

    @property
    def _snapshots(self) -> FolderSequence:
        return FolderSequence(f"{self.path}/snapshots", "version=")

    def _log(self, version: int) -> AppendTable:
        return AppendTable(f"{self.path}/log/after={version}", self.schema)

    def _open_logs(self, version: int) -> list[AppendTable]:
        """Return a snapshot's log segment and the previous one, active while it was being built."""
        return [self._log(v) for v in range(max(version - 1, 0), version + 1)]

    def _paths(self, parts: Iterable[Part]) -> list[str]:
        return [f"{self.path}/parts/{part.name}" for part in parts]

    def _contents(self, spark: SparkSession) -> _TableState:
        version, manifest = self._snapshots.last_number(spark), {
            "parts": [],
            "applied": {},
        }
        if version:
            manifest = json.loads(
                self._snapshots.folder(spark, version).read_note(
                    _SNAPSHOT_METADATA_FILE
                )
            )
        pending = {
            delivery: f"{log.path}/{delivery.folder}"
            for log in self._open_logs(version)
            for delivery in log.deliveries(spark)
            if not delivery.is_among(manifest["applied"])
        }
        return _TableState(
            version,
            [Part(*part) for part in manifest["parts"]],
            manifest["applied"],
            pending,
        )

    def _scan(self, spark: SparkSession, paths: Iterable[str]) -> DataFrame:
        if not (paths := list(paths)):
            return empty_dataframe(spark, self.schema)
        return spark.read.schema(to_ddl(self.schema)).parquet(
            *paths, recursiveFileLookup=True
        )

    def _scan_parts(self, spark: SparkSession, parts: Sequence[Part]) -> DataFrame:
        """Read the given parts, adding a `_part` column with each row's part name."""
        part_name = F.substring_index(
            F.substring_index("_metadata.file_path", "/", -2), "/", 1
        )
        return self._scan(spark, self._paths(parts)).withColumn("_part", part_name)

    def _append(
        self, df: DataFrame, version: int, writer: str, batch_id: Column
    ) -> None:
        log = self._log(version)
        cleaner = Janitor.of(self.path)
        if not Folder(df.sparkSession, log.path).exists():
            cleaner.made(log.path, shared=True)
        for delivery in log.append_each(df, writer, batch_id):
            cleaner.made(f"{log.path}/{delivery.folder}")

    def _is_due(
        self, spark: SparkSession, state: _TableState, last_delivery: Delivery
    ) -> bool:
        threshold = self.upkeep.compact_after
        if not threshold or last_delivery not in state.pending:
            return False
        sizes = {
            delivery: Folder(spark, path).size()
            for delivery, path in state.pending.items()
        }
        return (
            len(sizes) >= threshold
            or sum(sizes.values()) >= threshold * sizes[last_delivery]
        )

    def _bucket(self, num_buckets: int, *salt_cols: Column) -> Column:
        key_cols = (F.col(key).cast(self.schema[key]) for key in self.keys)
        return F.pmod(F.xxhash64(*key_cols, *salt_cols), F.lit(num_buckets)).alias(
            "bucket"
        )

    def _may_hold(self, keys_df: DataFrame, parts: Sequence[Part]) -> list[Part]:
        """Prune `parts` to the buckets that may contain the keys. Bucket counts are powers of two."""
        max_buckets = max((part.buckets for part in parts), default=1)
        if max_buckets == 1:
            return list(parts)
        bucket_ids = [
            bucket
            for (bucket,) in keys_df.select(self._bucket(max_buckets))
            .distinct()
            .collect()
        ]
        bucket_counts = {part.buckets for part in parts}
        candidate_buckets = {
            (bucket % n, n) for n in bucket_counts for bucket in bucket_ids
        }
        return [
            part for part in parts if (part.bucket, part.buckets) in candidate_buckets
        ]

    def _holders(self, hashes_df: DataFrame, parts: Sequence[Part]) -> list[Part]:
        """Return the parts that contain a conflicting key."""
        if not parts:
            return []
        base_df = self._scan_parts(hashes_df.sparkSession, parts)
        _, conflicts_df = split_by_conflict(
            base_df, hashes_df, self.keys, self.order_by
        )
        part_names = {
            name for (name,) in conflicts_df.select("_part").distinct().collect()
        }
        return [part for part in parts if part.name in part_names]

    def _compact(self, spark: SparkSession, state: _TableState) -> None:
        keys, order_by = self.keys, self.order_by
        changes_df = self._scan(spark, state.pending.values())
        new_bytes = sum(Folder(spark, path).size() for path in state.pending.values())
        parts_to_merge = _select_runs_to_merge(state.parts, new_bytes)
        candidate_parts = self._may_hold(changes_df, state.parts)
        base_df = self._scan(spark, self._paths(candidate_parts))
        unmerged_parts = sorted(set(candidate_parts) - set(parts_to_merge))
        cleaner, new_parts = Janitor.of(self.path), []
        try:
            with cached(
                find_conflict_hashes(base_df, changes_df, keys, order_by)
            ) as hashes_df:
                if hashes_df.count() <= MAX_BROADCAST_ROWS:
                    broadcast_hashes_df = F.broadcast(hashes_df)
                    parts_to_revise = self._holders(broadcast_hashes_df, unmerged_parts)
                else:
                    # These rows are shuffled to resolve conflicts, so merge them into the new run.
                    broadcast_hashes_df, parts_to_revise = None, []
                    parts_to_merge += self._holders(hashes_df, unmerged_parts)
                to_merge_df, conflicts_df = (
                    self._scan(spark, self._paths(parts_to_merge)),
                    None,
                )
                if parts_to_revise:
                    to_revise_df = self._scan_parts(spark, parts_to_revise)
                    retained_df, conflicts_df = split_by_conflict(
                        to_revise_df, broadcast_hashes_df, keys, order_by
                    )
                    new_parts += self._write_revisions(retained_df, parts_to_revise)
                run_df = apply_changes(
                    to_merge_df,
                    changes_df,
                    keys,
                    order_by,
                    broadcast_hashes_df,
                    conflicts_df,
                )
                new_parts += self._write_run(
                    run_df, new_bytes + sum(part.size for part in parts_to_merge)
                )
            replaced_parts = {*parts_to_merge, *parts_to_revise}
            manifest = {
                "parts": [
                    *(part for part in state.parts if part not in replaced_parts),
                    *new_parts,
                ],
                "applied": state.applied | Delivery.last_numbers(state.pending),
            }
            with self._snapshots.adding(spark, after=state.version) as staging_dir:
                staging_dir.write_note(_SNAPSHOT_METADATA_FILE, json.dumps(manifest))
            cleaner.made(self._snapshots.folder(spark, state.version + 1).path)
        finally:
            for path in self._paths(new_parts):
                cleaner.made(path)

    def _write_run(self, df: DataFrame, expected_bytes: int) -> list[Part]:
        # Part count and size scale with the square root of run size: 1 TB is 4,096 x 256 MB.
        run_id = uuid4().hex
        num_buckets = 1 << (math.isqrt(expected_bytes) >> 9).bit_length()
        bucket = self._bucket(num_buckets, null_key_surrogate(self.keys, self.order_by))
        bucketed_df = df.select(*self.schema, bucket.alias("_part")).repartition(
            num_buckets, "_part"
        )
        parts = {str(i): Part(run_id, i, num_buckets) for i in range(num_buckets)}
        return self._write_parts(bucketed_df, parts)

    def _write_revisions(
        self, retained_df: DataFrame, parts: Sequence[Part]
    ) -> list[Part]:
        """Write retained rows as new part revisions. Buckets are unchanged, avoiding a shuffle."""
        revision = uuid4().hex
        revised_parts = {part.name: part._replace(revision=revision) for part in parts}
        return self._write_parts(retained_df, revised_parts)

    def _write_parts(self, df: DataFrame, parts: Mapping[str, Part]) -> list[Part]:
        """Write each row to the part its `_part` value maps to, and return the non-empty parts."""
        parts_dir = Folder(df.sparkSession, f"{self.path}/parts")
        new_parts = []
        with parts_dir.staging() as staging_dir:
            sorted_df = df.sortWithinPartitions("_part", *self.keys)
            sorted_df.write.parquet(
                staging_dir.path, "append", partitionBy="_part", compression="zstd"
            )
            for name in staging_dir.names("_part="):
                partition_dir = staging_dir / name
                new_parts.append(
                    parts[name.removeprefix("_part=")]._replace(
                        size=partition_dir.size()
                    )
                )
                partition_dir.move_to(parts_dir / new_parts[-1].name)
        return new_parts

    def _sweep(self, spark: SparkSession) -> None:
        def get_referenced_paths() -> set[str]:
            state = self._contents(spark)
            return {
                self._snapshots.folder(spark, state.version).path,
                *self._paths(state.parts),
                *(log.path for log in self._open_logs(state.version)),
                *state.pending.values(),
            }

        Janitor.of(self.path).sweep(spark, get_referenced_paths, self.upkeep.grace)


def _select_runs_to_merge(parts: Sequence[Part], new_bytes: int) -> list[Part]:
    """Return the parts of the runs to merge into a new run, or an empty list if too few qualify.

    Each run excluded from a merge is larger than all smaller runs combined, which keeps the number
    of runs logarithmic in the table size.
    """
    run_sizes, seen_runs, selected_runs = Counter(), [], set()
    for part in parts:
        run_sizes[part.run] += part.size
    for run_id, size in reversed(run_sizes.most_common()):
        seen_runs.append(run_id)
        if size <= new_bytes:
            selected_runs = set(seen_runs)
        new_bytes += size
    if len(selected_runs) < _RUNS_PER_MERGE:
        return []
    return [part for part in parts if part.run in selected_runs]
