"""Start and supervise a group of streaming queries, stopping all of them if one fails."""

import json
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import timedelta
from functools import cache, partial
from typing import Protocol

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from paysieve.functions.times import interval_text
from paysieve.session import session_settings, run_concurrently, task_count
from paysieve.sources.files import Folder
from paysieve.sources.scratch import cached
from paysieve.sources.tables import Delivery
from paysieve.streaming.recovery import schedule_no_data_batch

# A sink receives each micro-batch. A batch replayed after a crash has the same `Delivery`.
Sink = Callable[[DataFrame, Delivery], None]

# Maximum delay in detecting one query's failure while waiting on another.
_POLL_SECONDS = 0.2
# A batch that needs more task waves than this is not expected to fit in cluster memory.
_CACHED_WAVES = 4

_REQUIRED_SETTINGS = {
    # Close windows as soon as the watermark allows, without waiting for more input.
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
    # Merge sessions locally, so a high-volume customer shuffles sessions rather than rows.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
# On a mounted file system, the default manager spawns several processes per file rename.
_MOUNTED_CHECKPOINT_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}
_LARGE_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count would cost a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class QueryGroup:
    """Runs streaming queries under one checkpoint root. Any failure stops them all and is raised.

    Without an `interval`, the queries process all available input and terminate. With one, they
    trigger at that interval until stopped. In both cases, a later group with the same checkpoint
    resumes where this one left off. Exiting the `with` block waits for the queries::

        with QueryGroup(spark, checkpoint) as group:
            monitor.start(group)
    """

    def __init__(
        self, spark: SparkSession, checkpoint: str, interval: timedelta | None = None
    ) -> None:
        self.spark = spark
        self.checkpoint = checkpoint
        self.interval = interval
        self.queries: dict[str, StreamingQuery] = {}
        self._stopped = False

    def __enter__(self) -> "QueryGroup":
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        try:
            if exc_value is None:
                self.wait()
        finally:
            self.stop()

    def progress_folder(self, name: str) -> str:
        return f"{self.checkpoint}/{name}"

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        *sinks: Sink,
        output_mode: str = "append",
        large_state: bool = False,
        stateless: bool = False,
    ) -> StreamingQuery:
        """Start a query that computes each micro-batch once and writes it to all sinks in parallel.

        `name` must be stable across restarts. `large_state` stores state in RocksDB instead of on
        the heap; use it for state that grows with traffic. For a `stateless` stream, a batch that
        is too large to cache is recomputed for each sink instead.
        """
        checkpoint_dir = Folder(self.spark, self.progress_folder(name))
        schedule_no_data_batch(checkpoint_dir)
        writer = (
            stream_df.writeStream.queryName(checkpoint_dir.path)
            .outputMode(output_mode)
            .option("checkpointLocation", checkpoint_dir.path)
            .foreachBatch(self._batch_handler(sinks, checkpoint_dir, stateless))
        )
        if self.interval is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=interval_text(self.interval))
        with session_settings(self.spark, self._settings(checkpoint_dir, large_state)):
            self.queries[name] = writer.start()
        return self.queries[name]

    def wait(self) -> None:
        """Block until all queries terminate. On the first failure, stop the rest and raise it."""
        while not self._stopped:
            active_queries = [
                query for query in self.queries.values() if query.isActive
            ]
            for query in self.queries.values():
                if (error := query.exception()) and not self._stopped:
                    self.stop()
                    raise error
            if not active_queries:
                return
            with suppress(StreamingQueryException):
                active_queries[0].awaitTermination(_POLL_SECONDS)

    def catch_up(self) -> None:
        """Block until every query has processed all available input."""
        if self.interval is None:
            self.wait()
            return
        for query in self.queries.values():
            query.processAllAvailable()

    def stop(self) -> None:
        """Stop all queries. An interrupted batch is replayed on restart."""
        self._stopped = True
        for query in self.queries.values():
            query.stop()

    def _batch_handler(
        self, sinks: Sequence[Sink], checkpoint: Folder, stateless: bool
    ) -> Callable[[DataFrame, int], None]:
        @cache
        def get_query_id() -> str:
            """Return the query id. Deliveries need it as batch ids reset with a new checkpoint."""
            return json.loads(checkpoint.read_note("metadata"))["id"]

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            try:
                _fan_out(batch, Delivery(get_query_id(), batch_id), sinks, stateless)
            except Exception:
                if self._stopped:
                    # The long traceback of an interrupted write causes a stack overflow in Spark.
                    raise InterruptedError("the query group was stopped") from None
                raise

        return process_batch

    def _settings(self, checkpoint: Folder, large_state: bool) -> dict[str, str]:
        """Return the Spark config for a query. Session values override the defaults."""
        defaults = {
            **(_MOUNTED_CHECKPOINT_DEFAULTS if checkpoint.is_mounted() else {}),
            **(_LARGE_STATE_DEFAULTS if large_state else {}),
        }
        resolved = {
            name: self.spark.conf.get(name, value) for name, value in defaults.items()
        }
        return resolved | _REQUIRED_SETTINGS


class Service(Protocol):
    def start(self, group: QueryGroup) -> None:
        """Start the service's queries in a group."""


def run_once(spark: SparkSession, service: Service, checkpoint: str) -> None:
    """Run a service on all input that has arrived since its last run from this checkpoint."""
    with QueryGroup(spark, checkpoint) as group:
        service.start(group)


def _fan_out(
    batch: DataFrame, delivery: Delivery, sinks: Sequence[Sink], stateless: bool
) -> None:
    spark = batch.sparkSession
    writes = [partial(sink, batch, delivery) for sink in sinks]
    if len(writes) == 1:
        writes[0]()
    elif stateless and batch.rdd.getNumPartitions() > _CACHED_WAVES * task_count(spark):
        run_concurrently(spark, writes)
    else:
        with cached(batch):
            if batch.count():
                run_concurrently(spark, writes)
