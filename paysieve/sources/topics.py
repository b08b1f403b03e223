"""JSON message topics backed by Kafka or a directory.

Both backends return rows matching `records.MESSAGE_SCHEMA`, so jobs can use either one.
"""

from dataclasses import dataclass, replace
from typing import Literal, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.records import ARRIVAL_SCHEMA, MESSAGE_SCHEMA, MESSAGE_KEY
from paysieve.session import task_count
from paysieve.sources.files import Folder
from paysieve.sources.scratch import broadcast_if_small
from paysieve.sources.tables import AppendTable, Delivery

StartFrom = Literal["latest", "earliest"]

_KAFKA_SCHEME = "kafka://"
_MESSAGES_PER_TASK = 500_000
_BYTES_PER_TASK = 128 * 2**20


class Topic(Protocol):
    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic."""

    def subscribe(
        self, spark: SparkSession, start_from: StartFrom, state_path: str
    ) -> DataFrame:
        """Read messages as a stream. `start_from` applies only to a subscriber's first run.

        `state_path` is a durable directory dedicated to this subscriber.
        """

    def publish(self, messages_df: DataFrame, delivery: Delivery) -> None:
        """Publish messages, preserving arrival order within each key."""

    def create(self, spark: SparkSession) -> None:
        """Make the topic readable before anything is published."""

    def in_portions(self, spark: SparkSession) -> "Topic":
        """Return a rate-limited copy that reads a backlog in batches of about one wave of tasks.

        An existing limit takes precedence. Batch boundaries do not preserve arrival order across
        partitions, so use this only for jobs whose results are independent of batch order.
        """

    def uncut(self) -> "Topic":
        """Return a copy without rate limits, so arrival order is preserved across batches."""


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic, used as a copy of or substitute for a broker topic.

    Published messages retain the partition, offset and arrival time of their source rows.
    Publishing is therefore shuffle-free and exactly-once, but each directory should have a single
    publisher.
    """

    path: str
    max_files_per_batch: int | None = None
    max_bytes_per_batch: int | None = None

    @property
    def table(self) -> AppendTable:
        return AppendTable(self.path, MESSAGE_SCHEMA)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark)

    def subscribe(
        self, spark: SparkSession, start_from: StartFrom, state_path: str
    ) -> DataFrame:
        messages_df = self.table.stream(
            spark, self.max_files_per_batch, self.max_bytes_per_batch
        )
        offsets_df = self._starting_points(
            spark, _validate_start_from(start_from), state_path
        )
        if offsets_df is None:
            return messages_df
        is_new = F.col("last_offset").isNull() | (
            F.col("msg_offset") > F.col("last_offset")
        )
        joined_df = messages_df.join(
            broadcast_if_small(offsets_df), "msg_partition", "left"
        )
        return joined_df.filter(is_new).select(*MESSAGE_SCHEMA)

    def publish(self, messages_df: DataFrame, delivery: Delivery) -> None:
        self.table.append(messages_df, delivery)

    def create(self, spark: SparkSession) -> None:
        self.table.create(spark)

    def in_portions(self, spark: SparkSession) -> "FolderTopic":
        max_bytes = self.max_bytes_per_batch or task_count(spark) * _BYTES_PER_TASK
        return replace(self, max_bytes_per_batch=max_bytes)

    def uncut(self) -> "FolderTopic":
        return replace(self, max_files_per_batch=None, max_bytes_per_batch=None)

    def _starting_points(
        self, spark: SparkSession, start_from: StartFrom, state_path: str
    ) -> DataFrame | None:
        """Return each partition's last offset at first subscription, or None to skip nothing."""
        state_dir = Folder(spark, state_path)
        offsets_dir = state_dir / "starting-points"
        if not offsets_dir.exists():
            with state_dir.staging() as staging_dir:
                if start_from == "latest":
                    by_partition = self.read(spark).groupBy("msg_partition")
                    offsets_df = by_partition.agg(
                        F.max("msg_offset").alias("last_offset")
                    )
                    offsets_df.write.parquet(staging_dir.path, mode="append")
                staging_dir.move_to(offsets_dir)
        if not offsets_dir.names("part-"):
            return None
        return spark.read.schema("msg_partition int, last_offset bigint").parquet(
            offsets_dir.path
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka-backed topic. Requires Spark's `spark-sql-kafka-0-10` package.

    Per-key order is preserved, but delivery is at-least-once: a micro-batch that is retried
    after a crash is published again.
    """

    servers: str
    name: str
    max_offsets_per_batch: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.format("kafka").options(**self.reader_options("earliest"))
        return from_kafka(reader.load())

    def subscribe(
        self, spark: SparkSession, start_from: StartFrom, state_path: str
    ) -> DataFrame:
        reader = spark.readStream.format("kafka").options(
            **self.reader_options(start_from)
        )
        return from_kafka(reader.load())

    def publish(self, messages_df: DataFrame, delivery: Delivery) -> None:
        to_kafka(messages_df).write.save(
            format="kafka", mode="append", **self.writer_options()
        )

    def create(self, spark: SparkSession) -> None:
        """No-op: topics are created by the broker or its administrators."""

    def in_portions(self, spark: SparkSession) -> "KafkaTopic":
        max_offsets = (
            self.max_offsets_per_batch or task_count(spark) * _MESSAGES_PER_TASK
        )
        return replace(self, max_offsets_per_batch=max_offsets)

    def uncut(self) -> "KafkaTopic":
        return replace(self, max_offsets_per_batch=None)

    def reader_options(self, start_from: StartFrom) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": _validate_start_from(start_from),
        }
        if self.max_offsets_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.max_offsets_per_batch)
        # Without this option, Spark uses one task per Kafka partition regardless of skew.
        return options | {"maxRecordsPerPartition": str(_MESSAGES_PER_TASK)}

    def writer_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, "topic": self.name}


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to `MESSAGE_SCHEMA`."""
    return kafka_df.select("timestamp", "partition", "offset", "key", "value").toDF(
        *MESSAGE_SCHEMA
    )


def to_kafka(messages_df: DataFrame) -> DataFrame:
    """Convert messages to key/value rows for Spark's Kafka sink.

    Kafka guarantees ordering only per producer, so each key is sent by a single task. Null-key
    messages need no ordering and are salted to distribute them across all tasks.
    """
    salt = F.when(F.col("key").isNull(), F.hash(*MESSAGE_KEY))
    sorted_df = messages_df.repartition("key", salt).sortWithinPartitions(
        *ARRIVAL_SCHEMA
    )
    return sorted_df.select("key", F.col("payload").alias("value"))


def open_topic(address: str, batch_limit: int | None = None) -> Topic:
    """Open the topic at `address`, either `kafka://host:port/name` or a directory path.

    `batch_limit` caps each micro-batch, in messages for Kafka or files for a directory. Jobs that
    use windows, publish or otherwise depend on arrival order remove the limit with `uncut`.
    """
    if not address.startswith(_KAFKA_SCHEME):
        return FolderTopic(address, batch_limit)
    servers, _, name = address.removeprefix(_KAFKA_SCHEME).partition("/")
    if not (servers and name):
        raise ValueError(f"expected kafka://host:port/topic, not {address!r}")
    return KafkaTopic(servers, name, batch_limit)


def _validate_start_from(start_from: StartFrom) -> StartFrom:
    if start_from not in ("latest", "earliest"):
        raise ValueError(
            f"start_from must be 'latest' or 'earliest', not {start_from!r}"
        )
    return start_from
