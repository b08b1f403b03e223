"""Deduplication of resent transactions and duplicate matching across topics."""

from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import serialize_for_hash
from paysieve.functions.times import (
    MINUTE,
    to_micros,
    micros_between,
    period_number,
    shift_timestamp,
)
from paysieve.operators.messages import decode
from paysieve.operators.pairs import salted_grid_join
from paysieve.operators.quality import by_topic
from paysieve.operators.screening import classify
from paysieve.records import (
    ARRIVAL_SCHEMA,
    DIALECTS,
    LEDGER_SCHEMA,
    MESSAGE_KEY,
    TRANSACTION_SCHEMA,
)
from paysieve.rules import DEFAULT_RULES, Rules
from paysieve.sources.scratch import cached, scratch_scope
from paysieve.sources.tables import AppendTable, Delivery, SnapshotTable
from paysieve.streaming.group import QueryGroup


@dataclass(frozen=True)
class ResendDeduplicator:
    """Emits each version of a transaction once, regardless of how late it is resent.

    Corrections count as new versions. Messages without an id always pass through and add no state.
    There is no watermark, so the state grows by a SHA-256 hash and a few numbers per version.
    """

    path: str
    rules: Rules = DEFAULT_RULES

    @property
    def table(self) -> AppendTable:
        return AppendTable(self.path, LEDGER_SCHEMA)

    def start(self, group: QueryGroup, decoded_df: DataFrame) -> None:
        # Adding 0.0 normalizes -0.0 to 0.0 so both amounts hash the same.
        normalized_df = decoded_df.dropna(subset=["id"]).withColumn(
            "amount", F.col("amount") + 0.0
        )
        # `dropDuplicates` would shuffle all duplicates to one task, whereas partial aggregation
        # merges them first. A version is new if it was first and last seen in the same batch.
        first_seen_df = (
            normalized_df.withColumn("batch", F.current_timestamp())
            .groupBy(F.unhex(F.sha2(serialize_for_hash(*TRANSACTION_SCHEMA), 256)))
            .agg(F.min(F.struct("batch", *MESSAGE_KEY)), F.max("batch"))
            .toDF("version", "first", "last")
            .filter(F.col("first.batch") == F.col("last"))
            .select(
                *(f"first.{name}" for name in MESSAGE_KEY),
                F.lit(True).alias("is_verdict"),
            )
        )
        messages_df = decoded_df.select(
            *MESSAGE_KEY, *TRANSACTION_SCHEMA, F.lit(False).alias("is_verdict")
        )
        combined_df = messages_df.unionByName(first_seen_df, allowMissingColumns=True)
        self.table.create(group.spark)
        group.start(
            "resend-filter",
            combined_df,
            self._pass_on,
            output_mode="update",
            large_state=True,
        )

    def _pass_on(self, batch_df: DataFrame, delivery: Delivery) -> None:
        """Deduplicate and append a batch that holds both messages and first-occurrence keys."""
        with cached(batch_df):
            messages_df = batch_df.filter(~F.col("is_verdict"))
            first_seen_df = batch_df.filter("is_verdict")
            deduplicated_df = messages_df.join(
                first_seen_df, list(MESSAGE_KEY), "left_semi"
            )
            output_df = deduplicated_df.unionByName(
                messages_df.filter(F.col("id").isNull())
            )
            self.table.append(classify(output_df, self.rules), delivery)


@dataclass(frozen=True)
class CrossTopicMatcher:
    """Matches English and Spanish messages with the same id that arrive within `tolerance`.

    Each batch is matched against itself and the buffered messages. Only messages that can still
    match are kept in state, so just the last few minutes of a backlog are retained, whatever its
    size. `disorder` is the maximum read lag allowed between partitions of a topic.
    """

    path: str
    rules: Rules = DEFAULT_RULES
    tolerance: timedelta = 10 * MINUTE
    disorder: timedelta = 10 * MINUTE

    @property
    def table(self) -> AppendTable:
        schema = {
            "en_partition": "int",
            "en_offset": "bigint",
            "es_partition": "int",
            "es_offset": "bigint",
            "id": "string",
            "en_amount": "double",
            "es_amount": "double",
            "same_status": "boolean",
        }
        return AppendTable(self.path, schema)

    @cached_property
    def state(self) -> SnapshotTable:
        schema = {
            "topic": "string",
            **ARRIVAL_SCHEMA,
            "id": "string",
            "amount": "double",
        }
        return SnapshotTable(f"{self.path}/_waiting", schema)

    def start(self, group: QueryGroup, english: DataFrame, spanish: DataFrame) -> None:
        decoded_by_topic = {
            topic: decode(messages_df, DIALECTS[topic].transaction.only("id", "amount"))
            for topic, messages_df in (("en", english), ("es", spanish))
        }
        incoming_df = (
            by_topic(decoded_by_topic)
            .filter(F.col("id") != "")
            .select(*self.state.schema)
        )
        self.table.create(group.spark)
        group.start("cross-topic", incoming_df, self.apply)

    def apply(self, batch_df: DataFrame, delivery: Delivery) -> None:
        spark = batch_df.sparkSession
        with scratch_scope(spark), cached(batch_df):
            state_df = self.state.read(spark).withColumn("is_new", F.lit(False))
            candidates_df = state_df.unionByName(
                batch_df.withColumn("is_new", F.lit(True))
            )
            # Run this scan first to populate the cache; otherwise the join's scans race to do it.
            retained_df = self._still_waiting(candidates_df)
            self.table.append(self._new_pairs(candidates_df), delivery)
            self.state.update(spark, delivery, lambda _: retained_df)

    def _new_pairs(self, candidates_df: DataFrame) -> DataFrame:
        def build_join_side(topic: str, bucket: Column) -> DataFrame:
            topic_df = classify(
                candidates_df.filter(F.col("topic") == topic), self.rules
            )
            return topic_df.select(
                "id", bucket.alias("period"), F.struct("*").alias(topic)
            )

        # The arrival-time bucket is part of the join key, so a hot id only joins rows that are
        # close in time. Near a bucket boundary, one side is exploded into both buckets.
        bucket_width = 4 * self.tolerance + MINUTE
        bounds = (
            shift_timestamp("arrived_at", delta)
            for delta in (-self.tolerance, self.tolerance)
        )
        candidate_buckets = F.explode(
            F.sequence(*(period_number(bound, bucket_width) for bound in bounds))
        )
        english_df = build_join_side("en", period_number("arrived_at", bucket_width))
        spanish_df = build_join_side("es", candidate_buckets)
        within_tolerance = F.abs(
            micros_between("en.arrived_at", "es.arrived_at")
        ) <= to_micros(self.tolerance)
        field_mapping = {
            "partition": "msg_partition",
            "offset": "msg_offset",
            "amount": "amount",
        }
        return (
            salted_grid_join(english_df, spanish_df, ["id", "period"])
            .filter(within_tolerance & (F.col("en.is_new") | F.col("es.is_new")))
            .withColumns(
                {
                    f"en_{name}": F.col("en")[field]
                    for name, field in field_mapping.items()
                }
            )
            .withColumns(
                {
                    f"es_{name}": F.col("es")[field]
                    for name, field in field_mapping.items()
                }
            )
            .withColumn("same_status", F.col("en.status") == F.col("es.status"))
        )

    def _still_waiting(self, candidates_df: DataFrame) -> DataFrame:
        """Return the messages that are at most `tolerance + disorder` behind the slower topic."""
        max_arrival_df = candidates_df.groupBy("topic").agg(
            F.max(F.unix_micros("arrived_at")).alias("newest")
        )
        (watermark_micros,) = max_arrival_df.agg(
            F.when(F.count("*") == len(DIALECTS), F.min("newest"))
        ).first()
        expiry_micros = F.unix_micros(
            shift_timestamp("arrived_at", self.tolerance + self.disorder)
        )
        return candidates_df.filter(
            F.coalesce(expiry_micros >= F.lit(watermark_micros), F.lit(True))
        )
