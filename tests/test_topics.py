"""Tests for topic URIs, batch size limits, and Spark Kafka connector options and records."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from paysieve.records import MESSAGE_SCHEMA
from paysieve.session import session_settings
from paysieve.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka,
    open_topic,
    to_kafka,
)
from paysieve.streaming.group import QueryGroup
from tests.support import at, collect_dicts, create_df, values


def test_open_topic_resolves_kafka_and_folder_uris():
    assert open_topic("kafka://a:1,b:2/decisions", 500) == KafkaTopic(
        "a:1,b:2", "decisions", 500
    )
    assert open_topic("hdfs://name/topics/decisions") == FolderTopic(
        "hdfs://name/topics/decisions"
    )
    with pytest.raises(ValueError, match="kafka://host:port/topic"):
        open_topic("kafka://a:1")


def test_backlog_is_fully_consumed_in_multiple_micro_batches(spark, sender, checkpoint):
    for txn_id in range(3):
        sender.send({"id": txn_id})
    topic = replace(sender.topic, max_bytes_per_batch=1).in_portions(spark)
    batches = []
    with QueryGroup(spark, checkpoint) as group:
        stream = topic.subscribe(spark, "earliest", checkpoint)
        group.start(
            "reader",
            stream,
            lambda batch_df, _: batches.append(values(batch_df, "msg_offset")),
        )
    assert batches == [[0], [1], [2]]


def test_batch_limit_scales_with_shuffle_partitions_unless_set_explicitly(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "8000"}):
        assert FolderTopic("t").in_portions(spark).max_bytes_per_batch == 1000 * 2**30
        assert (
            KafkaTopic("a:1", "t").in_portions(spark).max_offsets_per_batch == 4 * 10**9
        )
        assert KafkaTopic("a:1", "t", 7).in_portions(spark).max_offsets_per_batch == 7


def test_kafka_options():
    topic = KafkaTopic("a:1", "decisions", max_offsets_per_batch=500)
    assert topic.writer_options() == {
        "kafka.bootstrap.servers": "a:1",
        "topic": "decisions",
    }
    assert topic.reader_options("latest") == {
        "kafka.bootstrap.servers": "a:1",
        "subscribe": "decisions",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "500",
        "maxRecordsPerPartition": "500000",
    }
    with pytest.raises(ValueError, match="start_from"):
        topic.reader_options("yesterday")


def test_from_kafka_maps_records_to_message_schema(spark):
    record = {
        "key": b"k",
        "value": b"v",
        "partition": 2,
        "offset": 2**40,
        "timestamp": at("09:00"),
    }
    column_types = ("binary", "binary", "int", "bigint", "timestamp")
    kafka_df = create_df(spark, [record], dict(zip(record, column_types))).withColumn(
        "topic", F.lit("t")
    )
    assert collect_dicts(from_kafka(kafka_df)) == [
        dict(zip(MESSAGE_SCHEMA, (at("09:00"), 2, 2**40, b"k", b"v")))
    ]


def test_to_kafka_partitions_by_key_and_sorts_by_arrival(spark):
    metadata = {"arrived_at": at("09:00"), "msg_partition": 0}
    rows = [
        {
            **metadata,
            "msg_offset": offset,
            "key": bytes([offset % 5]),
            "payload": bytes([offset]),
        }
        for offset in reversed(range(60))
    ]
    kafka_df = to_kafka(create_df(spark, rows, MESSAGE_SCHEMA).repartition(4))
    assert kafka_df.columns == ["key", "value"]
    records = kafka_df.withColumn("task", F.spark_partition_id()).collect()
    for key in range(5):
        key_records = [record for record in records if record.key[0] == key]
        assert len({record.task for record in key_records}) == 1
        assert [record.value[0] for record in key_records] == list(range(key, 60, 5))
