"""Helpers for building small inputs and comparing results."""

import json
import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.records import MESSAGE_SCHEMA, Schema
from paysieve.sources.dataset import ARCHIVE_SCHEMA, TOPIC_NAMES
from paysieve.sources.tables import Delivery
from paysieve.sources.topics import FolderTopic

_TABLES = (
    "txn_archive",
    "ledger_opening",
    "fraud_reviews",
    "txn_topic_drift",
    *TOPIC_NAMES,
)
_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(time_str: str, day: int = 1) -> datetime:
    """Return a naive UTC datetime for the given time and day in March 2024."""
    return datetime.fromisoformat(f"2024-03-{day:02d}T{time_str}")


def create_arrow_table(rows: list[dict], schema: Schema) -> pa.Table:
    fields = [(name, _ARROW_TYPES[dtype]) for name, dtype in schema.items()]
    return pa.Table.from_pylist(rows, pa.schema(fields))


def create_df(spark: SparkSession, rows: list[dict], schema: Schema) -> DataFrame:
    """Create a DataFrame from dicts. Missing values become null and timestamps are UTC."""
    return spark.createDataFrame(create_arrow_table(rows, schema))


def make_payment(
    id: str | None, time_str: str | None, amount: float | None = 1.0, **fields
) -> dict:
    return {
        "id": id,
        "ts_text": time_str and at(time_str).isoformat(),
        "amount": amount,
        **fields,
    }


def archive(spark: SparkSession, rows: list[dict], first_seq: int = 0) -> DataFrame:
    """Create a transaction archive DataFrame, using the input order as the arrival order."""
    records = [
        {"seq": seq, "arrived_at": at("12:00"), **row}
        for seq, row in enumerate(rows, first_seq)
    ]
    return create_df(spark, records, ARCHIVE_SCHEMA)


def messages(
    spark: SparkSession,
    payloads: list,
    first_offset: int = 0,
    **metadata: int | datetime,
) -> DataFrame:
    """Create messages for one partition. Dicts become JSON, with `ts_text` renamed `timestamp`."""
    metadata = {"arrived_at": at("12:00"), "msg_partition": 0, **metadata}
    rows = [
        {**metadata, "msg_offset": offset, "payload": _encode_payload(payload)}
        for offset, payload in enumerate(payloads, first_offset)
    ]
    return create_df(spark, rows, MESSAGE_SCHEMA)


class TopicProducer:
    """Publishes messages with increasing offsets to a new folder-backed topic."""

    def __init__(self, spark: SparkSession, path: Path) -> None:
        self.spark = spark
        self.topic = FolderTopic(str(path))
        self.sent = 0
        self.topic.create(spark)

    def send(self, *payloads, **metadata: int | datetime) -> None:
        batch = messages(self.spark, list(payloads), self.sent, **metadata)
        self.topic.publish(batch.coalesce(1), Delivery("sender", self.sent))
        self.sent += len(payloads)


def parse_payloads(messages_df: DataFrame) -> list[dict]:
    """Return the parsed JSON payloads in offset order."""
    return [
        json.loads(payload)
        for _, payload in collect_tuples(messages_df, "msg_offset", "payload")
    ]


def get_file_mtimes(directory: Path | str) -> dict[Path, int]:
    """Return each file's modification time, for asserting that a directory is unchanged."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def with_task_failure(df: DataFrame) -> DataFrame:
    """Return a DataFrame that raises inside a Spark task when evaluated."""
    return df.repartition(2).filter(
        F.assert_true(F.rand() < 0, F.lit("planned failure")).isNull()
    )


def collect_tuples(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, with timestamps as naive UTC datetimes."""
    if isinstance(result, DataFrame):
        result = result.select(*columns or "*").toArrow()
    rows = zip(
        *(map(_normalise_value, column.to_pylist()) for column in result.columns)
    )
    return sorted(rows, key=_sort_key)


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_tuples(df, column)]


def collect_dicts(df: DataFrame) -> list[dict]:
    return [dict(zip(df.columns, row)) for row in collect_tuples(df)]


def query_duckdb(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in `data_dir` and return the result."""
    with duckdb.connect() as connection:
        for name in _TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_rows_equal(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match in order, tolerating float error caused by summation order."""
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _encode_payload(payload: dict | bytes | None) -> bytes | None:
    if not isinstance(payload, dict):
        return payload
    renamed = {
        "timestamp" if key == "ts_text" else key: value
        for key, value in payload.items()
    }
    return json.dumps(renamed).encode()


def _normalise_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> list[tuple]:
    return [
        (0,) if value is None else (2,) if value != value else (1, value)
        for value in row
    ]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-9)
    return type(left) is type(right) and left == right
