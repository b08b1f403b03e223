"""Convert between JSON messages and typed rows, batch or streaming. Bad rows never fail the job."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions import payloads
from paysieve.functions.columns import with_column_evaluated_once
from paysieve.functions.times import parse_instant
from paysieve.records import ARRIVAL_SCHEMA, DIALECTS, Record

# Parse numbers as variants so that a type mismatch affects only its own column.
_PARSE_TYPES = {
    "string": "string",
    "timestamp": "string",
    "double": "variant",
    "bigint": "variant",
}
_CONVERTERS = {
    "string": lambda value: value,
    "timestamp": parse_instant,
    "double": payloads.json_double,
    "bigint": payloads.json_integer,
}
_WRITER_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def decode(messages: DataFrame, record: Record) -> DataFrame:
    """Parse `payload` and add the record's canonical columns and a `corrupt` flag.

    Keys are case-sensitive; unknown keys are ignored and missing keys become null. A message is
    corrupt if it is neither blank nor a single JSON object, in which case all its columns are null,
    or if a numeric field has an invalid value, in which case only that column is null.
    """
    key_types = {
        record.key(name): _PARSE_TYPES[dtype] for name, dtype in record.schema.items()
    }
    key_types |= {
        key: _PARSE_TYPES[record.schema[name]]
        for name, key in record.fallbacks.items()
        if name in record.schema
    }
    field_by_key = {key: f"_{position}" for position, key in enumerate(key_types)}
    text = F.col("payload").cast("string")

    def get_raw_value(name: str) -> Column:
        keys = filter(None, (record.key(name), record.fallbacks.get(name)))
        return F.coalesce(*(F.col(f"_body.{field_by_key[key]}") for key in keys))

    corrupt_conditions = [F.col("_body").isNull() & ~payloads.is_blank(text)]
    corrupt_conditions += [
        payloads.is_present(get_raw_value(name)) & F.col(name).isNull()
        for name, dtype in record.schema.items()
        if _PARSE_TYPES[dtype] == "variant"
    ]
    return (
        with_column_evaluated_once(
            messages, "_body", payloads.parse_payload(text, key_types)
        )
        .withColumns(
            {
                name: _CONVERTERS[dtype](get_raw_value(name))
                for name, dtype in record.schema.items()
            }
        )
        .withColumn("corrupt", reduce(or_, corrupt_conditions))
        .drop("_body")
    )


def decode_topics(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Decode and union transactions from topics keyed by dialect name, adding that name as `topic`."""
    decoded = (
        decode(messages, DIALECTS[name].transaction).withColumn("topic", F.lit(name))
        for name, messages in topics.items()
    )
    return reduce(DataFrame.unionByName, decoded)


def encode(df: DataFrame, record: Record) -> DataFrame:
    """Serialize each row as a message, keyed by `id` if the record has one. Inverse of `decode`.

    Nulls are written explicitly, and NaN and infinities as strings. The input must have the arrival
    columns, which determine the publishing order.
    """
    body = F.struct(*(F.col(name).alias(record.key(name)) for name in record.schema))
    key = F.col("id") if "id" in record.schema else F.lit(None)
    return df.select(
        *ARRIVAL_SCHEMA,
        key.cast("binary").alias("key"),
        F.to_json(body, _WRITER_OPTIONS).cast("binary").alias("payload"),
    )


def with_arrival_columns(df: DataFrame, offset: Column) -> DataFrame:
    """Add arrival columns to rows that were not read from a topic, ordered by a unique `offset`."""
    return df.withColumns(
        {
            "arrived_at": F.current_timestamp(),
            "msg_partition": F.lit(0),
            "msg_offset": offset,
        }
    )
