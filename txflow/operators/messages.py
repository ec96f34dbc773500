"""Serialize and deserialize topic messages. All but ``first_messages`` support streaming."""

from __future__ import annotations

from collections.abc import Collection
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    octet_length,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StringType, StructType, TimestampType

from txflow import schemas
from txflow.functions.payloads import is_json, parse_object
from txflow.functions.text import decode_utf8
from txflow.functions.times import parse_timestamp
from txflow.operators.frames import evaluate_once, unpack_once
from txflow.operators.ordered import OrderedGroups

ALL_FIELDS = tuple(schemas.RECORD_SCHEMA.names)

_JSON_OPTIONS = {"timeZone": "UTC", "ignoreNullFields": "true"}

# Maximum number of messages to select and number in a single task.
_SMALL_LIMIT_THRESHOLD = 10_000


def envelope_columns() -> list[Column]:
    """Return the Kafka metadata columns: decoded key, timestamp, partition and offset."""
    return [
        decode_utf8("key").alias("kafka_key"),
        col("timestamp").alias("kafka_ts"),
        col("partition"),
        col("offset"),
    ]


def parse_record(fields: Collection[str] = ALL_FIELDS) -> Column:
    """Parse ``fields`` from the message value, or return null if it isn't a valid JSON object."""
    return _parse_json_value(
        StructType([field for field in schemas.RECORD_SCHEMA if field.name in fields])
    )


def may_contain(substring: str) -> Column:
    """Prefilter cheaply before decoding: false means no JSON string can contain ``substring``."""
    text = col("value").cast("string")
    return text.contains(substring) | text.contains("\\")


def with_event_time(records: DataFrame) -> DataFrame:
    """Add ``event_ts``, parsed from the ``timestamp`` string, or null if parsing fails."""
    return records.withColumn(
        "event_ts", evaluate_once(parse_timestamp(col("timestamp")))
    )


def decode_messages(
    messages: DataFrame,
    fields: Collection[str] = ALL_FIELDS,
    keep_payload: bool = False,
) -> DataFrame:
    """Decode each message into envelope columns, record fields, ``event_ts`` and ``ingest_ts``.

    Malformed values yield null fields instead of errors. Selecting fewer ``fields`` lets the parser
    skip the others. ``keep_payload`` adds the original bytes as ``payload`` and ``payload_key``.
    """
    raw_columns = col("value").alias("payload"), col("key").alias("payload_key")
    payload_columns = raw_columns if keep_payload else ()
    record = unpack_once(parse_record({*fields, "timestamp"}))
    records = messages.select(*envelope_columns(), record, *payload_columns)
    return with_event_time(records).withColumn("ingest_ts", current_timestamp())


def encode_rows(df: DataFrame, key: str = "account_id") -> DataFrame:
    """Serialize each row as a message with a UTF-8 ``key`` and the whole row as a JSON ``value``.

    Null fields are omitted and timestamps are truncated to milliseconds.
    """
    value = to_json(struct(*df.columns), _JSON_OPTIONS)
    return df.select(
        col(key).cast("binary").alias("key"), value.cast("binary").alias("value")
    )


def decode_rows(
    messages: DataFrame, schema: StructType, *passthrough: Column | str
) -> DataFrame:
    """Decode ``encode_rows`` output to ``passthrough``, ``message_key`` and ``schema`` columns."""
    ts_columns = [
        field.name for field in schema if isinstance(field.dataType, TimestampType)
    ]
    field_types = {field.name: field.dataType for field in schema}
    wire_schema = schemas.build_schema(
        **field_types | dict.fromkeys(ts_columns, StringType())
    )
    fields = unpack_once(_parse_json_value(wire_schema))
    decoded = messages.select(
        *passthrough, decode_utf8("key").alias("message_key"), fields
    )
    return decoded.withColumns(
        {name: parse_timestamp(col(name)) for name in ts_columns}
    )


def inspect_messages(messages: DataFrame, show_bytes: bool = False) -> DataFrame:
    """Decode messages from any topic as text, with a ``status`` indicating whether each is JSON.

    With ``show_bytes``, non-JSON values are also hex-encoded in ``value_hex``.
    """
    text = col("value_text")
    status = (
        when(col("value_bytes").isNull(), "NULL_VALUE")
        .when(text.isNull(), "NOT_UTF8")
        .when(is_json(text), "JSON")
        .otherwise("NOT_JSON")
    )
    decoded = messages.select(
        "topic",
        "partition",
        "offset",
        col("timestamp").alias("kafka_ts"),
        decode_utf8("key").alias("kafka_key"),
        decode_utf8("value").alias("value_text"),
        octet_length("value").cast("long").alias("value_bytes"),
        "value",
    )
    decoded = decoded.withColumn("status", status).withColumn(
        "decodable", col("status") == "JSON"
    )
    if show_bytes:
        decoded = decoded.withColumn(
            "value_hex", when(~col("decodable"), F.hex("value"))
        )
    return decoded.drop("value")


def first_messages(messages: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` messages by offset and partition, with ``message_number`` from 1.

    A limit of 0 returns all messages.
    """
    if limit < 0:
        raise ValueError("limit must be positive, or 0 for all messages")
    sort_keys = ["offset", "partition"]
    if 0 < limit <= _SMALL_LIMIT_THRESHOLD:
        # Find the cutoff from the offset column alone, so the main scan can skip most payloads.
        max_offset = (
            messages.orderBy("offset").limit(limit).agg(F.max("offset")).scalar()
        )
        head = (
            messages.filter(col("offset") <= max_offset)
            .orderBy(*sort_keys)
            .limit(limit)
        )
        row_number = F.row_number().over(Window.orderBy(*sort_keys)).cast("long")
        return head.withColumn("message_number", row_number)
    numbered = OrderedGroups(messages, [], sort_keys).running(
        sums={"message_number": lit(1)}
    )
    return numbered.filter(col("message_number") <= limit) if limit else numbered


def _parse_json_value(schema: StructType) -> Column:
    return _cached_json_parser(schema, SparkContext.getOrCreate())


@lru_cache
def _cached_json_parser(schema: StructType, _context: SparkContext) -> Column:
    """Cache the parser expression per application; building it takes thousands of Py4J calls."""
    return parse_object(col("value").cast("string"), schema)
