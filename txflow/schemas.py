"""Explicit schemas for all data the library reads, publishes and stores."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Concatenate the fields of ``base_schemas`` and append ``columns`` as nullable fields."""
    fields = [field for schema in base_schemas for field in schema]
    return StructType(
        fields + [StructField(name, data_type) for name, data_type in columns.items()]
    )


RECORD_SCHEMA = build_schema(
    transaction_id=StringType(),
    account_id=StringType(),
    merchant=StringType(),
    amount=DoubleType(),
    currency=StringType(),
    transaction_type=StringType(),
    region=StringType(),
    timestamp=StringType(),
    is_flagged=BooleanType(),
    metadata=MapType(StringType(), StringType()),
)

# A raw message as received from the broker. Here `timestamp` is the log time.
MESSAGE_SCHEMA = build_schema(
    key=BinaryType(),
    value=BinaryType(),
    topic=StringType(),
    partition=LongType(),
    offset=LongType(),
    timestamp=TimestampType(),
    timestamptype=IntegerType(),
)

ENVELOPE_SCHEMA = build_schema(
    kafka_key=StringType(),
    kafka_ts=TimestampType(),
    partition=LongType(),
    offset=LongType(),
)

DECODED_SCHEMA = build_schema(
    ENVELOPE_SCHEMA, RECORD_SCHEMA, event_ts=TimestampType(), ingest_ts=TimestampType()
)

DECODED_WITH_PAYLOAD_SCHEMA = build_schema(
    DECODED_SCHEMA, payload=BinaryType(), payload_key=BinaryType()
)

DEAD_LETTER_SCHEMA = build_schema(
    DECODED_SCHEMA, dq_status=StringType(), dq_reason=StringType()
)

DETAIL_SCHEMA = build_schema(
    DECODED_SCHEMA,
    dq_status=StringType(),
    risk_score=DoubleType(),
    amount_usd=DoubleType(),
    processing_date=DateType(),
    processing_hour=IntegerType(),
)

WINDOW_STATS_SCHEMA = build_schema(
    merchant=StringType(),
    region=StringType(),
    transaction_type=StringType(),
    tx_count=LongType(),
    total_volume_usd=DoubleType(),
    avg_amount_usd=DoubleType(),
    max_risk_score=DoubleType(),
    flagged_count=LongType(),
    window_start=TimestampType(),
    window_end=TimestampType(),
)

OFFSET_COMMIT_SCHEMA = build_schema(
    group_id=StringType(),
    partition=LongType(),
    next_offset=LongType(),
    committed_at=TimestampType(),
)

REVIEW_SCHEMA = build_schema(
    review_id=LongType(),
    transaction_id=StringType(),
    reviewed_at=TimestampType(),
    is_fraud=BooleanType(),
)

FX_QUOTE_SCHEMA = build_schema(
    currency=StringType(),
    quoted_at=TimestampType(),
    usd_rate=DoubleType(),
    fetched_at=TimestampType(),
)

# Sort keys that define a total order over decoded messages across partitions.
LOG_ORDER = ("kafka_ts", "partition", "offset")
