"""The core batch and streaming pipeline: decode, validate, enrich, aggregate and write."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, unbase64

from txflow.analytics.volumes import summarise_outputs
from txflow.maintenance.detail import backfill
from txflow.operators.enrichment import enrich
from txflow.operators.frames import serialize_metadata
from txflow.operators.messages import decode_messages, with_event_time
from txflow.operators.statistics import window_statistics
from txflow.operators.transactions import get_valid_records
from txflow.operators.validation import CHECKED_FIELDS, is_undecided, split
from txflow.plans.runs import create_archive_job, stream_full_archive
from txflow.sources.inputs import Inputs
from txflow.sources.scratch import new_scratch_path
from txflow.streaming import outputs
from txflow.streaming.handover import bootstrap_from_batch
from txflow.streaming.sinks import deduplicate_by_source_offset


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message into a typed row with partition, offset, event time and ingest time."""
    return serialize_metadata(decode_messages(Inputs(spark, data_dir).messages))


def quality_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of valid and rejected records, with one reason per rejected record."""
    valid_df, rejected_df = split(with_event_time(Inputs(spark, data_dir).records))
    return valid_df.unionByName(rejected_df, allowMissingColumns=True).select(
        *CHECKED_FIELDS,
        "event_ts",
        "dq_status",
        "dq_reason",
        is_undecided().alias("undecided"),
    )


def record_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add risk score, USD amount, date and hour to all records, so rejects can be assessed too."""
    input_cols = ["transaction_id", "amount", "currency", "is_flagged"]
    enriched_df = enrich(with_event_time(Inputs(spark, data_dir).records))
    return enriched_df.select(
        *input_cols, "risk_score", "amount_usd", "processing_date", "processing_hour"
    )


def window_stats_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute statistics for all valid records in batch, returning every window."""
    return window_statistics(get_valid_records(Inputs(spark, data_dir).records))


def record_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a detail table from the records, separating out rejects, and return the table."""
    result = backfill(
        Inputs(spark, data_dir).records, new_scratch_path(spark, "backfill")
    )
    return serialize_metadata(result.detail.read())


def history_stream_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the records, then stream the topic into the same table without duplicating them."""
    job = create_archive_job(spark, data_dir, "handover")
    detail_sink, rejects_sink = bootstrap_from_batch(
        job, Inputs(spark, data_dir).records
    )
    job.run(detail_sink, rejects_sink)
    record_cols = [
        "transaction_id",
        "account_id",
        "event_ts",
        "processing_date",
        "region",
    ]
    output_cols = [
        "origin",
        "partition",
        "offset",
        *record_cols,
        "risk_score",
        "amount_usd",
    ]
    return detail_sink.read().select(*output_cols)


def transaction_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full job and summarise the detail rows, statistics and dead letters it wrote."""
    job = replace(create_archive_job(spark, data_dir, "job"), decode_once=True)
    sinks = [outputs.enriched(job), outputs.aggregations(job), outputs.dlq(job)]
    job.run(*sinks)
    return summarise_outputs(*(sink.read() for sink in sinks))


def enriched_detail_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream valid, enriched messages into the detail table and return the table."""
    return serialize_metadata(
        stream_full_archive(spark, data_dir, outputs.enriched)
    ).drop("ingest_ts")


def window_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream five-minute statistics into their table and return the closed windows."""
    return stream_full_archive(spark, data_dir, outputs.aggregations)


def dead_letter_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream rejected messages to a dead-letter topic and return its decoded messages."""
    dlq_df = deduplicate_by_source_offset(
        stream_full_archive(spark, data_dir, outputs.dlq)
    )
    return serialize_metadata(dlq_df).drop("ingest_ts")


def dead_letter_payload_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected messages to the DLQ with their raw payloads, then read the payloads back."""
    job = create_archive_job(spark, data_dir, "payloads")
    dlq_sink = outputs.dlq(job, keep_payload=True)
    job.run(dlq_sink)
    key = unbase64("payload_key")
    value = unbase64("payload")
    return deduplicate_by_source_offset(dlq_sink.read()).select(
        *(
            "partition",
            "offset",
            "kafka_ts",
            "message_key",
            "transaction_id",
            "dq_reason",
        ),
        F.hex(key).alias("key_hex"),
        F.hex(value).alias("value_hex"),
        octet_length(value).cast("long").alias("value_bytes"),
    )


def enriched_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream enriched transactions to a topic and return its decoded messages."""
    published_df = deduplicate_by_source_offset(
        stream_full_archive(spark, data_dir, outputs.enriched_topic)
    )
    return serialize_metadata(published_df).drop("ingest_ts")


def console_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print three enriched transactions per micro-batch and return the last rows printed."""
    return serialize_metadata(
        stream_full_archive(spark, data_dir, outputs.preview)
    ).drop("ingest_ts")
