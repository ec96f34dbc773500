"""The main outputs of the streaming job. Each is a separate query with its own checkpoint."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import base64, col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from txflow import schemas
from txflow.functions.payloads import parse_nested
from txflow.functions.times import shift_timestamp
from txflow.maintenance.detail import DETAIL_PARTITIONS, detail_table
from txflow.operators.enrichment import enrich
from txflow.operators.frames import empty_dataframe, unpack_once
from txflow.operators.messages import decode_messages
from txflow.operators.statistics import STATS_KEYS, window_statistics
from txflow.operators.validation import filter_rejected, filter_valid
from txflow.session import shuffle_partitions
from txflow.sources.deliveries import Delivery, foreach_batch_writer
from txflow.streaming.job import Job
from txflow.streaming.sinks import Sink, create_parquet_sink, create_topic_sink

MAX_CLOCK_SKEW = timedelta(minutes=2)

_STATE_PARTITIONS_PER_FILE = 32


def enriched(job: Job, added_fields: str | None = None) -> Sink:
    """Create the detail table sink, partitioned by event date and region.

    Every valid message is written, however late. Each batch adds one file per table partition,
    and more only if its size requires it, regardless of the number of input tasks.
    ``added_fields`` is a DDL string of extra fields to store, such as
    ``"channel string, app struct<build: long>"``. Fields can be added on any restart and are null
    in previously written rows.
    """
    df = job.transactions()
    if added_fields:
        decoded_df = decode_messages(job.messages(), keep_payload=True)
        df = enrich(filter_valid(decoded_df, job.policy), job.policy)
        parsed_fields = parse_nested(
            col("payload").cast("string"), StructType.fromDDL(added_fields)
        )
        df = df.select(*schemas.DETAIL_SCHEMA.names, unpack_once(parsed_fields))
    df = df.hint("rebalance", *DETAIL_PARTITIONS)
    return create_parquet_sink(
        "enriched", df, job.path_of("enriched"), DETAIL_PARTITIONS
    )


def live_detail(job: Job) -> Sink:
    """Create a sink for the ``enriched`` rows that can be compacted while the stream runs.

    The table has no file metadata log. Writes are idempotent: a retried batch is identified by
    its label and skipped.
    """
    table = detail_table(job.spark, job.path_of("live_detail"))

    def append_batch(batch_df: DataFrame, delivery: Delivery) -> None:
        table.append_once(table.balanced(batch_df), delivery.label)

    return Sink(
        "live_detail",
        foreach_batch_writer(job.transactions(), append_batch),
        table.read,
    )


def aggregations(job: Job) -> Sink:
    """Create the statistics table sink, partitioned by ``window_start``.

    Each window is written once, when it closes. Late messages for a closed window are dropped.
    """
    return create_statistics_sink(job, "aggregations", job.transactions(STATS_KEYS))


def guarded_aggregations(job: Job, max_lead: timedelta = MAX_CLOCK_SKEW) -> Sink:
    """Create a sink like ``aggregations`` that excludes the messages written to ``quarantine``.

    They are filtered out before the watermark is applied. Otherwise a single producer with a fast
    clock would advance the watermark and close every open window.
    """
    filtered_df = job.transactions(STATS_KEYS).filter(~_is_future_event(max_lead))
    return create_statistics_sink(job, "guarded_aggregations", filtered_df)


def quarantine(job: Job, max_lead: timedelta = MAX_CLOCK_SKEW) -> Sink:
    """Create a sink for valid messages with an event time over ``max_lead`` past ``kafka_ts``."""
    future_events = job.transactions().filter(_is_future_event(max_lead))
    return create_parquet_sink("quarantine", future_events, job.path_of("quarantine"))


def dlq(job: Job, keep_payload: bool = False) -> Sink:
    """Create the dead-letter sink for rejected messages, with their reason, partition and offset.

    ``keep_payload`` adds the original bytes, Base64-encoded, as ``payload`` and ``payload_key``.
    This is the only copy of a malformed message once the input topic's retention has expired.
    """
    rejected_df = filter_rejected(job.decoded(keep_payload=keep_payload), job.policy)
    if keep_payload:
        rejected_df = rejected_df.withColumns(
            {name: base64(name) for name in ("payload", "payload_key")}
        )
    return create_topic_sink("dlq", rejected_df, job.dead_letter_topic)


def enriched_topic(job: Job) -> Sink:
    """Create a sink that publishes the detail table's rows for downstream consumers."""
    return create_topic_sink("enriched_topic", job.transactions(), job.enriched_topic)


def received(job: Job) -> Sink:
    """Create a sink for all input messages, decoded but not validated."""
    return create_parquet_sink("received", job.decoded(), job.path_of("received"))


def preview(job: Job, rows: int = 3) -> Sink:
    """Create a sink that prints a few enriched transactions, untruncated, every ten seconds.

    Spark's console sink collects the whole batch to the driver before printing; this one reads
    only the rows it shows. Reading the sink returns the latest non-empty preview.
    """
    transactions = job.transactions()
    latest_preview = empty_dataframe(job.spark, transactions.schema)

    def show_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal latest_preview
        head = batch_df.limit(rows).toArrow()
        if head.num_rows:
            latest_preview = job.spark.createDataFrame(head, batch_df.schema)
            print(f"Batch {batch_id}")
            latest_preview.show(rows, truncate=False)

    writer = transactions.writeStream.foreachBatch(show_batch)
    return Sink("preview", writer, lambda: latest_preview, trigger="10 seconds")


def _is_future_event(max_lead: timedelta) -> Column:
    return col("event_ts") > shift_timestamp("kafka_ts", max_lead)


def create_statistics_sink(job: Job, name: str, transactions: DataFrame) -> Sink:
    """Create a Parquet sink for the statistics of closed windows.

    The output is repartitioned to avoid one small file per state partition in each directory.
    """
    files_per_window = math.ceil(
        shuffle_partitions(job.spark) / _STATE_PARTITIONS_PER_FILE
    )
    file_bucket = pmod(xxhash64(*STATS_KEYS), lit(files_per_window))
    stats_df = window_statistics(transactions, job.policy).repartition(
        "window_start", file_bucket
    )
    return create_parquet_sink(name, stats_df, job.path_of(name), ("window_start",))
