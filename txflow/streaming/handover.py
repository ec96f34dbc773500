"""Backfill a detail table with historical data, then append the live stream to the same table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, nullif, sha2, struct, to_json, unhex
from pyspark.sql.types import StringType

from txflow import schemas
from txflow.functions.text import serialize_map
from txflow.maintenance.detail import DETAIL_PARTITIONS
from txflow.operators.enrichment import enrich
from txflow.operators.messages import with_event_time
from txflow.operators.validation import filter_rejected, split
from txflow.sources.deliveries import Delivery, foreach_batch_writer
from txflow.sources.tables import Table
from txflow.streaming.job import Job
from txflow.streaming.sinks import Sink, create_parquet_sink

_SCHEMA = schemas.build_schema(schemas.DETAIL_SCHEMA, origin=StringType())


def bootstrap_from_batch(job: Job, records: DataFrame) -> list[Sink]:
    """Backfill ``records`` unless a previous run already did, and return two streaming sinks.

    The first appends valid messages to the ``continued`` table, skipping duplicates of backfilled
    records. The second stores the stream's rejects in a table alongside the backfill's rejects.
    """
    table = Table(job.spark, job.path_of("continued"), _SCHEMA, DETAIL_PARTITIONS)
    valid_df, rejected_df = split(with_event_time(records), job.policy)
    history_df = (
        enrich(valid_df, job.policy).withColumn("origin", lit("history")).to(_SCHEMA)
    )
    table.append_once(table.balanced(history_df), "history")
    Table(job.spark, job.path_of("history_rejects"), rejected_df.schema).append_once(
        rejected_df, "history"
    )
    digests_df = valid_df.select(_hash_record()).distinct()
    digest_table = Table(job.spark, job.path_of("history_digests"), digests_df.schema)
    digest_table.append_once(digests_df, "history")

    def append_batch(batch_df: DataFrame, delivery: Delivery) -> None:
        hashed_df = batch_df.select("*", _hash_record(), lit("stream").alias("origin"))
        new_df = hashed_df.join(digest_table.read(), "digest", "left_anti")
        table.append_once(table.balanced(new_df), delivery.label)

    stream_rejects_df = filter_rejected(job.decoded(), job.policy)
    return [
        Sink(
            "continued",
            foreach_batch_writer(job.transactions(), append_batch),
            table.read,
        ),
        create_parquet_sink(
            "stream_rejects", stream_rejects_df, job.path_of("stream_rejects")
        ),
    ]


def _hash_record() -> Column:
    """Hash a record, ignoring metadata key order and treating an empty region as null."""
    fields = {name: col(name) for name in schemas.RECORD_SCHEMA.names}
    fields |= {
        "metadata": serialize_map("metadata"),
        "region": nullif("region", lit("")),
    }
    record = struct(*(value.alias(name) for name, value in fields.items()))
    return unhex(sha2(to_json(record), 256)).alias("digest")
