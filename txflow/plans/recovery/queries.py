"""Queries that replay the archive through the streaming job in batches and report the results."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros
from pyspark.sql.streaming import StreamingQuery

from txflow import schemas
from txflow.analytics.lateness import count_late_arrivals
from txflow.analytics.reconciliation import reconcile_outputs
from txflow.functions.times import to_micros
from txflow.operators.transactions import metadata_entry
from txflow.plans.runs import DELIVERY_PERIOD, create_archive_job, create_archive_replay
from txflow.sources.inputs import Inputs
from txflow.sources.scratch import materialize, new_scratch_path
from txflow.sources.topics import LATEST, get_end_offsets, is_at_or_after_offsets
from txflow.streaming import outputs
from txflow.streaming.health import HealthLog
from txflow.streaming.replay import Replay

# The Kafka timestamp at which restart simulations stop the job.
STOP_AT = datetime(2025, 4, 1, tzinfo=timezone.utc)


def stream_job_restart(
    spark: SparkSession, data_dir: str, stop_at: datetime = STOP_AT
) -> DataFrame:
    """Stop the job, restart it with new messages and again with none, and return all output rows.

    Each message should appear exactly once, as an enriched row or a dead letter, tagged with the
    run that wrote it.
    """
    replay = _create_restart_replay(spark, data_dir, stop_at)
    sinks = [outputs.enriched(replay.job), outputs.dlq(replay.job)]

    def read_outputs() -> DataFrame:
        detail_df, dlq_df = (
            sink.read().withColumn("output", lit(sink.name)) for sink in sinks
        )
        return detail_df.unionByName(dlq_df, allowMissingColumns=True)

    join_keys = ["partition", "offset", "output"]
    snapshots = []
    for batch in range(3):
        replay.deliver(batch)
        replay.job.run(*sinks)
        snapshots.append(
            materialize(read_outputs().select(*join_keys, lit(batch + 1).alias("run")))
        )
    snapshots_df = reduce(DataFrame.union, snapshots)
    first_run_df = snapshots_df.groupBy(join_keys).agg(F.min("run").alias("run_number"))
    output_cols = ["run_number", "transaction_id", "amount_usd", "dq_reason"]
    return read_outputs().join(first_run_df, join_keys).select(*join_keys, *output_cols)


def window_state_restart(
    spark: SparkSession, data_dir: str, stop_at: datetime = STOP_AT
) -> DataFrame:
    """Return the statistics table after a restart that restores open windows and the watermark."""
    replay = _create_restart_replay(spark, data_dir, stop_at)
    stats_sink = outputs.aggregations(replay.job)
    for batch in replay.parts:
        replay.deliver(batch)
        replay.job.run(stats_sink)
    return stats_sink.read()


def stream_start_at_latest(
    spark: SparkSession, data_dir: str, stop_at: datetime = STOP_AT
) -> DataFrame:
    """Return the messages consumed by a job started at the latest offsets and stopped immediately.

    The job skips the backlog, but on restart consumes everything that arrived while it was stopped.
    """
    replay = _create_restart_replay(spark, data_dir, stop_at)
    for batch in range(2):
        replay.deliver(batch)
        job = replace(replay.job, start_at=LATEST)
        received_sink = outputs.received(job)
        job.run(received_sink)
    return received_sink.read().select(*schemas.ENVELOPE_SCHEMA.names, "transaction_id")


def late_data_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per window that reached the detail table but were too late to aggregate."""
    replay = create_archive_replay(spark, data_dir, "late_data")
    detail_sink = outputs.enriched(replay.job)
    stats_sink = outputs.aggregations(replay.job)
    replay.run(detail_sink, stats_sink)
    return count_late_arrivals(detail_sink.read(), stats_sink.read())


def clock_guard_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statistics table of a job that quarantines future-dated messages."""
    replay = create_archive_replay(spark, data_dir, "clock_guard")
    stats_sink = outputs.guarded_aggregations(replay.job)
    replay.run(stats_sink, outputs.quarantine(replay.job))
    return stats_sink.read()


def stream_output_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job and check for lost or duplicated messages by partition and offset."""
    job = create_archive_job(spark, data_dir, "audit")
    detail_sink = outputs.enriched(job)
    dlq_sink = outputs.dlq(job)
    job.run(detail_sink, dlq_sink)
    return reconcile_outputs(
        job.source.read(spark), detail_sink.read(), dlq_sink.read()
    )


def schema_upgrade_stream(
    spark: SparkSession, data_dir: str, stop_at: datetime = STOP_AT + DELIVERY_PERIOD
) -> DataFrame:
    """Restart the detail sink with two added fields and return rows from both schema versions."""
    replay = _create_restart_replay(spark, data_dir, stop_at)
    original_sink = outputs.enriched(replay.job)
    upgraded_sink = outputs.enriched(
        replay.job, "entry_mode string, client struct<build: long>"
    )
    replay.deliver(0)
    replay.job.run(original_sink)
    is_after_upgrade = is_at_or_after_offsets(get_end_offsets(original_sink.read()))
    replay.deliver(1)
    replay.job.run(upgraded_sink)
    return upgraded_sink.read().select(
        "partition",
        "offset",
        (is_after_upgrade.cast("int") + 1).alias("run_number"),
        "transaction_id",
        metadata_entry("schema_version"),
        "amount_usd",
        "entry_mode",
        col("client.build").alias("client_build"),
    )


def stream_health_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statistics stream's input, output and state metrics for each replayed batch."""
    replay = create_archive_replay(spark, data_dir, "health")
    health_log = HealthLog(replay.job)

    def record_progress(period: int, query: StreamingQuery) -> None:
        health_log.record(
            timestamp_micros(lit(period * to_micros(DELIVERY_PERIOD))), query
        )

    replay.run(health_log.sink, after_each=record_progress)
    return health_log.table.read()


def _create_restart_replay(
    spark: SparkSession, data_dir: str, stop_at: datetime
) -> Replay:
    return Replay.split_at(
        Inputs(spark, data_dir).messages, stop_at, new_scratch_path(spark, "restart")
    )
