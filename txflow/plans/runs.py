"""Streaming jobs over the input topic archive, each with its own scratch directory."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from txflow.sources.inputs import Inputs
from txflow.sources.scratch import new_scratch_path
from txflow.streaming.job import Job
from txflow.streaming.replay import Replay
from txflow.streaming.sinks import Sink

DELIVERY_PERIOD = timedelta(hours=4)


def create_archive_job(spark: SparkSession, data_dir: str, label: str) -> Job:
    """Create a job with the full archive available at startup, so no message arrives late."""
    return Job.in_folder(
        spark, Inputs(spark, data_dir).raw_topic, new_scratch_path(spark, label)
    )


def create_archive_replay(spark: SparkSession, data_dir: str, label: str) -> Replay:
    """Create a replay of the archive with one batch per period of log time."""
    messages = Inputs(spark, data_dir).messages
    return Replay.by_period(messages, DELIVERY_PERIOD, new_scratch_path(spark, label))


def stream_full_archive(
    spark: SparkSession, data_dir: str, sink_factory: Callable[[Job], Sink]
) -> DataFrame:
    """Stream the full archive into a sink and return the sink's contents."""
    job = create_archive_job(spark, data_dir, sink_factory.__name__)
    sink = sink_factory(job)
    job.run(sink)
    return sink.read()


def stream_archive_in_batches(
    spark: SparkSession, data_dir: str, sink_factory: Callable[[Job], Sink]
) -> DataFrame:
    """Replay the archive into a sink batch by batch and return the sink's contents."""
    replay = create_archive_replay(spark, data_dir, sink_factory.__name__)
    sink = sink_factory(replay.job)
    replay.run(sink)
    return sink.read()
