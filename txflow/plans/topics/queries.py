"""Queries for operating and monitoring topics."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from txflow import schemas
from txflow.analytics import lateness, log_health
from txflow.analytics.readers import compute_hourly_lag
from txflow.maintenance.readers import commit_table, resume_consumer_groups
from txflow.operators.frames import serialize_metadata
from txflow.operators.messages import (
    decode_rows,
    encode_rows,
    first_messages,
    inspect_messages,
)
from txflow.operators.transactions import get_valid_messages
from txflow.sources.inputs import RAW_TOPIC, Inputs
from txflow.sources.scratch import new_scratch_path
from txflow.sources.tables import Table
from txflow.sources.topics import LATEST, ParquetTopic
from txflow.streaming.follower import follow
from txflow.streaming.replay import Replay

log = logging.getLogger(__name__)


def topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every record to a new topic, keyed by account, and return the decoded messages."""
    topic = ParquetTopic(RAW_TOPIC, new_scratch_path(spark, RAW_TOPIC))
    count = topic.publish(encode_rows(Inputs(spark, data_dir).records))
    log.info("published %d messages to %s", count, topic.name)
    messages = decode_rows(
        topic.read(spark), schemas.RECORD_SCHEMA, "topic", "partition", "offset"
    )
    return serialize_metadata(messages)


def topic_readback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all input topic messages as text, flagging those that aren't valid JSON."""
    return inspect_messages(Inputs(spark, data_dir).messages)


def topic_head(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Return the first ``limit`` input topic messages (0 for all) as text. The result is deterministic."""
    head = first_messages(inspect_messages(Inputs(spark, data_dir).messages), limit)
    message_number = col("message_number").cast("int")
    return head.select(
        message_number, "partition", "offset", "kafka_ts", "kafka_key", "value_text"
    )


def topic_follow_stream(
    spark: SparkSession, data_dir: str, limit: int = 100
) -> DataFrame:
    """Tail a topic from the latest offsets, stop after ``limit`` messages, then resume to read the rest."""
    replay = Replay(
        Inputs(spark, data_dir).messages, lit(0), new_scratch_path(spark, "follow")
    )
    job = replace(replay.job, start_at=LATEST)
    first_output, second_output = (
        Table(spark, job.path_of(f"run-{run}"), schemas.MESSAGE_SCHEMA)
        for run in (1, 2)
    )
    follow(job, first_output.append, limit)
    replay.deliver(0)
    follow(job, first_output.append, limit)
    follow(job, second_output.append)

    def read_run_output(table: Table, run: int) -> DataFrame:
        return inspect_messages(table.read(), show_bytes=True).select(
            *(
                "partition",
                "offset",
                "kafka_ts",
                lit(run).alias("run_number"),
                "status",
            ),
            when(col("decodable"), col("value_text")).alias("value_text"),
            "value_hex",
        )

    return read_run_output(first_output, 1).union(read_run_output(second_output, 2))


def consumer_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume each consumer group, commit its new offsets, and return the messages it consumed."""
    inputs = Inputs(spark, data_dir)
    offset_store = commit_table(spark, new_scratch_path(spark, "commits"))
    return resume_consumer_groups(inputs.messages, offset_store, history=inputs.commits)


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly lag for each consumer group."""
    inputs = Inputs(spark, data_dir)
    return compute_hourly_lag(inputs.messages, inputs.commits)


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges in each partition."""
    return log_health.find_offset_gaps(Inputs(spark, data_dir).messages)


def partition_key_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each partition's load, missing or mismatched keys, and keys that span partitions."""
    return log_health.summarise_key_health(Inputs(spark, data_dir).messages)


def heavy_hitter_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts and merchants with about 1% or more of the valid messages."""
    return log_health.find_heavy_hitters(
        get_valid_messages(Inputs(spark, data_dir).messages, ["merchant"])
    )


def arrival_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of the delay from event time to log time, per producer."""
    transactions = get_valid_messages(Inputs(spark, data_dir).messages, ["metadata"])
    return lateness.compute_delay_percentiles(transactions)


def out_of_order_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-order events per producer, since consumers may rely on per-account ordering."""
    return lateness.count_out_of_order_messages(
        get_valid_messages(Inputs(spark, data_dir).messages, ["metadata"])
    )


def watermark_delay_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the messages and USD volume dropped from the statistics at each watermark delay."""
    return lateness.simulate_watermark_drops(
        get_valid_messages(Inputs(spark, data_dir).messages, [])
    )
