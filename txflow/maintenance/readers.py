"""Advance a topic's consumer groups to the latest offsets and commit their positions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, greatest

from txflow import schemas
from txflow.analytics.readers import compute_consumer_backlog
from txflow.functions.times import shift_timestamp
from txflow.sources.scratch import materialize
from txflow.sources.tables import Table


def commit_table(spark: SparkSession, path: str) -> Table:
    """Return the table that stores the offset commit log."""
    return Table(spark, path, schemas.OFFSET_COMMIT_SCHEMA)


def resume_consumer_groups(
    messages_df: DataFrame, offset_store: Table, history: DataFrame | None = None
) -> DataFrame:
    """Consume from each group's latest commit in ``offset_store`` or ``history`` to the topic end.

    Returns the progress per group and partition. The new offsets are appended to ``offset_store``,
    so a rerun consumes nothing.
    """
    commits_df = (
        offset_store.read()
        if history is None
        else history.unionByName(offset_store.read())
    )
    progress_df = materialize(compute_consumer_backlog(messages_df, commits_df))
    commit_offsets(
        progress_df.withColumnRenamed("new_next_offset", "next_offset"),
        commits_df,
        offset_store,
    )
    return progress_df


def commit_offsets(
    offsets_df: DataFrame, commits_df: DataFrame, offset_store: Table
) -> None:
    """Append offset commits timestamped after all those in ``commits_df``, even with clock skew."""
    latest_commit_ts = commits_df.agg(F.max("committed_at")).scalar()
    commit_ts = greatest(
        current_timestamp(),
        shift_timestamp(latest_commit_ts, timedelta(microseconds=1)),
    )
    offset_store.append(offsets_df.withColumn("committed_at", commit_ts))
