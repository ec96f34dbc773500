"""Consumer group backlog and lag, computed from committed offsets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    octet_length,
    pmod,
    struct,
    when,
)

from txflow.analytics.log_health import OFFSETS_PER_BLOCK
from txflow.functions.times import HOUR, period_start, shift_timestamp
from txflow.sources.scratch import materialize

_CONSUMER_KEYS = ["group_id", "partition"]


def compute_consumer_backlog(
    messages: DataFrame, commits: DataFrame, block_size: int = OFFSETS_PER_BLOCK
) -> DataFrame:
    """Return the resume offset and remaining messages and bytes per consumer group and partition.

    A group with a missing or out-of-range commit is reset to the earliest offset. The log is split
    into ranges at each resume offset and every ``block_size`` offsets, and each group sums its
    remaining ranges. This counts each message once, regardless of the number of groups, and avoids
    skewed join keys.
    """
    offset_bounds = messages.groupBy("partition").agg(
        F.min("offset").alias("lowest"), (F.max("offset") + 1).alias("new_next_offset")
    )
    positions = commits.groupBy(*_CONSUMER_KEYS).agg(
        _latest_commit()["next_offset"].alias("position")
    )
    in_range = when(
        col("position").between(col("lowest"), col("new_next_offset")), True
    )
    start_offsets = materialize(
        _cross_join_groups(commits, offset_bounds)
        .join(positions, _CONSUMER_KEYS, "left")
        .select(
            *_CONSUMER_KEYS,
            when(in_range, col("position"))
            .otherwise(col("lowest"))
            .alias("start_offset"),
            in_range.isNull().alias("was_reset"),
            "new_next_offset",
        )
    )

    def block_start(offset_col: str) -> Column:
        return (col(offset_col) - pmod(offset_col, lit(block_size))).alias("block")

    split_points = start_offsets.groupBy("partition", block_start("start_offset")).agg(
        collect_set("start_offset").alias("cuts")
    )
    last_split_point = array_max(F.filter("cuts", lambda point: point <= col("offset")))
    range_totals = (
        messages.select("partition", "offset", octet_length("value").alias("bytes"))
        .withColumn("block", block_start("offset"))
        .join(split_points, ["partition", "block"], "left")
        .groupBy("partition", coalesce(last_split_point, "block").alias("start_offset"))
        .agg(count("*").alias("messages_read"), F.sum("bytes").alias("bytes_read"))
    )
    descending_window = Window.partitionBy("partition").orderBy(desc("start_offset"))
    backlog_cols = [
        coalesce(F.sum(name).over(descending_window), lit(0)).alias(name)
        for name in ("messages_read", "bytes_read")
    ]
    return (
        start_offsets.unionByName(range_totals, allowMissingColumns=True)
        .select(
            *_CONSUMER_KEYS,
            "start_offset",
            "was_reset",
            *backlog_cols,
            "new_next_offset",
        )
        .filter(isnotnull("was_reset"))
    )


def compute_hourly_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute each consumer group's offset lag at the end of every hour that has a message.

    Both inputs are pre-aggregated by partition and hour to keep the windows small.
    """
    hourly_offsets = materialize(
        messages.groupBy("partition", _hour_end("timestamp")).agg(
            F.min("offset").alias("lowest"), (F.max("offset") + 1).alias("end")
        )
    )
    earliest_offsets = hourly_offsets.groupBy("partition").agg(
        F.min("lowest").alias("lowest")
    )
    snapshots = (
        _cross_join_groups(commits, earliest_offsets)
        .withColumn("hours", hourly_offsets.agg(collect_set("as_of")).scalar())
        .select(*_CONSUMER_KEYS, "lowest", explode("hours").alias("as_of"))
        .join(hourly_offsets.drop("lowest"), ["partition", "as_of"], "left")
    )
    hourly_commits = commits.groupBy(*_CONSUMER_KEYS, _hour_end("committed_at")).agg(
        _latest_commit().alias("commit")
    )
    cumulative_window = Window.partitionBy(*_CONSUMER_KEYS).orderBy("as_of")
    lag = greatest(col("end") - greatest("commit.next_offset", "lowest"), lit(0))
    return (
        snapshots.unionByName(hourly_commits, allowMissingColumns=True)
        .withColumns(
            {name: F.max(name).over(cumulative_window) for name in ("end", "commit")}
        )
        .filter(isnotnull("lowest") & isnotnull("end"))
        .groupBy("group_id", "as_of")
        .agg(
            F.sum(lag).alias("total_lag"),
            F.max(lag).alias("max_lag"),
            count_if(isnull("commit")).alias("uncommitted_partitions"),
        )
    )


def _cross_join_groups(commits: DataFrame, partitions: DataFrame) -> DataFrame:
    """Cross join consumer groups with ``partitions``, which has just one row per partition."""
    subscription = partitions.agg(collect_list(struct(*partitions.columns))).scalar()
    groups = (
        commits.select("group_id").distinct().withColumn("subscription", subscription)
    )
    return groups.select("group_id", inline("subscription"))


def _latest_commit() -> Column:
    """Select the latest commit, even if it rewinds the offset. Break ties by highest offset."""
    return F.max(struct("committed_at", "next_offset"))


def _hour_end(timestamp_col: str) -> Column:
    return shift_timestamp(period_start(timestamp_col, HOUR), HOUR).alias("as_of")
