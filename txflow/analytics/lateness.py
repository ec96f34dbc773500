"""Metrics for late-arriving transactions and their impact on windowed statistics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from txflow.functions.money import VOLUME_TYPE, decimal_sum, sum_usd_volume
from txflow.functions.text import has_text
from txflow.functions.times import (
    MINUTE,
    SECOND,
    period_start,
    seconds_between,
    shift_timestamp,
)
from txflow.operators.frames import null_safe_join
from txflow.operators.ordered import OrderedGroups
from txflow.operators.transactions import metadata_entry
from txflow.policy import DEFAULT_POLICY, Policy
from txflow.schemas import LOG_ORDER

WATERMARK_DELAYS_MINUTES = (1, 5, 10, 30, 60, 360)


def compute_delay_percentiles(transactions: DataFrame) -> DataFrame:
    """Compute exact percentiles of the delay from event time to Kafka timestamp, in seconds per source."""
    delay = seconds_between("event_ts", "kafka_ts").alias("delay")
    delays = transactions.select(metadata_entry("source"), delay, "offset")
    by_source = OrderedGroups(delays, ["source"], ["delay", "offset"])
    percentiles = {"p50_seconds": 50, "p95_seconds": 95, "p99_seconds": 99}
    delay_stats = by_source.aggregate(
        count("*").alias("message_count"),
        F.min("delay").alias("min_seconds"),
        F.max("delay").alias("max_seconds"),
        count_if(col("delay") > 600).alias("over_ten_minutes"),
    )
    return null_safe_join(
        delay_stats, by_source.percentiles(percentiles), ["source"]
    ).select(
        "source",
        "message_count",
        "min_seconds",
        *percentiles,
        "max_seconds",
        "over_ten_minutes",
    )


def count_out_of_order_messages(transactions: DataFrame) -> DataFrame:
    """Count messages per source that arrived after a later event for the same account."""
    arrivals = transactions.filter(has_text("account_id")).select(
        "account_id", *LOG_ORDER, "event_ts", metadata_entry("source")
    )
    seconds_behind = seconds_between("event_ts", "newest")
    out_of_order_count = count_if(seconds_behind > 0)
    return (
        OrderedGroups(arrivals, ["account_id"], LOG_ORDER)
        .running(maxima={"newest": col("event_ts")})
        .groupBy("source")
        .agg(
            count("*").alias("message_count"),
            out_of_order_count.alias("overtaken_count"),
            (out_of_order_count / count("*")).alias("overtaken_share"),
            F.max(seconds_behind).alias("max_step_back_seconds"),
        )
    )


def simulate_watermark_drops(
    transactions: DataFrame,
    delays_minutes: Sequence[int] = WATERMARK_DELAYS_MINUTES,
    trigger: timedelta = 30 * SECOND,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Simulate the data dropped for each watermark delay, with one micro-batch per ``trigger``.

    A message is late if its window ends at or before the watermark: the max event time of all
    earlier batches minus the delay. This depends only on the batch and window, so messages are
    pre-aggregated by those keys and all delays are evaluated in one pass.
    """
    batch = period_start("kafka_ts", trigger).alias("batch")
    window_end = shift_timestamp(
        period_start("event_ts", policy.window), policy.window
    ).alias("window_end")
    batch_windows = transactions.groupBy(batch, window_end).agg(
        count("*").alias("messages"),
        sum_usd_volume().alias("usd"),
        F.max("event_ts").alias("newest"),
    )
    # Emit each row twice so the whole batch is checked for lateness before it advances the watermark.
    steps = batch_windows.withColumn("advances", explode(lit([False, True])))
    with_max_event_ts = (
        OrderedGroups(steps, [], ["batch", "advances", "window_end"])
        .running(maxima={"frontier": when(col("advances"), col("newest"))})
        .filter(~col("advances"))
    )

    def value_if_late(minutes: int, column: str) -> Column:
        is_late = shift_timestamp("window_end", minutes * MINUTE) <= col("frontier")
        return when(is_late, col(column))

    def build_drop_metrics(minutes: int) -> Column:
        late_count = coalesce(F.sum(f"messages_{minutes}"), lit(0))
        return struct(
            lit(minutes).alias("allowance_minutes"),
            late_count.alias("late_count"),
            (late_count / F.sum("messages")).alias("late_share"),
            decimal_sum(f"usd_{minutes}").cast("double").alias("late_volume_usd"),
            count(f"messages_{minutes}").alias("affected_windows"),
        )

    late_sums = [
        F.sum(value_if_late(minutes, column)).alias(f"{column}_{minutes}")
        for minutes in delays_minutes
        for column in ("messages", "usd")
    ]
    return (
        with_max_event_ts.groupBy("window_end")
        .agg(F.sum("messages").alias("messages"), *late_sums)
        .agg(array(*map(build_drop_metrics, delays_minutes)).alias("losses"))
        .select(inline("losses"))
    )


def count_late_arrivals(
    detail: DataFrame, statistics: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count late arrivals per window by reconciling the detail and statistics tables.

    Assumes the job has caught up. In a closed window, detail rows missing from the statistics are late.
    """
    window_start = period_start("event_ts", policy.window).alias("window_start")
    detail_counts = detail.groupBy(window_start).agg(count("*").alias("detail_count"))
    stats_totals = statistics.groupBy("window_start").agg(
        F.sum("tx_count").alias("stats_count"),
        decimal_sum(col("total_volume_usd").cast(VOLUME_TYPE))
        .cast("double")
        .alias("stats_volume_usd"),
    )
    max_event_ts = detail.agg(F.max("event_ts")).scalar()
    is_closed = (
        shift_timestamp("window_start", policy.window + policy.lateness) <= max_event_ts
    )
    missing_count = col("detail_count") - col("stats_count")
    return (
        detail_counts.join(stats_totals, "window_start", "left")
        .fillna(0, ["stats_count", "stats_volume_usd"])
        .select(
            "window_start",
            is_closed.alias("is_closed"),
            "detail_count",
            when(is_closed, missing_count).otherwise(0).alias("late_count"),
            "stats_count",
            "stats_volume_usd",
        )
    )
