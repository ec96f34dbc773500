"""The five transaction measures and their aggregation over event-time windows.

Intermediate results are kept as *totals*, with an exact volume and no mean, so they can be rolled
up further. ``finalize_statistics`` converts totals into the published statistics.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    unix_micros,
    window,
)

from txflow.functions.money import VOLUME_TYPE, decimal_sum, sum_usd_volume
from txflow.functions.times import format_interval, period_start, shift_timestamp
from txflow.policy import DEFAULT_POLICY, Policy

STATS_KEYS = ("merchant", "region", "transaction_type")
MEASURES = (
    "tx_count",
    "total_volume_usd",
    "avg_amount_usd",
    "max_risk_score",
    "flagged_count",
)


def total_aggregates() -> list[Column]:
    """Return the expressions that aggregate enriched transactions into totals."""
    return [
        count("*").alias("tx_count"),
        sum_usd_volume().alias("total_volume_usd"),
        F.max("risk_score").alias("max_risk_score"),
        count_if("is_flagged").alias("flagged_count"),
    ]


def rollup_aggregates() -> list[Column]:
    """Return the expressions that roll totals up to a coarser grain."""
    return [
        F.sum("tx_count").alias("tx_count"),
        decimal_sum(col("total_volume_usd").cast(VOLUME_TYPE)).alias(
            "total_volume_usd"
        ),
        F.max("max_risk_score").alias("max_risk_score"),
        F.sum("flagged_count").alias("flagged_count"),
    ]


def finalize_statistics(df: DataFrame) -> DataFrame:
    """Cast the exact volume to double and insert ``avg_amount_usd`` after it."""
    volume = col("total_volume_usd").cast("double")
    volume_cols = [
        volume.alias("total_volume_usd"),
        (volume / col("tx_count")).alias("avg_amount_usd"),
    ]
    volume_index = df.columns.index("total_volume_usd")
    return df.select(
        *df.columns[:volume_index], *volume_cols, *df.columns[volume_index + 1 :]
    )


def aggregate_windows(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    duration: timedelta,
    *,
    slide: timedelta | None = None,
    time: str = "event_ts",
    lateness: timedelta = DEFAULT_POLICY.lateness,
) -> DataFrame:
    """Aggregate by ``keys`` and epoch-aligned window, adding ``window_start`` and ``window_end``.

    A streaming query emits each window once and evicts its state when the watermark (the latest
    ``time`` minus ``lateness``) reaches the window end. A batch query returns all windows. Windows
    are tumbling unless ``slide`` is given.
    """
    slide = slide or duration
    # The watermark starts at the Unix epoch and would silently drop earlier timestamps. Shift them
    # forward by whole slide intervals, group by the shift to avoid collisions, then shift back.
    shift_micros = greatest(-unix_micros(period_start(time, slide)), lit(0))
    df = df.withColumn("_lift", shift_micros).withColumn(
        "_time", shift_timestamp(time, col("_lift"))
    )
    if df.isStreaming:
        df = df.withWatermark("_time", format_interval(lateness))
    grouped = df.groupBy(
        window("_time", format_interval(duration), format_interval(slide)),
        "_lift",
        *keys,
    )
    bounds = {
        f"window_{bound}": shift_timestamp(f"window.{bound}", -col("_lift"))
        for bound in ("start", "end")
    }
    return grouped.agg(*aggregates).withColumns(bounds).drop("window", "_lift")


def window_totals(
    transactions: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute totals per window, merchant, region and transaction type."""
    return aggregate_windows(
        transactions,
        STATS_KEYS,
        total_aggregates(),
        policy.window,
        lateness=policy.lateness,
    )


def window_statistics(
    transactions: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the five measures per window, merchant, region and transaction type.

    Volume is gross: refunds add to it, and redelivered transactions are not deduplicated.
    """
    return finalize_statistics(window_totals(transactions, policy))
