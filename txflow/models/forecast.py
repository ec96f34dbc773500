"""A day-ahead forecast of each region's hourly traffic."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    when,
)

from txflow.functions.text import has_text
from txflow.functions.times import HOUR, to_micros, period_index
from txflow.sources.scratch import materialize

_DAY, _WEEK = 24, 7 * 24

# Smoothing weights, keyed by the hour-of-day offset from a historical hour to the target hour.
_NEIGHBOUR_WEIGHTS = {-1: 0.35, 0: 1.0, 1: 0.35}
_SAME_WEEKDAY_WEIGHT = 3.0
_HALF_LIFE = 2 * _WEEK


def forecast_traffic(transactions: DataFrame, cutoff: datetime) -> DataFrame:
    """Return actual, flat baseline and forecast counts per region for the 24 hours from ``cutoff``.

    The forecast is a weighted mean of the region's historical counts at and around the same time of
    day, favouring recent days and the same weekday. Empty hours count as 0, but days with no data
    in any region are treated as outages and skipped. The forecast uses only data before ``cutoff``.
    """
    first_hour = period_index(lit(cutoff), HOUR)
    hour = col("hour")
    counts = materialize(
        transactions.filter(has_text("region"))
        .groupBy("region", (period_index("event_ts", HOUR) - first_hour).alias("hour"))
        .count()
    )
    history = counts.filter(hour < 0)
    earliest, latest = (
        history.agg(agg_func("hour")).scalar() for agg_func in (F.min, F.max)
    )
    history_with_age = history.withColumn("age", latest - hour)

    observed_hours = (
        history.select((hour - pmod(hour, lit(_DAY))).alias("day"))
        .distinct()
        .select(explode(sequence("day", col("day") + _DAY - 1)).alias("hour"))
        .filter(hour >= earliest)
        .withColumn("age", latest - hour)
    )
    exposure = (
        _weight_past_hours(observed_hours)
        .groupBy("target")
        .agg(F.sum("weight").alias("exposure"))
    )
    weighted_sum = F.sum(col("weight") * col("count")).alias("weighted")
    weighted_counts = (
        _weight_past_hours(history_with_age)
        .groupBy("region", "target")
        .agg(weighted_sum)
    )

    return (
        history.groupBy("region")
        .agg(F.sum("count").alias("history_count"))
        .withColumn("target", explode(sequence(lit(0), lit(_DAY - 1))))
        .join(counts.withColumnRenamed("hour", "target"), ["region", "target"], "left")
        .join(weighted_counts.join(exposure, "target"), ["region", "target"], "left")
        .select(
            "region",
            timestamp_micros((first_hour + col("target")) * to_micros(HOUR)).alias(
                "hour_start"
            ),
            coalesce("count", lit(0)).alias("actual_count"),
            (col("history_count") / -earliest).alias("baseline_count"),
            coalesce(col("weighted") / col("exposure"), lit(0.0)).alias(
                "forecast_count"
            ),
        )
    )


def _weight_past_hours(past_hours: DataFrame) -> DataFrame:
    """Explode each past ``hour`` into one weighted row per ``target`` hour it contributes to."""
    hour = col("hour")
    weekday = when(pmod(hour, lit(_WEEK)) < _DAY, _SAME_WEEKDAY_WEIGHT).otherwise(1.0)
    recency = F.pow(0.5, col("age") / _HALF_LIFE)

    def build_target(offset: int, weight: float) -> Column:
        target = pmod(hour + offset, lit(_DAY))
        return struct(
            target.alias("target"), (weekday * recency * weight).alias("weight")
        )

    targets = (
        build_target(offset, weight) for offset, weight in _NEIGHBOUR_WEIGHTS.items()
    )
    return past_hours.select("*", inline(array(*targets)))
