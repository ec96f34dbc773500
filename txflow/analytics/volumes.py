"""Volume and risk aggregations over the feed's main dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    count_if,
    grouping_id,
    inline,
    lit,
    percentile_approx,
    struct,
    unix_date,
)

from txflow.functions.money import VOLUME_TYPE, decimal_sum, sum_usd_volume
from txflow.functions.times import DAY, HOUR, period_start, format_utc_minute
from txflow.operators.frames import cast_decimals_to_double
from txflow.operators.statistics import (
    MEASURES,
    rollup_aggregates,
    finalize_statistics,
    total_aggregates,
)
from txflow.policy import DEFAULT_POLICY, Policy

_GRAINS = {"hour": HOUR, "day": DAY}

# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def roll_up(statistics: DataFrame) -> DataFrame:
    """Roll up window statistics to hourly and daily grains per merchant and region."""
    windows = statistics.groupBy("window_start", "merchant", "region").agg(
        *rollup_aggregates()
    )
    periods = [
        struct(lit(grain), period_start("window_start", duration))
        for grain, duration in _GRAINS.items()
    ]
    return finalize_statistics(
        windows.select("*", inline(array(*periods)).alias("grain", "period_start"))
        .groupBy("grain", "period_start", "merchant", "region")
        .agg(*rollup_aggregates(), F.count("*").alias("active_windows"))
    )


def summarise_daily_regions(
    transactions: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Summarise daily activity and risk per region, with the previous calendar day's volume."""
    daily_stats = transactions.groupBy("processing_date", "region").agg(
        F.count("*").alias("tx_count"),
        count_distinct("account_id").alias("account_count"),
        count_distinct("merchant").alias("merchant_count"),
        sum_usd_volume().alias("volume_usd"),
        count_if("is_flagged").alias("flagged_count"),
        sum_usd_volume(col("risk_score") >= policy.high_risk_score).alias(
            "high_risk_usd"
        ),
    )
    date_window = Window.partitionBy("region").orderBy(unix_date("processing_date"))
    previous_volume = F.max("volume_usd").over(date_window.rangeBetween(-1, -1))
    return cast_decimals_to_double(
        daily_stats.withColumn("previous_volume_usd", previous_volume)
    )


def cube(transactions: DataFrame) -> DataFrame:
    """Compute the five measures and exact account counts over a cube of region, currency and type.

    ``rollup_level`` is a bitmask of the rolled-up dimensions. Rows are pre-aggregated to one per
    account and dimension combination before the cube expands them eightfold.
    """
    dimensions = ["region", "currency", "transaction_type"]
    cubed = (
        transactions.groupBy(*dimensions, "account_id")
        .agg(*total_aggregates())
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rollup_level"),
            *rollup_aggregates(),
            count_distinct("account_id").alias("account_count"),
        )
    )
    return finalize_statistics(cubed).select(
        "rollup_level", *dimensions, *MEASURES, "account_count"
    )


def estimate_amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Compute the exact min and max and approximate USD quantiles per currency and type."""
    quantiles = {"p50_usd": 0.5, "p90_usd": 0.9, "p99_usd": 0.99}
    estimates = percentile_approx(
        "amount_usd", [*quantiles.values()], _QUANTILE_ACCURACY
    )
    return transactions.groupBy("currency", "transaction_type").agg(
        F.count("*").alias("tx_count"),
        F.min("amount_usd").alias("min_usd"),
        *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        F.max("amount_usd").alias("max_usd"),
    )


def summarise_outputs(
    detail: DataFrame, statistics: DataFrame, dead_letters: DataFrame
) -> DataFrame:
    """Summarise the rows, messages and volume stored by the streaming job per output and bucket.

    Detail rows are bucketed by day and region, statistics by window, and dead letters by reason.
    """
    count = F.count("*")
    partition = concat_ws("/", "processing_date", coalesce("region", lit("")))
    stored_volume = decimal_sum(col("total_volume_usd").cast(VOLUME_TYPE))
    enriched = detail.groupBy(lit("enriched"), partition).agg(
        count, count, sum_usd_volume()
    )
    windows = statistics.groupBy(
        lit("aggregations"), format_utc_minute("window_start")
    ).agg(count, F.sum("tx_count"), stored_volume)
    rejected = dead_letters.groupBy(lit("dlq"), "dq_reason").agg(
        count, count, lit(None)
    )
    summary = enriched.union(windows).union(rejected)
    return cast_decimals_to_double(
        summary.toDF("output", "bucket", "row_count", "message_count", "volume_usd")
    )
