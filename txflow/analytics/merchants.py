"""Merchant reports.

Each report pre-aggregates transactions to one row per merchant and period, so window partitions
grow with the length of the history, not with a merchant's traffic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    first,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    row_number,
    try_divide,
    unix_date,
)

from txflow.functions.money import decimal_sum, sum_usd_volume
from txflow.functions.sketches import distinct_sketch
from txflow.functions.text import has_text
from txflow.functions.times import HOUR, period_index, period_start, shift_timestamp
from txflow.operators.frames import cast_decimals_to_double
from txflow.policy import DEFAULT_POLICY, Policy


def compute_net_settlement(transactions: DataFrame) -> DataFrame:
    """Compute purchases minus refunds per merchant and day, with a rolling seven-day refund rate."""
    is_purchase, is_refund = (
        col("transaction_type") == txn_type for txn_type in ("PURCHASE", "REFUND")
    )
    daily_totals = (
        transactions.filter((is_purchase | is_refund) & has_text("merchant"))
        .groupBy("merchant", "processing_date")
        .agg(
            count_if(is_purchase).alias("purchase_count"),
            count_if(is_refund).alias("refund_count"),
            sum_usd_volume(is_purchase).alias("purchase_usd"),
            sum_usd_volume(is_refund).alias("refund_usd"),
        )
    )
    merchant_window = Window.partitionBy("merchant").orderBy(
        unix_date("processing_date")
    )
    refunds_7d, purchases_7d = (
        F.sum(name).over(merchant_window.rangeBetween(-6, 0)).cast("double")
        for name in ("refund_usd", "purchase_usd")
    )
    net = col("purchase_usd") - col("refund_usd")
    return cast_decimals_to_double(
        daily_totals.withColumns(
            {"net_usd": net, "refund_rate_7d": try_divide(refunds_7d, purchases_7d)}
        )
    )


def rank_hourly_top_merchants(transactions: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` merchants by purchase volume per region and hour, with their volume shares.

    Each region and hour's subtotal row is ranked with its merchants and sorts first. A single rank
    filter, which Spark applies before the shuffle, keeps both the top merchants and the denominator.
    """
    group_keys = ["hour_start", "region"]
    merchant_totals = (
        transactions.filter(
            (col("transaction_type") == "PURCHASE") & has_text("merchant")
        )
        .groupBy(
            period_start("event_ts", HOUR).alias("hour_start"), "region", "merchant"
        )
        .agg(F.count("*").alias("tx_count"), sum_usd_volume().alias("volume"))
    )
    with_totals = merchant_totals.groupingSets(
        [[*group_keys, "merchant"], group_keys], *group_keys, "merchant"
    ).agg(F.sum("tx_count").alias("tx_count"), decimal_sum("volume").alias("volume"))
    rank_window = Window.partitionBy(*group_keys).orderBy(desc("volume"), "merchant")
    volume_usd = col("volume").cast("double")
    return (
        with_totals.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n + 1)
        .select(
            *group_keys,
            (col("place") - 1).alias("merchant_rank"),
            "merchant",
            "tx_count",
            volume_usd.alias("volume_usd"),
            (volume_usd / first(volume_usd).over(rank_window)).alias("volume_share"),
        )
        .filter(col("merchant_rank") > 0)
    )


def find_activity_gaps(
    transactions: DataFrame, min_windows: int = 12, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find gaps of at least ``min_windows`` empty windows between a merchant's active windows."""
    merchant_window = Window.partitionBy("merchant").orderBy("window_number")
    empty_windows = (
        col("window_number") - lag("window_number").over(merchant_window) - 1
    )
    gaps = _aggregate_merchant_windows(transactions, policy).select(
        "merchant",
        shift_timestamp(lag("window_start").over(merchant_window), policy.window).alias(
            "gap_start"
        ),
        col("window_start").alias("gap_end"),
        empty_windows.alias("empty_windows"),
        lag("tx_count").over(merchant_window).alias("count_before"),
        col("tx_count").alias("count_after"),
    )
    return gaps.filter(col("empty_windows") >= min_windows)


def detect_traffic_spikes(
    transactions: DataFrame,
    observed_since: Column,
    baseline_windows: int = 12,
    factor: int = 3,
    min_count: int = 5,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Find windows where a merchant's transaction count exceeds ``factor`` times its trailing mean.

    Empty windows count as 0. Windows whose baseline starts before ``observed_since`` are skipped
    because that baseline is incomplete.
    """
    merchant_window = Window.partitionBy("merchant").orderBy("window_number")
    baseline_total = F.sum("tx_count").over(
        merchant_window.rangeBetween(-baseline_windows, -1)
    )
    count = col("tx_count")
    return (
        _aggregate_merchant_windows(transactions, policy)
        .withColumn("before", coalesce(baseline_total, lit(0)))
        .filter(
            (count >= min_count) & (count * baseline_windows > col("before") * factor)
        )
        .filter(
            col("window_start")
            >= shift_timestamp(observed_since, baseline_windows * policy.window)
        )
        .select(
            "merchant",
            "window_start",
            "tx_count",
            "volume_usd",
            (col("before") / baseline_windows).alias("baseline_count"),
        )
    )


def build_daily_account_sketches(transactions: DataFrame) -> DataFrame:
    """Compute the transaction count and an HLL sketch of distinct ``accounts`` per merchant and day."""
    return transactions.groupBy("merchant", "processing_date").agg(
        F.count("*").alias("tx_count"), distinct_sketch("account_id").alias("accounts")
    )


def estimate_distinct_accounts(sketches: DataFrame) -> DataFrame:
    """Estimate each merchant's distinct accounts from the sketches, per day and overall (null date)."""
    overall = sketches.groupBy("merchant").agg(
        F.sum("tx_count").alias("tx_count"), hll_union_agg("accounts").alias("accounts")
    )
    estimate = hll_sketch_estimate("accounts").alias("account_estimate")
    combined = sketches.unionByName(overall, allowMissingColumns=True)
    return combined.select("merchant", "processing_date", "tx_count", estimate)


def _aggregate_merchant_windows(transactions: DataFrame, policy: Policy) -> DataFrame:
    return (
        transactions.filter(has_text("merchant"))
        .groupBy(
            "merchant", period_start("event_ts", policy.window).alias("window_start")
        )
        .agg(
            F.count("*").alias("tx_count"),
            sum_usd_volume().cast("double").alias("volume_usd"),
        )
        .withColumn("window_number", period_index("window_start", policy.window))
    )
