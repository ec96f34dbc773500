"""Account-level fraud signals. All detectors expect deduplicated transactions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from txflow.analytics.accounts import EVENT_ORDER_COLUMNS
from txflow.functions.money import AMOUNT_TYPE, to_decimal_usd, sum_usd_volume
from txflow.functions.text import has_text
from txflow.functions.times import MINUTE, seconds_between
from txflow.operators.frames import cast_decimals_to_double
from txflow.operators.ordered import OrderedGroups


def detect_duplicate_charges(
    transactions: DataFrame, max_gap: timedelta = MINUTE
) -> DataFrame:
    """Find purchases repeated under a different transaction id within ``max_gap``.

    Purchases are matched on account, merchant, currency and amount.
    """
    keys = ["account_id", "merchant", "currency", "amount"]
    purchases = transactions.filter(
        (col("transaction_type") == "PURCHASE") & has_text("merchant")
    )
    charges = OrderedGroups(
        purchases.select(*EVENT_ORDER_COLUMNS, *keys, "amount_usd"),
        keys,
        EVENT_ORDER_COLUMNS,
    )
    output_cols = ["account_id", "merchant", "event_ts", "amount_usd"]
    return _find_consecutive_within(
        charges.with_previous(*EVENT_ORDER_COLUMNS), max_gap, *output_cols
    )


def detect_region_changes(
    transactions: DataFrame, max_gap: timedelta = 30 * MINUTE
) -> DataFrame:
    """Find region changes between an account's consecutive transactions within ``max_gap``.

    Transactions without a region are filtered out before the comparison.
    """
    with_region = transactions.filter(has_text("region")).select(
        *EVENT_ORDER_COLUMNS, "account_id", "region"
    )
    region_changes = (
        OrderedGroups(with_region, ["account_id"], EVENT_ORDER_COLUMNS)
        .with_previous(*EVENT_ORDER_COLUMNS, "region")
        .filter(col("region") != col("previous.region"))
    )
    region_cols = col("previous.region").alias("from_region"), col("region").alias(
        "to_region"
    )
    return _find_consecutive_within(
        region_changes, max_gap, "account_id", "event_ts", *region_cols
    )


def detect_structuring(
    transactions: DataFrame, low: int = 8_000, high: int = 10_000
) -> DataFrame:
    """Find accounts with multiple same-day, same-type transactions of ``low`` to ``high`` USD."""
    return (
        transactions.filter(to_decimal_usd().between(low, high))
        .groupBy("account_id", "transaction_type", "processing_date")
        .agg(
            count("*").alias("tx_count"),
            sum_usd_volume().cast("double").alias("volume_usd"),
            F.min("event_ts").alias("first_event_ts"),
            F.max("event_ts").alias("last_event_ts"),
            F.max("risk_score").alias("max_risk_score"),
        )
        .filter(col("tx_count") > 1)
    )


def detect_amount_outliers(
    transactions: DataFrame, mad_threshold: int = 10, min_history: int = 10
) -> DataFrame:
    """Find unusually large transactions using each account's median absolute deviation (MAD).

    An outlier is more than ``mad_threshold`` MADs above the account's median amount. Accounts with
    fewer than ``min_history`` transactions or a MAD of zero are excluded.
    """
    amounts = transactions.select(
        "transaction_id", "account_id", to_decimal_usd().alias("amount_usd")
    )
    deviation = col("amount_usd") - col("median_usd")
    mad = col("deviation_usd")
    with_deviations = (
        OrderedGroups(amounts, ["account_id"], ["amount_usd", "transaction_id"])
        .with_median("median_usd", min_rows=min_history)
        .withColumn("distance", F.abs(deviation).cast(AMOUNT_TYPE))
    )
    outliers = (
        OrderedGroups(with_deviations, ["account_id"], ["distance", "transaction_id"])
        .with_median("deviation_usd")
        .filter((mad > 0) & (deviation > mad * mad_threshold))
        .withColumn("outlier_score", deviation.cast("double") / mad.cast("double"))
    )
    return cast_decimals_to_double(outliers.drop("distance"))


def _find_consecutive_within(
    df: DataFrame, max_gap: timedelta, *cols: Column | str
) -> DataFrame:
    previous_id = col("previous.transaction_id").alias("previous_id")
    gap_seconds = seconds_between("previous.event_ts", "event_ts").alias(
        "seconds_apart"
    )
    pairs = df.select("transaction_id", previous_id, *cols, gap_seconds)
    return pairs.filter(col("seconds_apart") <= max_gap.total_seconds())
