"""Stateful streaming transformations that use Spark's built-in state operators."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    create_map,
    current_timestamp,
    explode,
    hll_sketch_estimate,
    lit,
    pmod,
    session_window,
    struct,
    when,
)

from txflow.functions.money import sum_usd_volume
from txflow.functions.sketches import distinct_sketch
from txflow.functions.text import has_text
from txflow.functions.times import (
    HOUR,
    MINUTE,
    WATERMARK_OFFSET,
    format_interval,
    seconds_between,
    shift_timestamp,
)
from txflow.operators.statistics import (
    MEASURES,
    aggregate_windows,
    finalize_statistics,
    total_aggregates,
)
from txflow.operators.transactions import metadata_entry
from txflow.operators.validation import INVALID
from txflow.policy import DEFAULT_POLICY, Policy
from txflow.schemas import LOG_ORDER

REFUND_WINDOW = 6 * HOUR

# Columns selected from each side of the refund-purchase join, mapped to their alias suffixes.
_PAIR_COLUMN_ALIASES = {
    "partition": "partition",
    "offset": "offset",
    "transaction_id": "id",
    "account_id": "account",
    "amount_usd": "usd",
}


def deduplicate_transactions(transactions: DataFrame) -> DataFrame:
    """Keep the first message in log order per transaction id, and all messages with an empty id.

    Must run in update mode. State never expires, as a duplicate may arrive at any time. Unlike
    ``dropDuplicates``, an aggregation is deterministic and collapses heavily duplicated ids
    before the shuffle.
    """
    columns = transactions.columns
    value_columns = [
        name for name in columns if name not in (*LOG_ORDER, "transaction_id")
    ]
    fallback_key = when(~has_text("transaction_id"), struct("partition", "offset"))
    timestamped_df = transactions.withColumn("batch_ts", current_timestamp())
    aggregated_df = timestamped_df.groupBy(
        "transaction_id", fallback_key.alias("anonymous")
    ).agg(
        F.min(struct(*LOG_ORDER, *value_columns)).alias("first"),
        # batch_ts is constant per batch of this query, so this is true only in an id's first batch.
        (F.min("batch_ts") == F.max("batch_ts")).alias("is_new"),
    )
    return (
        aggregated_df.filter("is_new")
        .select("transaction_id", "first.*")
        .select(*columns)
    )


def compute_rolling_merchant_statistics(
    transactions: DataFrame, slide: timedelta = MINUTE, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute ``MEASURES`` per merchant over sliding windows of length ``policy.window``."""
    windowed_df = aggregate_windows(
        transactions,
        ["merchant"],
        total_aggregates(),
        policy.window,
        slide=slide,
        lateness=policy.lateness,
    )
    return finalize_statistics(windowed_df).select(
        "window_start", "window_end", "merchant", *MEASURES
    )


def sessionize_transactions(
    transactions: DataFrame,
    gap: timedelta = 5 * MINUTE,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Aggregate each account's transactions into sessions that end after ``gap`` of inactivity."""
    sessions = (
        transactions.withColumn(
            "lifted_ts", shift_timestamp("event_ts", WATERMARK_OFFSET)
        )
        .withWatermark("lifted_ts", format_interval(policy.lateness))
        .groupBy("account_id", session_window("lifted_ts", format_interval(gap)))
        .agg(
            count("*").alias("tx_count"),
            sum_usd_volume().cast("double").alias("volume_usd"),
            F.max("risk_score").alias("max_risk_score"),
            count_if("is_flagged").alias("flagged_count"),
        )
    )
    start, end = (
        shift_timestamp(f"session_window.{bound}", -WATERMARK_OFFSET)
        for bound in ("start", "end")
    )
    metric_columns = sessions.columns[2:]
    return sessions.select(
        "account_id",
        start.alias("session_start"),
        end.alias("session_end"),
        *metric_columns,
    )


def count_active_accounts(
    transactions: DataFrame,
    window_duration: timedelta = HOUR,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the message count and approximate distinct account count per region and window."""
    account_estimate = hll_sketch_estimate(distinct_sketch("account_id"))
    aggregates = [
        count("*").alias("tx_count"),
        account_estimate.alias("account_estimate"),
    ]
    windowed_df = aggregate_windows(
        transactions, ["region"], aggregates, window_duration, lateness=policy.lateness
    )
    return windowed_df.select(
        "window_start", "window_end", "region", "tx_count", "account_estimate"
    )


def detect_high_reject_rates(
    validated_df: DataFrame,
    window_duration: timedelta = 30 * MINUTE,
    max_rate: float = 0.2,
    min_rejects: int = 3,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the windows in which a producer's reject rate exceeds ``max_rate``.

    At least ``min_rejects`` rejected messages are required. Windows use the Kafka timestamp,
    because a rejected message may have no event time.
    """
    is_rejected = col("dq_status") == INVALID
    aggregates = [
        count("*").alias("message_count"),
        count_if(is_rejected).alias("reject_count"),
    ]
    status_df = validated_df.select("kafka_ts", metadata_entry("source"), "dq_status")
    return (
        aggregate_windows(
            status_df,
            ["source"],
            aggregates,
            window_duration,
            time="kafka_ts",
            lateness=policy.lateness,
        )
        .select("window_start", "window_end", "source", "message_count", "reject_count")
        .withColumn("reject_rate", col("reject_count") / col("message_count"))
        .filter((col("reject_count") >= min_rejects) & (col("reject_rate") > max_rate))
    )


def match_refunds(
    transactions: DataFrame,
    purchase_salt_buckets: int,
    refund_salt_buckets: int,
    within: timedelta = REFUND_WINDOW,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Join each refund to every message of the purchase it references, in either arrival order.

    The purchase must belong to the same account and be at most ``within`` older. A message is
    evicted from state once the watermark rules out a match. Both sides are salted to reduce skew
    from heavily duplicated ids: each message is hashed to one of its own side's buckets and
    replicated across the other side's, so every pair matches exactly once.
    """
    salt_buckets = {"purchase": purchase_salt_buckets, "refund": refund_salt_buckets}

    def salt_side(side: str, other_side: str) -> DataFrame:
        return _select_join_side(
            side,
            transactions,
            pmod(F.hash("partition", "offset"), salt_buckets[side]).alias(
                f"{side}_lane"
            ),
            explode(lit(list(range(salt_buckets[other_side])))).alias(
                f"visited_{other_side}_lane"
            ),
        ).withWatermark(f"{side}_ts", format_interval(policy.lateness))

    salt_conditions = (
        col(f"{side}_lane") == col(f"visited_{side}_lane") for side in salt_buckets
    )
    return _join_refunds_to_purchases(
        salt_side("refund", "purchase"),
        salt_side("purchase", "refund"),
        within,
        *salt_conditions,
    )


def match_refunds_in_batch(
    batch_df: DataFrame, needs_state: Column, within: timedelta = REFUND_WINDOW
) -> DataFrame:
    """Join refunds to purchases in one batch, except where ``needs_state`` holds for both sides."""
    refunds, purchases = (
        _select_join_side(side, batch_df, needs_state.alias(f"{side}_waits"))
        for side in ("refund", "purchase")
    )
    return _join_refunds_to_purchases(
        refunds, purchases, within, ~(col("refund_waits") & col("purchase_waits"))
    )


def select_refund_join_candidates(transactions: DataFrame) -> DataFrame:
    """Select all purchases and the refunds that reference one, with only the columns the join needs."""
    pruned_metadata = create_map(lit("refund_of"), metadata_entry("refund_of")).alias(
        "metadata"
    )
    candidates = transactions.filter(
        _is_on_join_side("purchase") | _is_on_join_side("refund")
    )
    return candidates.select(
        *_PAIR_COLUMN_ALIASES, "event_ts", "transaction_type", pruned_metadata
    )


def _is_on_join_side(side: str) -> Column:
    matches_type = col("transaction_type") == side.upper()
    return (
        matches_type & (metadata_entry("refund_of") != "")
        if side == "refund"
        else matches_type
    )


def _select_join_side(
    side: str, transactions: DataFrame, *extra_columns: Column
) -> DataFrame:
    return transactions.filter(_is_on_join_side(side)).select(
        *(
            col(column).alias(f"{side}_{suffix}")
            for column, suffix in _PAIR_COLUMN_ALIASES.items()
        ),
        *([metadata_entry("refund_of")] if side == "refund" else []),
        shift_timestamp("event_ts", WATERMARK_OFFSET).alias(f"{side}_ts"),
        *extra_columns,
    )


def _join_refunds_to_purchases(
    refunds: DataFrame,
    purchases: DataFrame,
    within: timedelta,
    *extra_conditions: Column,
) -> DataFrame:
    purchase_ts = col("purchase_ts")
    join_conditions = [
        col("refund_of") == col("purchase_id"),
        col("refund_account") == col("purchase_account"),
        *extra_conditions,
        col("refund_ts").between(purchase_ts, purchase_ts + lit(within)),
    ]
    return refunds.join(purchases, join_conditions).select(
        "refund_partition",
        "refund_offset",
        "purchase_partition",
        "purchase_offset",
        "refund_id",
        "purchase_id",
        col("refund_account").alias("account_id"),
        "refund_usd",
        "purchase_usd",
        seconds_between("purchase_ts", "refund_ts").alias("seconds_apart"),
    )
