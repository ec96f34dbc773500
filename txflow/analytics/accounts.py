"""Account statements, refund audits and point-in-time features. All expect deduplicated transactions."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, isnotnull, lit, posexplode, struct, when

from txflow.functions.money import to_decimal_usd
from txflow.functions.text import has_text
from txflow.functions.times import HOUR, seconds_between, shift_timestamp
from txflow.operators.frames import cast_decimals_to_double
from txflow.operators.ordered import OrderedGroups
from txflow.operators.salting import SaltedRows
from txflow.sources.scratch import materialize

EVENT_ORDER_COLUMNS = ("event_ts", "transaction_id")
LOOKBACK_WINDOWS = {"1h": HOUR, "24h": 24 * HOUR}

# Transaction types that credit the account.
_CREDIT_TYPES = ("DEPOSIT", "REFUND")


def build_account_statements(transactions: DataFrame) -> DataFrame:
    """Return each transaction with its line number, signed USD amount and the account's running net flow."""
    is_credit = col("transaction_type").isin(*_CREDIT_TYPES)
    signed_usd = (
        when(is_credit, to_decimal_usd())
        .otherwise(-to_decimal_usd())
        .alias("signed_usd")
    )
    base_cols = ["transaction_id", "account_id", "event_ts", "transaction_type"]
    lines = OrderedGroups(
        transactions.select(*base_cols, signed_usd), ["account_id"], EVENT_ORDER_COLUMNS
    ).running(sums={"line_number": lit(1), "balance_usd": col("signed_usd")})
    return cast_decimals_to_double(
        lines.select(*base_cols, "line_number", "signed_usd", "balance_usd")
    )


def audit_refunds(transactions: DataFrame) -> DataFrame:
    """Return each refund with its status, matching purchase (if any) and cumulative refunded amount.

    A refund matches the purchase referenced by ``refund_of`` only if both belong to the same
    account and the purchase is not later than the refund.
    """
    txn_type = col("transaction_type")
    materialized = materialize(
        transactions.filter(txn_type.isin("PURCHASE", "REFUND")).select(
            *EVENT_ORDER_COLUMNS,
            "account_id",
            "transaction_type",
            "refund_of",
            to_decimal_usd().alias("usd"),
        )
    )
    refunds = materialized.filter(txn_type == "REFUND").withColumnsRenamed(
        {"transaction_id": "refund_id", "refund_of": "purchase_id", "usd": "refund_usd"}
    )
    purchases = materialized.filter(txn_type == "PURCHASE").select(
        col("transaction_id").alias("purchase_id"),
        "account_id",
        struct("event_ts", "usd").alias("purchase"),
    )
    purchase_usd = when(
        col("purchase.event_ts") <= col("event_ts"), col("purchase.usd")
    )
    joined = (
        SaltedRows(refunds, ["purchase_id", "account_id"])
        .join(purchases, "left")
        .select(
            "refund_id",
            "purchase_id",
            "event_ts",
            "refund_usd",
            purchase_usd.alias("purchase_usd"),
        )
    )

    is_matched = isnotnull("purchase_usd")
    running_totals = OrderedGroups(
        joined, ["purchase_id"], ["event_ts", "refund_id"]
    ).running(sums={"so_far": when(is_matched, col("refund_usd"))})
    status = (
        when(~has_text("purchase_id"), "NO_REFERENCE")
        .when(~is_matched, "NO_PURCHASE")
        .when(col("so_far") > col("purchase_usd"), "OVER_REFUNDED")
        .otherwise("OK")
    )
    refunded_usd = when(is_matched, col("so_far")).alias("refunded_so_far_usd")
    return cast_decimals_to_double(
        running_totals.select(
            "refund_id",
            "purchase_id",
            status.alias("status"),
            "refund_usd",
            "purchase_usd",
            refunded_usd,
        )
    )


def velocity_features(
    transactions: DataFrame, lookbacks: Mapping[str, timedelta] = LOOKBACK_WINDOWS
) -> DataFrame:
    """Compute count, volume and recency features from each account's strictly earlier transactions.

    A sliding window frame would re-aggregate the full lookback for every row of a busy account.
    Instead, each transaction is added at its event time and subtracted when each lookback expires,
    so counts and volumes become running sums. At equal timestamps, reads sort before updates,
    which excludes simultaneous transactions and includes those exactly on the lookback boundary.
    """
    materialized = materialize(
        transactions.select(
            *EVENT_ORDER_COLUMNS,
            "account_id",
            "merchant",
            to_decimal_usd().alias("usd"),
        )
    )
    join_keys = ["account_id", "merchant"]
    first_visits = materialized.groupBy(*join_keys).agg(
        F.min("event_ts").alias("first_visit")
    )
    is_new_merchant = when(isnotnull("merchant"), col("event_ts") == col("first_visit"))

    read_step, add_step = 0, 1
    expire_steps = {
        name: add_step + index for index, name in enumerate(lookbacks, start=1)
    }
    step = col("step")
    step_times = array(
        "event_ts",
        "event_ts",
        *(shift_timestamp("event_ts", span) for span in lookbacks.values()),
    )
    timeline = (
        SaltedRows(materialized, join_keys)
        .join(first_visits)
        .select("*", posexplode(step_times).alias("step", "time"))
        .select(
            "account_id",
            "time",
            "step",
            F.hash("transaction_id").alias("tie_break"),
            "usd",
            when(step == read_step, col("transaction_id")).alias("transaction_id"),
            is_new_merchant.alias("is_new_merchant"),
        )
    )

    def signed_delta(lookback: str, value: Column) -> Column:
        return (
            when(step == add_step, value)
            .when(step == expire_steps[lookback], -value)
            .otherwise(0)
        )

    sums = {}
    for name in lookbacks:
        sums[f"count_{name}"] = signed_delta(name, lit(1))
        sums[f"volume_{name}_usd"] = signed_delta(name, col("usd"))
    running_totals = OrderedGroups(
        timeline, ["account_id"], ["time", "step", "tie_break"]
    ).running(sums, maxima={"previous_ts": when(step == add_step, col("time"))})
    features = running_totals.filter(step == read_step).select(
        "transaction_id",
        "account_id",
        col("time").alias("event_ts"),
        *sums,
        seconds_between("previous_ts", "time").alias("seconds_since_previous"),
        "is_new_merchant",
    )
    return cast_decimals_to_double(features)
