"""Graph analytics on accounts linked by shared devices and transfers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    least,
    lit,
    nullif,
    posexplode,
    when,
)

from txflow.functions.money import decimal_sum, sum_usd_volume
from txflow.functions.text import has_text
from txflow.operators.frames import cast_decimals_to_double
from txflow.operators.graphs import (
    connected_components,
    propagate_values,
    temporal_reachability,
)
from txflow.operators.salting import SaltedRows
from txflow.operators.transactions import metadata_entry
from txflow.policy import DEFAULT_POLICY, Policy
from txflow.sources.scratch import Scratch, materialize


def group_accounts_by_device(transactions: DataFrame) -> DataFrame:
    """Assign each account to its connected component in the shared-device graph.

    Accounts on a device are linked to its lowest account ID rather than pairwise, so a device
    with n accounts needs only n - 1 edges.
    """
    device = nullif(metadata_entry("device"), lit("")).alias("device")
    with Scratch(transactions.sparkSession) as scratch:
        device_usage = scratch.store(
            transactions.filter(has_text("account_id"))
            .groupBy("account_id", device)
            .agg(count_if("is_flagged").alias("flags"))
        )
        account_devices = device_usage.filter(isnotnull("device")).select(
            "account_id", "device"
        )
        shared_devices = (
            account_devices.groupBy("device")
            .agg(F.min("account_id").alias("dst"), count("*").alias("users"))
            .filter(col("users") > 1)
        )
        edges = SaltedRows(account_devices, ["device"]).join(shared_devices)
        components = connected_components(edges.withColumnRenamed("account_id", "src"))
        members = materialize(
            device_usage.groupBy("account_id")
            .agg((F.sum("flags") > 0).alias("flagged"))
            .join(
                components.withColumnRenamed("vertex", "account_id"),
                "account_id",
                "left",
            )
            .withColumn("component", coalesce("component", "account_id"))
        )
    group_stats = members.groupBy("component").agg(
        F.min("account_id").alias("group_id"),
        count("*").alias("group_size"),
        count_if("flagged").alias("flagged_accounts"),
    )
    joined = SaltedRows(members, ["component"]).join(group_stats)
    return joined.select("account_id", "group_id", "group_size", "flagged_accounts")


def network_risk(
    transactions: DataFrame, damping: float = 0.5, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute each account's mean risk score and a network score that blends in its payers' risk.

    For an account that receives payments, ``damping`` is the fraction of its network score that
    comes from its payers, weighted by payment volume. Cycles are allowed.
    """
    payee = when(_is_payment(), col("counterparty")).alias("dst")
    with Scratch(transactions.sparkSession) as scratch:
        pair_totals = scratch.store(
            transactions.groupBy(col("account_id").alias("src"), payee).agg(
                count("*").alias("count"),
                F.sum(col("risk_score").cast("decimal(7,6)")).alias("risk"),
                sum_usd_volume().alias("paid"),
            )
        )
        payments = pair_totals.filter(isnotnull("dst")).select("src", "dst", "paid")
        vertex_activity = pair_totals.select(
            col("src").alias("vertex"), "count", "risk"
        ).unionByName(
            payments.select(col("dst").alias("vertex"), "paid"),
            allowMissingColumns=True,
        )
        mean_risk = F.sum("risk").cast("double") / F.sum("count")
        accounts = materialize(
            vertex_activity.groupBy("vertex").agg(
                coalesce(mean_risk, lit(policy.base_score)).alias("base_risk"),
                decimal_sum("paid").cast("double").alias("received"),
            )
        )
        weight = (col("paid").cast("double") / col("received")).alias("weight")
        receivers = accounts.select(col("vertex").alias("dst"), "received")
        edges = (
            SaltedRows(payments, ["dst"]).join(receivers).select("src", "dst", weight)
        )

        weighted_base_risk = when(col("received") > 0, 1 - damping).otherwise(
            1.0
        ) * col("base_risk")
        vertices = accounts.select(
            "vertex",
            weighted_base_risk.alias("constant"),
            col("base_risk").alias("value"),
        )
        propagated = propagate_values(vertices, edges, damping=damping)
    return accounts.join(propagated, "vertex").select(
        col("vertex").alias("account_id"),
        "base_risk",
        col("value").alias("network_risk"),
    )


def trace_funds(transactions: DataFrame) -> DataFrame:
    """Find accounts reachable from flagged transfers, with the earliest arrival time and minimum hops."""
    payments = transactions.filter(_is_payment()).select(
        col("account_id").alias("src"),
        col("counterparty").alias("dst"),
        col("event_ts").alias("time"),
        "is_flagged",
    )
    reachable = temporal_reachability(payments, starts=col("is_flagged"))
    return reachable.toDF("account_id", "first_reached_at", "min_hops")


def detect_pass_through(
    transactions: DataFrame, min_usd: int = 500, min_percent: int = 80
) -> DataFrame:
    """Find days on which an account received at least ``min_usd`` and sent out a similar amount.

    Outflows are transfers and withdrawals. The smaller of the two totals must be at least
    ``min_percent`` percent of the larger, and the last outflow must be after the first inflow.
    """
    is_outflow = col("transaction_type").isin("TRANSFER", "WITHDRAWAL")
    parties = array("account_id", when(_is_payment(), col("counterparty")))
    legs = transactions.filter(is_outflow).select(
        "processing_date",
        "event_ts",
        "amount_usd",
        posexplode(parties).alias("leg", "party"),
    )
    is_incoming = col("leg") == 1
    total_cols = "received_usd", "sent_usd"
    pass_through_days = (
        legs.filter(isnotnull("party"))
        .groupBy(col("party").alias("account_id"), "processing_date")
        .agg(
            sum_usd_volume(is_incoming).alias("received_usd"),
            sum_usd_volume(~is_incoming).alias("sent_usd"),
            F.min(when(is_incoming, col("event_ts"))).alias("first_received_at"),
            F.max(when(~is_incoming, col("event_ts"))).alias("last_sent_at"),
        )
        .filter(col("received_usd") >= min_usd)
        .filter(least(*total_cols) * 100 >= greatest(*total_cols) * min_percent)
        .filter(col("last_sent_at") > col("first_received_at"))
    )
    return cast_decimals_to_double(pass_through_days)


def _is_payment() -> Column:
    is_to_other_account = has_text("counterparty") & (
        col("counterparty") != col("account_id")
    )
    return (col("transaction_type") == "TRANSFER") & is_to_other_account
