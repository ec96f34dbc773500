"""Enrich transactions with risk score, USD amount and calendar columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from txflow.functions.times import utc_date, utc_hour
from txflow.operators.frames import lookup
from txflow.policy import DEFAULT_POLICY, Policy


def risk_score(
    amount: Column, is_flagged: Column, policy: Policy = DEFAULT_POLICY
) -> Column:
    """Return the first score that applies: flagged, highest amount tier exceeded, or base."""
    tier_scores = [when(amount > tier.above, tier.score) for tier in policy.risk_tiers]
    return coalesce(
        when(is_flagged, policy.flagged_score), *tier_scores, lit(policy.base_score)
    )


def fixed_usd_rate(currency: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Return USD per currency unit, or 1 if the rate is missing (rejected records only)."""
    return coalesce(lookup(policy.usd_rates, currency), lit(1.0))


def enrich(records: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add ``risk_score``, the unrounded ``amount_usd``, and the UTC day and hour of the event."""
    amount = col("amount")
    return records.withColumns(
        {
            "risk_score": risk_score(amount, col("is_flagged"), policy),
            "amount_usd": amount * fixed_usd_rate(col("currency"), policy),
            "processing_date": utc_date("event_ts"),
            "processing_hour": utc_hour("event_ts"),
        }
    )
