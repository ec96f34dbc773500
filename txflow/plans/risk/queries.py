"""Queries for fraud detection and review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txflow.analytics import accounts, networks, reviews, signals
from txflow.operators.transactions import (
    deduplicate_transactions,
    get_labelled_transactions,
    get_valid_records,
)
from txflow.sources.inputs import Inputs


def account_velocity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time account velocity features per transaction, for a feature store."""
    return accounts.velocity_features(
        deduplicate_transactions(Inputs(spark, data_dir).records)
    )


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect purchases charged again within a minute under a different transaction ID."""
    return signals.detect_duplicate_charges(
        deduplicate_transactions(Inputs(spark, data_dir).records)
    )


def region_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect accounts used in two regions within 30 minutes, which may indicate a stolen card."""
    return signals.detect_region_changes(
        deduplicate_transactions(Inputs(spark, data_dir).records)
    )


def threshold_splitting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect structuring: large sums split into same-day transactions just below the top risk tier."""
    return signals.detect_structuring(
        deduplicate_transactions(Inputs(spark, data_dir).records)
    )


def account_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect transactions with unusually high amounts for their account."""
    return signals.detect_amount_outliers(
        deduplicate_transactions(Inputs(spark, data_dir).records)
    )


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the high-risk transactions pending review in each region."""
    inputs = Inputs(spark, data_dir)
    return reviews.rank_pending_reviews(
        deduplicate_transactions(inputs.records), inputs.reviews
    )


def risk_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall for each risk tier against review outcomes."""
    inputs = Inputs(spark, data_dir)
    return reviews.backtest_rules(
        deduplicate_transactions(inputs.records), inputs.reviews
    )


def review_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute review turnaround time per region and risk tier, for staffing the review queues."""
    inputs = Inputs(spark, data_dir)
    return reviews.compute_review_turnaround(
        deduplicate_transactions(inputs.records), inputs.reviews
    )


def merchant_fraud_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confirmed fraud rates per merchant to identify compromised merchants."""
    inputs = Inputs(spark, data_dir)
    return reviews.compute_fraud_rates(
        get_labelled_transactions(inputs.records, inputs.reviews)
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic, weighted stratified sample of 20 transactions per region and risk tier."""
    return reviews.stratified_sample(
        deduplicate_transactions(Inputs(spark, data_dir).records)
    )


def shared_device_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by shared devices to identify potential fraud rings."""
    return networks.group_accounts_by_device(
        get_valid_records(Inputs(spark, data_dir).records)
    )


def flag_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account by propagating risk along its incoming transfers."""
    records = Inputs(spark, data_dir).records
    return networks.network_risk(deduplicate_transactions(records, ["counterparty"]))


def flagged_funds_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace funds from flagged transfers to every account they could have reached, with arrival times."""
    records = Inputs(spark, data_dir).records
    return networks.trace_funds(deduplicate_transactions(records, ["counterparty"]))


def pass_through_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect potential money mules: accounts whose same-day outflow roughly matches their inflow."""
    records = Inputs(spark, data_dir).records
    return networks.detect_pass_through(
        deduplicate_transactions(records, ["counterparty"])
    )
