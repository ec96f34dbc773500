"""Queries for finance, merchant operations and dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txflow.analytics import accounts, merchants, rates, volumes
from txflow.operators.transactions import (
    deduplicate_transactions,
    get_valid_messages,
    get_valid_records,
)
from txflow.sources.inputs import Inputs
from txflow.sources.scratch import new_scratch_path
from txflow.sources.tables import Table


def daily_region_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise daily transactions, accounts, volume and risk per region, with a day-over-day comparison."""
    return volumes.summarise_daily_regions(
        get_valid_records(Inputs(spark, data_dir).records)
    )


def volume_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, risk and accounts by region, currency and type, with all subtotals."""
    return volumes.cube(get_valid_records(Inputs(spark, data_dir).records))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate USD amount quantiles per currency and type, for setting risk tiers."""
    return volumes.estimate_amount_quantiles(
        get_valid_records(Inputs(spark, data_dir).records)
    )


def fx_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate daily volume per currency at point-in-time FX rates, alongside the fixed-rate volume."""
    inputs = Inputs(spark, data_dir)
    return rates.restate_volumes(get_valid_records(inputs.records), inputs.quotes)


def merchant_net_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute purchases net of refunds per merchant and day from deduplicated transactions."""
    return merchants.compute_net_settlement(
        deduplicate_transactions(Inputs(spark, data_dir).records)
    )


def top_merchants_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three merchants by purchase volume for each region and hour."""
    return merchants.rank_hourly_top_merchants(
        get_valid_records(Inputs(spark, data_dir).records)
    )


def merchant_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of an hour or more in each merchant's messages."""
    return merchants.find_activity_gaps(
        get_valid_messages(Inputs(spark, data_dir).messages, ["merchant"])
    )


def merchant_traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect five-minute windows in which a merchant's traffic spikes relative to the previous hour."""
    messages = Inputs(spark, data_dir).messages
    log_start = messages.agg(F.min("timestamp")).scalar()
    return merchants.detect_traffic_spikes(
        get_valid_messages(messages, ["merchant"]), log_start
    )


def approx_merchant_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store account sketches per merchant and day, and estimate daily and overall distinct accounts."""
    sketches = merchants.build_daily_account_sketches(
        get_valid_records(Inputs(spark, data_dir).records)
    )
    table = Table(spark, new_scratch_path(spark, "account_sketches"), sketches.schema)
    table.overwrite(sketches)
    return merchants.estimate_distinct_accounts(table.read())


def account_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build account statements with each transaction's signed USD amount and the running net flow."""
    return accounts.build_account_statements(
        deduplicate_transactions(Inputs(spark, data_dir).records)
    )


def refund_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match refunds to purchases, flagging orphan refunds and over-refunded purchases."""
    records = Inputs(spark, data_dir).records
    return accounts.audit_refunds(deduplicate_transactions(records, ["refund_of"]))
