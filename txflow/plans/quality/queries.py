"""Queries for monitoring the data quality of the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txflow.analytics import dead_letters, quality, reconciliation
from txflow.maintenance.redrive import DeadLetterRedriver
from txflow.operators.frames import serialize_metadata
from txflow.operators.transactions import get_valid_messages, get_valid_records
from txflow.sources.inputs import RAW_TOPIC, Inputs
from txflow.sources.scratch import new_scratch_path
from txflow.sources.topics import ParquetTopic

# The `source` value on records that the ledger publishes to the topic.
LEDGER_SENDER = "ledger-export"


def quality_report_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly reject rates and reasons per producer, to help detect bad releases."""
    return quality.summarise_hourly_quality(Inputs(spark, data_dir).messages)


def rule_failure_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count combinations of failed rules, since a rejection reason reports only one failure."""
    return quality.count_failure_combinations(Inputs(spark, data_dir).messages)


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and JSON types observed per schema version, including dropped fields."""
    return quality.detect_schema_drift(Inputs(spark, data_dir).messages)


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the records' string fields and metadata entries before validation."""
    return quality.profile_fields(Inputs(spark, data_dir).records)


def merchant_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map name variants that fragment a merchant's statistics to the most frequent spelling."""
    return quality.find_merchant_name_variants(
        get_valid_records(Inputs(spark, data_dir).records)
    )


def dollar_rules_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the impact of applying limits and risk tiers in USD, not the record's currency."""
    return quality.simulate_usd_limits(Inputs(spark, data_dir).records)


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the topic with the ledger to find missing, unknown or mismatched transactions."""
    inputs = Inputs(spark, data_dir)
    return reconciliation.reconcile_ledger(
        inputs.records, inputs.messages, LEDGER_SENDER
    )


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transactions delivered more than once and the USD volume overcounted as a result."""
    return reconciliation.find_duplicate_deliveries(Inputs(spark, data_dir).messages)


def transaction_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List producers' corrections to transactions, with changed fields, USD impact and timing."""
    transactions_df = get_valid_messages(
        Inputs(spark, data_dir).messages, ["merchant", "region"]
    )
    return reconciliation.find_corrections(transactions_df)


def amount_drift_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each producer's amount drift from its prior week, e.g. after a switch to cents."""
    return quality.compute_amount_drift(
        get_valid_records(Inputs(spark, data_dir).records)
    )


def dead_letter_readback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the DLQ topic into a typed table, flagging unexpected and malformed messages."""
    return serialize_metadata(
        dead_letters.parse_dead_letters(Inputs(spark, data_dir).dead_letters)
    )


def dead_letter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise rejected messages by day, reason and producer."""
    return dead_letters.summarise_dead_letters(Inputs(spark, data_dir).dead_letters)


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redrive dead letters whose codes had only case or whitespace errors; return all outcomes."""
    output_dir = new_scratch_path(spark, "redrive")
    redriver = DeadLetterRedriver(
        spark, output_dir, ParquetTopic(RAW_TOPIC, f"{output_dir}/topics/{RAW_TOPIC}")
    )
    redriver.run(Inputs(spark, data_dir).dead_letters)
    outcome_cols = ["partition", "offset", "outcome", "old_reason", "new_reason"]
    record_cols = [
        "transaction_id",
        "account_id",
        "amount",
        "currency",
        "transaction_type",
    ]
    return redriver.outcomes.read().select(*outcome_cols, *record_cols)
