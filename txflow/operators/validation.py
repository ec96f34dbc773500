"""Data quality rules and helpers for splitting records into valid and rejected sets."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from txflow.operators.frames import all_of
from txflow.policy import DEFAULT_POLICY, Policy

VALID = "VALID"
INVALID = "INVALID"

# Rejection reasons, in order of precedence.
AMOUNT_OUT_OF_RANGE = "AMOUNT_OUT_OF_RANGE"
INVALID_CURRENCY = "INVALID_CURRENCY"
INVALID_TRANSACTION_TYPE = "INVALID_TRANSACTION_TYPE"
MISSING_REQUIRED_FIELD = "MISSING_REQUIRED_FIELD"

# Record fields checked by the validation rules.
CHECKED_FIELDS = (
    "transaction_id",
    "account_id",
    "amount",
    "currency",
    "transaction_type",
    "timestamp",
)


class ValidationRule(NamedTuple):
    """A predicate on one column, with an optional rejection reason reported when it is false."""

    column: str
    holds: Column
    reason: str | None = None


class ValidationResult(NamedTuple):
    """The valid and rejected records produced by validation."""

    valid: DataFrame
    rejects: DataFrame


def rules(policy: Policy = DEFAULT_POLICY) -> list[ValidationRule]:
    """Return the validation rules. Range and membership checks evaluate to null on null input."""
    is_amount_in_range = col("amount").between(policy.min_amount, policy.max_amount)
    is_known_currency = col("currency").isin(*policy.usd_rates)
    is_known_type = col("transaction_type").isin(*policy.transaction_types)
    return [
        ValidationRule("transaction_id", isnotnull("transaction_id")),
        ValidationRule("account_id", isnotnull("account_id")),
        ValidationRule("amount", is_amount_in_range, AMOUNT_OUT_OF_RANGE),
        ValidationRule("currency", is_known_currency, INVALID_CURRENCY),
        ValidationRule("transaction_type", is_known_type, INVALID_TRANSACTION_TYPE),
        ValidationRule("event_ts", isnotnull("event_ts")),
    ]


def is_valid(policy: Policy = DEFAULT_POLICY) -> Column:
    """Check whether all rules pass; null if the result depends on a missing value."""
    return all_of(rule.holds for rule in rules(policy))


def is_undecided(policy: Policy = DEFAULT_POLICY) -> Column:
    """Check whether validity is null: no rule is false, but a value needed by a rule is missing.

    Such a record is rejected, but filtering on either the rules or their negation would drop it.
    """
    return is_valid(policy).isNull()


def with_dq_status(records: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add ``dq_status`` and ``dq_reason`` (null if valid) to every record."""
    checks = rules(policy)
    passes_all = all_of(rule.holds for rule in checks)
    rule_reasons = [when(~rule.holds, rule.reason) for rule in checks if rule.reason]
    reason = coalesce(*rule_reasons, lit(MISSING_REQUIRED_FIELD))
    return records.withColumns(
        {
            "dq_status": when(passes_all, VALID).otherwise(INVALID),
            "dq_reason": when(passes_all, None).otherwise(reason),
        }
    )


def filter_valid(records: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return valid records with ``dq_status``. The plain AND allows Parquet predicate pushdown."""
    return records.filter(is_valid(policy)).withColumn("dq_status", lit(VALID))


def filter_rejected(
    records: DataFrame, policy: Policy = DEFAULT_POLICY, include_undecided: bool = True
) -> DataFrame:
    """Return rejected records with ``dq_status`` and ``dq_reason``.

    If ``include_undecided`` is false, return only records for which a rule evaluates to false.
    """
    rejected_df = with_dq_status(records, policy).filter(col("dq_status") == INVALID)
    return (
        rejected_df if include_undecided else rejected_df.filter(~is_undecided(policy))
    )


def split(records: DataFrame, policy: Policy = DEFAULT_POLICY) -> ValidationResult:
    """Split records into valid and rejected sets. Every record appears in exactly one."""
    return ValidationResult(
        filter_valid(records, policy), filter_rejected(records, policy)
    )
