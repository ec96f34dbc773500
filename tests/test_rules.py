"""Test validation, enrichment and window statistics on synthetic records with known results."""

from __future__ import annotations

import math
from itertools import product

import pytest

from tests.building import plain, record, records
from tests.comparing import collect_sorted_values
from txflow.operators.enrichment import enrich
from txflow.operators.messages import with_event_time
from txflow.operators.statistics import MEASURES, window_statistics
from txflow.operators.transactions import deduplicate_transactions, get_valid_records
from txflow.operators.validation import filter_rejected, split, with_dq_status
from txflow.policy import Policy, RiskTier

REJECT_REASON_CASES = [
    ({}, None),
    ({"amount": 0.01}, None),
    ({"amount": 1_000_000.0}, None),
    ({"transaction_id": "", "account_id": ""}, None),
    ({"merchant": None, "region": None, "is_flagged": None, "metadata": None}, None),
    ({"amount": 0.009}, "AMOUNT_OUT_OF_RANGE"),
    ({"amount": 1_000_000.01, "currency": "JPY"}, "AMOUNT_OUT_OF_RANGE"),
    ({"amount": math.nan}, "AMOUNT_OUT_OF_RANGE"),
    ({"amount": -5.0, "currency": "???", "account_id": None}, "AMOUNT_OUT_OF_RANGE"),
    ({"currency": "usd", "transaction_type": "GIFT"}, "INVALID_CURRENCY"),
    ({"currency": "USD ", "amount": None}, "INVALID_CURRENCY"),
    ({"transaction_type": "GIFT", "currency": None}, "INVALID_TRANSACTION_TYPE"),
    ({"transaction_id": None}, "MISSING_REQUIRED_FIELD"),
    ({"amount": None}, "MISSING_REQUIRED_FIELD"),
    ({"timestamp": "junk"}, "MISSING_REQUIRED_FIELD"),
]


def test_rejected_record_gets_first_matching_reason(spark):
    df = records(spark, *(record() | overrides for overrides, _ in REJECT_REASON_CASES))
    reasons = [row.dq_reason for row in with_dq_status(with_event_time(df)).collect()]
    assert reasons == [reason for _, reason in REJECT_REASON_CASES]


def test_split_routes_every_error_combination_to_exactly_one_output(spark):
    field_values = {
        "transaction_id": ("t", None),
        "account_id": ("ann", None),
        "amount": (1.0, -1.0, None),
        "currency": ("EUR", "???", None),
        "transaction_type": ("REFUND", "GIFT", None),
        "timestamp": ("2025", "junk", None),
    }
    cases = [
        dict(zip(field_values, case), merchant=str(case))
        for case in product(*field_values.values())
    ]
    valid_df, rejected_df = split(with_event_time(records(spark, *cases)))
    assert collect_sorted_values(valid_df, "merchant") == [cases[0]["merchant"]]
    assert collect_sorted_values(rejected_df, "merchant") == sorted(
        case["merchant"] for case in cases[1:]
    )


def test_filter_rejected_can_exclude_undecided_records(spark):
    df = records(spark, record("undecided", amount=None), record("broken", amount=-1.0))
    rejected_df = filter_rejected(with_event_time(df), include_undecided=False)
    assert collect_sorted_values(rejected_df, "transaction_id") == ["broken"]


def test_risk_thresholds_are_exclusive_ignore_currency_and_are_overridden_by_flag(
    spark,
):
    expected = [
        (None, False, 0.1),
        (5.0, True, 0.9),
        (1_000.0, None, 0.1),
        (1_000.01, False, 0.4),
        (10_000.0, False, 0.4),
        (10_000.01, None, 0.7),
        (50_000.0, True, 0.9),
    ]
    rows = (
        record(amount=amount, is_flagged=flag, currency="JPY")
        for amount, flag, _ in expected
    )
    enriched_df = enrich(with_event_time(records(spark, *rows)))
    assert (
        collect_sorted_values(enriched_df, "amount", "is_flagged", "risk_score")
        == expected
    )


def test_usd_conversion_uses_fixed_rates_and_passes_through_unknown_currencies(spark):
    expected = {"USD": 100, "EUR": 108, "GBP": 127, "JPY": 0.67, "CAD": 74, "AUD": 65}
    expected |= {"eur": 100, None: 100}
    df = records(
        spark, *(record(amount=100.0, currency=currency) for currency in expected)
    )
    converted = collect_sorted_values(
        enrich(with_event_time(df)), "currency", "amount_usd"
    )
    assert dict(converted) == pytest.approx(expected)


def test_processing_date_and_hour_use_utc_event_time(spark):
    timestamps = ("1969-12-31T23:59:59Z", "2025-03-31T23:30:00-05:00")
    enriched_df = get_valid_records(
        records(spark, *(record(timestamp=ts) for ts in timestamps))
    )
    date_hours = collect_sorted_values(
        enriched_df, "processing_date", "processing_hour"
    )
    assert [(str(day), hour) for day, hour in date_hours] == [
        ("1969-12-31", 23),
        ("2025-04-01", 4),
    ]


def test_windows_are_half_open_and_include_refunds_and_duplicates(spark):
    df = records(
        spark,
        *[record("copied", 0, amount=0.1)] * 2,
        record("refund", 4.999, amount=0.1, is_flagged=True),
        record("next", 5, amount=2_000.0, is_flagged=None),
    )
    stats_df = window_statistics(get_valid_records(df.replace("PURCHASE", "REFUND")))
    assert collect_sorted_values(stats_df, "window_start", "window_end", *MEASURES) == [
        (plain(0), plain(5), 3, 0.3, 0.3 / 3, 0.9, 1),
        (plain(5), plain(10), 1, 2_000.0, 2_000.0, 0.4, 0),
    ]


def test_deduplication_keeps_latest_valid_row_and_breaks_ties_by_greatest_value(spark):
    df = records(
        spark,
        record("later", 0, amount=9.0),
        record("later", 1, amount=1.0),
        *(
            record("tied", metadata={"a": a, "device": d})
            for a, d in (("1", "z"), ("2", "y"))
        ),
        record("invalid", amount=0.0),
        record(""),
        record("anonymous", account_id=""),
    )
    deduplicated_df = deduplicate_transactions(df, ["device"])
    expected = [("later", 1.0, None), ("tied", 20.0, "y")]
    assert (
        collect_sorted_values(deduplicated_df, "transaction_id", "amount", "device")
        == expected
    )


def test_policy_configures_amount_limits_currencies_and_risk_tiers(spark):
    policy = Policy(
        max_amount=50, usd_rates={"CHF": 2.0}, risk_tiers=(RiskTier("ODD", 10, 0.5),)
    )
    df = records(
        spark, record(), record(currency="CHF"), record(currency="CHF", amount=51.0)
    )
    assert collect_sorted_values(
        get_valid_records(df, policy), "amount_usd", "risk_score"
    ) == [(40.0, 0.5)]


@pytest.mark.parametrize(
    "settings",
    [
        {"min_amount": 2, "max_amount": 1},
        {"risk_tiers": ()},
        {"risk_tiers": (RiskTier("LOW", 1, 0.2), RiskTier("HIGH", 2, 0.3))},
    ],
)
def test_policy_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        Policy(**settings)
