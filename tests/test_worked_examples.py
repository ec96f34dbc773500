"""Test reports on small datasets against hand-calculated results at boundary values."""

from __future__ import annotations

import math
from datetime import date

import pytest

from tests.awkward import write_input_tables
from tests.building import at_minute, make_message, plain, record
from tests.comparing import collect_sorted_values
from txflow.plans.catalog import QUERIES

DAY = 24 * 60


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a query on the given tables and collects the named columns."""

    def run_report(query_name: str, columns: str, **tables: list[dict]) -> list:
        return collect_sorted_values(
            QUERIES[query_name](spark, write_input_tables(tmp_path, tables)),
            *columns.split(),
        )

    return run_report


def make_partition_messages(*arrivals: tuple[float, dict]) -> list[dict]:
    """Build one partition's messages from (arrival minute, record) pairs, with sequential offsets."""
    indexed_arrivals = enumerate(arrivals)
    return [
        make_message(value, offset, timestamp=at_minute(minute))
        for offset, (minute, value) in indexed_arrivals
    ]


def make_reviews(*reviews: tuple[str, float, bool | None]) -> list[dict]:
    return [
        {
            "review_id": review_id,
            "transaction_id": txn_id,
            "reviewed_at": at_minute(minute),
            "is_fraud": is_fraud,
        }
        for review_id, (txn_id, minute, is_fraud) in enumerate(reviews)
    ]


def test_consumer_lag_includes_offset_gaps_and_rewinds_and_excludes_hour_end(report):
    def make_offset_commit(next_offset: int, minute: int) -> dict:
        position = {"group_id": "g", "partition": 0, "next_offset": next_offset}
        return position | {"committed_at": at_minute(minute)}

    messages = [
        make_message("", offset, timestamp=at_minute(minute))
        for offset, minute in ((10, 0), (19, 59))
    ]
    messages += [
        make_message("", 29, timestamp=at_minute(60)),
        make_message("", 5, partition=1, timestamp=at_minute(61)),
    ]
    commits = [
        make_offset_commit(12, 30),
        make_offset_commit(15, 30),
        make_offset_commit(3, 60),
    ]
    columns = "as_of total_lag max_lag uncommitted_partitions"
    assert report(
        "consumer_lag", columns, raw_messages=messages, offset_commits=commits
    ) == [
        (plain(60), 5, 5, 0),
        (plain(120), 21, 20, 1),
    ]


def test_refund_audit_accepts_full_refund_and_flags_one_cent_over(report):
    def make_refund_record(
        txn_id: str,
        minute: int,
        amount: float,
        purchase_id: str = "p",
        **overrides: str,
    ) -> dict:
        refund_fields = {
            "transaction_type": "REFUND",
            "metadata": {"refund_of": purchase_id},
        }
        return record(txn_id, minute, amount=amount, **refund_fields, **overrides)

    rows = [
        record("p"),
        make_refund_record("a", 0, 19.9),
        *[make_refund_record("b", 1, 0.1)] * 2,
        make_refund_record("c", 1, 0.01),
    ]
    rows += [
        make_refund_record("d", -1, 1.0),
        make_refund_record("e", 1, 1.0, account_id="bob"),
        make_refund_record("f", 1, 1.0, ""),
    ]
    assert report(
        "refund_audit", "refund_id status refunded_so_far_usd", txn_records=rows
    ) == [
        ("a", "OK", 19.9),
        ("b", "OK", 20.0),
        ("c", "OVER_REFUNDED", 20.01),
        ("d", "NO_PURCHASE", None),
        ("e", "NO_PURCHASE", None),
        ("f", "NO_REFERENCE", None),
    ]


def test_ledger_reconciliation_ignores_duplicates_and_expired_records(report):
    def make_ledger_arrival(txn_id: str, **overrides: object) -> tuple[float, dict]:
        return 0, record(txn_id, metadata={"source": "ledger-export"}, **overrides)

    ledger = [
        record("same"),
        record("amended"),
        record("lost", 0),
        record("expired", -0.01),
    ]
    messages = make_partition_messages(
        *[make_ledger_arrival("same")] * 2,
        make_ledger_arrival("amended"),
        make_ledger_arrival("amended", currency="EUR"),
        make_ledger_arrival("extra"),
        (0, record("lost")),
    )
    columns = "transaction_id status ledger_rows topic_messages"
    assert report(
        "ledger_reconciliation", columns, txn_records=ledger, raw_messages=messages
    ) == [
        ("amended", "AMOUNT_DIFFERS", 1, 2),
        ("extra", "NOT_IN_LEDGER", 0, 1),
        ("lost", "NOT_PUBLISHED", 1, 0),
    ]


def test_window_ending_exactly_at_watermark_is_late(report):
    # The max event time seen is minute 15 from the second period on; the windows end at minutes 5 and 10.
    arrivals = (0, 15), (0.49, -999), (0.5, 4.99), (0.5, 5)
    messages = make_partition_messages(
        *(
            (arrival_minute, record(minute=event_minute))
            for arrival_minute, event_minute in arrivals
        )
    )
    columns = "allowance_minutes late_count late_share affected_windows"
    assert report("watermark_delay_tradeoff", columns, raw_messages=messages) == [
        (1, 2, 0.5, 2),
        (5, 2, 0.5, 2),
        (10, 1, 0.25, 1),
        *((minutes, 0, 0.0, 0) for minutes in (30, 60, 360)),
    ]


def test_velocity_includes_lookback_start_and_excludes_current_timestamp(report):
    rows = [
        record("a", 0),
        record("b", 60),
        record("c", 60, merchant="New"),
        record("d", DAY + 1),
    ]
    columns = (
        "transaction_id count_1h volume_24h_usd seconds_since_previous is_new_merchant"
    )
    assert report("account_velocity_features", columns, txn_records=rows) == [
        ("a", 0, 0.0, None, True),
        ("b", 1, 20.0, 3_600.0, False),
        ("c", 1, 20.0, 3_600.0, True),
        ("d", 0, 40.0, 82_860.0, False),
    ]


def test_event_is_out_of_order_only_after_later_event_from_same_account(report):
    events = (
        record(minute=5),
        record(minute=5),
        record(minute=3),
        record(account_id="bob"),
    )
    columns = "message_count overtaken_count max_step_back_seconds"
    messages = make_partition_messages(*enumerate(events))
    assert report("out_of_order_arrivals", columns, raw_messages=messages) == [
        (4, 1, 120.0)
    ]


def test_correction_is_compared_with_previous_message(report):
    messages = make_partition_messages(
        (0, record()), (1, record()), (3, record(amount=25.0, merchant=None))
    )
    columns = "offset changed_fields change_usd seconds_after"
    actual = report("transaction_corrections", columns, raw_messages=messages)
    assert actual == [(2, "merchant,amount", 5.0, 120.0)]


def test_drift_looks_back_exactly_seven_days(report):
    rows = [
        record(amount=29.99),
        record(minute=7 * DAY, amount=30.0),
        record(minute=15 * DAY),
    ]
    # Two of the nine bins swap their smoothed proportions of 1.5 / 5.5 and 0.5 / 5.5.
    expected_psi = pytest.approx(2 * math.log(3) / 5.5)
    columns = "processing_date baseline_count stability_index"
    assert report("amount_drift_daily", columns, txn_records=rows) == [
        (date(2025, 3, 31), 0, None),
        (date(2025, 4, 7), 1, expected_psi),
        (date(2025, 4, 15), 0, None),
    ]


def test_turnaround_is_measured_to_first_decided_review(report):
    reviews = make_reviews(
        ("a", 1, None), ("a", 2, True), ("a", 9, False), ("b", 10, False)
    )
    tables = {"txn_records": [*map(record, "abc")], "review_outcomes": reviews}
    columns = "decided_count disputed_count p50_seconds p95_seconds"
    assert report("review_turnaround", columns, **tables) == [(2, 1, 120.0, 600.0)]


def test_fraud_rate_lower_bound_matches_wilson_interval_for_one_in_two(report):
    reviews = make_reviews(
        ("a", 1, False), ("a", 2, True), ("b", 1, False), ("b", 2, None)
    )
    tables = {"txn_records": [*map(record, "abc")], "review_outcomes": reviews}
    columns = "labelled_count fraud_usd fraud_rate rate_lower_bound"
    actual = report("merchant_fraud_rates", columns, **tables)
    assert actual == [(2, 20.0, 0.5, pytest.approx(0.0945, abs=1e-4))]


def test_pass_through_requires_at_least_80_percent_sent_after_receipt(report):
    def make_transfer_and_withdrawal(
        account_id: str, received_amount: float, withdrawn_amount: float, minute: int
    ) -> list[dict]:
        transfer_fields = {
            "transaction_type": "TRANSFER",
            "metadata": {"counterparty": account_id},
        }
        withdrawal_fields = {"transaction_type": "WITHDRAWAL", "account_id": account_id}
        return [
            record(f"to {account_id}", amount=received_amount, **transfer_fields),
            record(
                f"from {account_id}",
                minute,
                amount=withdrawn_amount,
                **withdrawal_fields,
            ),
        ]

    rows = make_transfer_and_withdrawal(
        "mule", 500.0, 400.0, 1
    ) + make_transfer_and_withdrawal("saver", 500.0, 399.99, 1)
    rows += make_transfer_and_withdrawal(
        "small", 499.99, 499.99, 1
    ) + make_transfer_and_withdrawal("hasty", 500.0, 500.0, 0)
    actual = report(
        "pass_through_accounts", "account_id received_usd sent_usd", txn_records=rows
    )
    assert actual == [("mule", 500.0, 400.0)]
