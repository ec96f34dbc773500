"""A small feed that is as awkward as a real one can be. All of it is made up for the tests.

One account has a third of the rows, one record is copied many times, any field may be null, and
all times are whole minutes, so that ties and exact bounds are the rule and not the exception.
"""

from __future__ import annotations

import json
import math
from datetime import datetime
from pathlib import Path
from random import Random

from tests.building import at_minute, make_message, record, write_table
from txflow import schemas
from txflow.functions.times import MINUTE
from txflow.policy import TRANSACTION_TYPES, USD_RATES

SCHEMAS = {
    "raw_messages": schemas.MESSAGE_SCHEMA,
    "txn_records": schemas.RECORD_SCHEMA,
    "dead_letters": schemas.MESSAGE_SCHEMA,
    "offset_commits": schemas.OFFSET_COMMIT_SCHEMA,
    "review_outcomes": schemas.REVIEW_SCHEMA,
    "fx_quotes": schemas.FX_QUOTE_SCHEMA,
}

_RECORDS = 900
_DAY = 24 * 60
_PEAK_MINUTES = (-6 * _DAY, -5 * _DAY, -_DAY, 0, 0, 235, 700, 715, 900)
_ACCOUNTS = [f"a{index}" for index in range(30)] + ["hot"] * 15
_AMOUNTS = (
    0.01,
    5.0,
    20.0,
    20.0,
    20.0,
    33.33,
    700.0,
    1_000.0,
    9_000.0,
    10_000.0,
    1_000_000.0,
)
_MERCHANTS = ("Café", "Café", "Café", "Café", " CAFÉ ", 'a"b\n', "\U0001f600")

_DIRTY_VALUES = {
    "transaction_id": ("", "t1", "t2"),
    "account_id": ("", "HOT"),
    "merchant": ("", "  ", "～"),
    "amount": (-1.0, 0.0, 1_000_000.01, 1e300, math.nan, math.inf),
    "currency": ("usd", " EUR", "CHF", ""),
    "transaction_type": ("refund ", "GIFT"),
    "region": ("", "AT SEA/AIR", "100%=x", "007"),
    "timestamp": (
        "junk",
        "2025-02-30T00:00:00Z",
        "2025-03-31",
        "2025-03-31 09:00:00-03:00",
    ),
    "is_flagged": (True,),
    "metadata": (
        {},
        {"source": None, "device": ""},
        {"source": "", "note": "x" * 30_000},
    ),
}

# Intentionally malformed message payloads.
_MALFORMED_PAYLOADS = (
    None,
    b"",
    b"\xff\xfe",
    "null",
    "[1]",
    "{}",
    "ping",
    json.dumps(record())[:-3],
)


def write_input_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all six input tables as Parquet. Any missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        write_table(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = Random(seed)
    records = [_random_record(rng, index) for index in range(_RECORDS)]
    records += [row | {"amount": 21.0} for row in records[::20]] + [
        record("flood", 3)
    ] * 300
    records += (
        _make_pass_through_records("mule", 400.0, 2)
        + _make_pass_through_records("saver", 399.99, 2)
        + _make_pass_through_records("hasty", 500.0, 1)
    )
    records.append(dict.fromkeys(schemas.RECORD_SCHEMA.names))
    return {
        "txn_records": records[30:],
        "raw_messages": _random_messages(rng, records[:60] + records[90:]),
        "dead_letters": _random_dead_letters(rng, records[:200]),
        "offset_commits": [_random_commit(rng) for _ in range(40)] * 2,
        "review_outcomes": [_random_review(rng, review_id) for review_id in range(500)],
        "fx_quotes": [_random_quote(rng) for _ in range(60)] * 2,
    }


def make_extreme_value_tables() -> dict[str, list[dict]]:
    """Build an edge-case feed with valid bursts and refunds at extreme dates, and a long region name."""
    tables = make_edge_case_tables(seed=2)
    days = ("1969-12-31", "1970-01-01", "2300-01-01", "9999-12-30")
    rows = [record("far away", region="R/" * 150)]
    for day in days:
        common_fields = {"account_id": f"clock {day}", "timestamp": f"{day}T00:00:00Z"}
        rows += [record(f"{day} {index}", **common_fields) for index in range(5)]
        refund_fields = {
            "transaction_type": "REFUND",
            "metadata": {"refund_of": f"{day} 0"},
        }
        rows.append(record(f"{day} refund", **common_fields, **refund_fields))
    rows.append(record("last", timestamp=f"{days[-1]}T01:00:00Z"))
    tables["txn_records"] += rows
    clients = (
        {"build": 7},
        {"build": "7"},
        {"build": 7.0},
        {"build": 2**63},
        '{"build": 7}',
        [],
    )
    rows += [record("newer", entry_mode=17, client=client) for client in clients]
    tables["raw_messages"] += [
        make_message(row, offset, timestamp=at_minute(1_500))
        for offset, row in enumerate(rows, 70_000)
    ]
    return tables


def _random_record(rng: Random, index: int) -> dict:
    choice = rng.choice
    row = record(
        f"t{index}",
        choice(_PEAK_MINUTES) + 5 * rng.randrange(13) + choice((0, 0, 1)),
        account_id=choice(_ACCOUNTS),
        merchant=choice(_MERCHANTS),
        amount=choice(_AMOUNTS),
        currency=choice([*USD_RATES, *["USD"] * 8]),
        transaction_type=choice([*TRANSACTION_TYPES, "PURCHASE", "PURCHASE"]),
        region=choice(("NORTH", "NORTH", "SOUTH")),
        metadata={
            "source": choice(("till", "ledger-export")),
            "schema_version": choice(("1", "2")),
            "device": choice((f"d{index}",) * 30 + ("shared", "kiosk")),
            "counterparty": choice([*_ACCOUNTS, "", "outsider"]),
            "refund_of": choice((f"t{rng.randrange(_RECORDS)}", "flood", "", None)),
        },
    )
    if row["metadata"]["refund_of"] == "flood" and row["transaction_type"] == "REFUND":
        row["account_id"] = "ann"
    for field, values in _DIRTY_VALUES.items():
        if rng.random() < 0.04:
            row[field] = choice((None, *values))
    return row


def _make_pass_through_records(
    account_id: str, withdrawal_amount: float, minute: int
) -> list[dict]:
    """Build a 500 USD transfer into the account at minute 1 and a single withdrawal from it."""
    transfer_fields = {
        "transaction_type": "TRANSFER",
        "amount": 500.0,
        "metadata": {"counterparty": account_id},
    }
    withdrawal_fields = {
        "transaction_type": "WITHDRAWAL",
        "amount": withdrawal_amount,
        "account_id": account_id,
    }
    return [
        record(f"to {account_id}", 1, **transfer_fields),
        record(f"from {account_id}", minute, **withdrawal_fields),
    ]


def _random_messages(rng: Random, records: list[dict]) -> list[dict]:
    minute_by_timestamp = {
        at_minute(minute).isoformat(): minute for minute in range(1000)
    }

    def sample_log_time(value: object) -> datetime:
        minute = (
            minute_by_timestamp.get(value["timestamp"])
            if isinstance(value, dict)
            else None
        )
        if minute is None:
            return at_minute(rng.choice((0, 240, 720)))
        return at_minute(minute + rng.choice((0, 0, 0, 1, -2, -3, 10, 15, 300)))

    mistyped_records = [
        record("m1", amount="20"),
        record("m2", is_flagged=1, extra=[1], metadata="x"),
    ]
    arrivals = [
        (sample_log_time(value), value)
        for value in [*_MALFORMED_PAYLOADS, *records, *mistyped_records]
    ]
    # Add jitter so log timestamps are only approximately ordered by offset.
    arrivals.sort(key=lambda arrival: arrival[0] + rng.randrange(30) * MINUTE)
    offsets = sorted(rng.sample(range(65_000, 67_000), len(arrivals)))
    return [
        make_message(
            value, offset, partition=rng.choice((0, 0, 0, 1, 5)), timestamp=log_time
        )
        for offset, (log_time, value) in zip(offsets, arrivals)
    ]


def _random_dead_letters(rng: Random, records: list[dict]) -> list[dict]:
    payloads = [
        {name: value for name, value in row.items() if value is not None}
        | {
            "partition": 0,
            "offset": rng.randrange(150),
            "kafka_ts": "2025-03-20T01:02:03.456Z",
        }
        | {"dq_reason": rng.choice(("INVALID_CURRENCY", "MISSING_REQUIRED_FIELD"))}
        for row in [*records, {}, {}]
    ]
    invalid_payloads = [
        *_MALFORMED_PAYLOADS,
        {"partition": 0, "offset": 1.5, "dq_reason": "X"},
        {"partition": 0},
    ]
    return [
        make_message(
            value,
            offset,
            partition=offset % 2,
            timestamp=at_minute(-_DAY * rng.randrange(3)),
        )
        for offset, value in enumerate(payloads + invalid_payloads)
    ]


def _random_commit(rng: Random) -> dict:
    return {
        "group_id": rng.choice(("billing", "alerts", "")),
        "partition": rng.choice((0, 1, 9)),
        "next_offset": rng.choice((0, 99_999, rng.randrange(65_000, 67_000))),
        "committed_at": at_minute(60 * rng.randrange(-2, 30, 3)),
    }


def _random_review(rng: Random, review_id: int) -> dict:
    return {
        "review_id": review_id,
        "transaction_id": f"t{rng.randrange(0, _RECORDS + 50, 2)}",
        "reviewed_at": at_minute(rng.choice((2 * _DAY, 3 * _DAY))),
        "is_fraud": rng.choice((True, False, False, None)),
    }


def _random_quote(rng: Random) -> dict:
    minute = rng.choice(_PEAK_MINUTES) + rng.choice((0, 30))
    return {
        "currency": rng.choice(("EUR", "JPY", "USD", "CHF")),
        "quoted_at": at_minute(minute),
        "usd_rate": rng.choice((1.1, 1.2, 1.3, 0.0, -1.0, None, math.nan, math.inf)),
        "fetched_at": at_minute(minute + rng.choice((0, 0, 5, 800))),
    }
