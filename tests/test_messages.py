"""Test message decoding and encoding with synthetic payloads, many deliberately malformed."""

from __future__ import annotations

import json
import math
import time
from datetime import datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col

from tests.building import make_dataframe, make_message, messages, record, records
from tests.comparing import assert_same_rows, collect_rows, collect_sorted_values
from txflow import schemas
from txflow.analytics.quality import detect_schema_drift
from txflow.functions.text import serialize_map
from txflow.operators.messages import (
    decode_messages,
    decode_rows,
    encode_rows,
    first_messages,
    inspect_messages,
    may_contain,
)

NULL_RECORD = dict.fromkeys(schemas.RECORD_SCHEMA.names)

# Maps each payload to its expected non-null fields.
PAYLOAD_CASES = {
    '{"amount": 12, "is_flagged": true}': {"amount": 12.0, "is_flagged": True},
    '{"amount": -1.5e2}': {"amount": -150.0},
    '{"amount": NaN}': {"amount": math.nan},
    '{"amount": "NaN", "is_flagged": 1}': {"amount": math.nan},
    '{"amount": -Infinity, "is_flagged": "true"}': {"amount": -math.inf},
    '{"amount": "Infinity"}': {"amount": math.inf},
    '{"amount": "+INF", "region": "N"}': {"region": "N"},
    '{"amount": "12.5", "region": "N"}': {"region": "N"},
    '{"amount": "", "is_flagged": "", "metadata": "", "region": ""}': {"region": ""},
    '{"amount": {"region": "X"}, "currency": "EUR"}': {"currency": "EUR"},
    '{"metadata": [{"a": 1}], "is_flagged": [true], "region": "N"}': {"region": "N"},
    '{"transaction_id": 17, "merchant": {"a": [1, null]}, "region": true}': {
        "transaction_id": "17",
        "merchant": '{"a":[1,null]}',
        "region": "true",
    },
    '{"Region": "N", "extra": {"region": "S"}, "currency": null}': {},
    '{"region": "N", "region": "S"}': {"region": "S"},
    '{"region": "N", "region": null}': {},
    '{"amount": 1, "amount": "x", "region": "N"}': {"region": "N"},
    '{"amount": "x", "amount": 2}': {"amount": 2.0},
    '{"metadata": {"a": "1", "b": null, "a": 2}}': {
        "metadata": [("b", None), ("a", "2")]
    },
    '{"metadata": {"a": {"b": 1}}}': {"metadata": [("a", '{"b":1}')]},
    ' {"metadata": {}}\n': {"metadata": []},
    '{"merchant": "\\u00e9\\"\\\\", "amount": "x"}': {"merchant": 'é"\\'},
    '{"region": "N", "metadata": {"a": "cut o': {},
    '{"region": "N", "metadata": {"a": "b"}': {},
    '{"amount": "x", "region": "N"': {},
    '[{"region": "N"}]': {},
    '"region"': {},
    "null": {},
    "": {},
    b"\xff\xfe{}": {},
    None: {},
}

TIMESTAMP_CASES = {
    "2025-03-31T10:00:00Z": datetime(2025, 3, 31, 10),
    "2025-03-31 10:00:00": datetime(2025, 3, 31, 10),
    "2025-03-31T23:30:00.123456-05:00": datetime(2025, 4, 1, 4, 30, 0, 123456),
    "2025-03-31T10:00:00.123456789+0530": datetime(2025, 3, 31, 4, 30, 0, 123456),
    "2025-03-31T10:15+01": datetime(2025, 3, 31, 9, 15),
    "2025-03-31T10:15": datetime(2025, 3, 31, 10, 15),
    "2025-03-31T10:15:30.5": datetime(2025, 3, 31, 10, 15, 30, 500000),
    "2025-03-31": datetime(2025, 3, 31),
    "2025-03": datetime(2025, 3, 1),
    "2025": datetime(2025, 1, 1),
    "1969-12-31T23:59:59Z": datetime(1969, 12, 31, 23, 59, 59),
    "2025-02-30T00:00:00Z": None,
    "2025-03-31T25:00:00Z": None,
    "31/03/2025": None,
    "1743415200": None,
    "10:00:00": None,
    "now": None,
    "": None,
    None: None,
}

STATUS_CASES = {
    None: "NULL_VALUE",
    b"\xc3(": "NOT_UTF8",
    **dict.fromkeys(
        ("{}", ' [1, "a"]\n', "null", '"x"', "-1.5e3", "NaN", "[-Infinity]"), "JSON"
    ),
    **dict.fromkeys(("", " ", '{"a": 1', "{'a': 1}", "01"), "NOT_JSON"),
    **dict.fromkeys(("{} x", "1 2", "1, 2", "1]"), "NOT_JSON"),
}


@pytest.fixture(scope="module")
def decoded(spark) -> dict:
    df = (
        decode_messages(messages(spark, *PAYLOAD_CASES))
        .orderBy("offset")
        .select(*NULL_RECORD)
    )
    return dict(zip(PAYLOAD_CASES, collect_rows(df), strict=True))


@pytest.mark.parametrize("payload", PAYLOAD_CASES)
def test_decodes_only_type_compatible_fields(decoded, payload):
    assert_same_rows([decoded[payload]], [NULL_RECORD | PAYLOAD_CASES[payload]])


def test_parses_event_time_as_iso_8601_defaulting_to_utc(spark):
    df = decode_messages(
        messages(spark, *({"timestamp": text} for text in TIMESTAMP_CASES))
    )
    timestamps = (
        event_ts for _, event_ts in collect_sorted_values(df, "offset", "event_ts")
    )
    assert dict(zip(TIMESTAMP_CASES, timestamps)) == TIMESTAMP_CASES


def test_sets_ingest_timestamp_to_processing_time(spark):
    start_time = datetime.now(timezone.utc).replace(tzinfo=None)
    (ingest_ts,) = set(
        collect_sorted_values(
            decode_messages(messages(spark, record(), None)), "ingest_ts"
        )
    )
    assert start_time <= ingest_ts <= datetime.now(timezone.utc).replace(tzinfo=None)


def test_json_status_requires_exactly_one_complete_value(spark):
    statuses = collect_sorted_values(
        inspect_messages(messages(spark, *STATUS_CASES)), "offset", "status"
    )
    assert dict(zip(STATUS_CASES, (status for _, status in statuses))) == STATUS_CASES


def test_may_contain_matches_unicode_escaped_text(spark):
    messages_df = messages(
        spark, '{"a": "till"}', '{"a": "\\u0074ill"}', '{"a": "web"}', None
    )
    assert collect_sorted_values(messages_df.filter(may_contain("till")), "offset") == [
        0,
        1,
    ]


def test_encoding_is_keyed_by_account_omits_nulls_and_keeps_milliseconds(spark):
    input_record = record(merchant=None, timestamp="2025-03-31T12:00:00.123999Z")
    (encoded,) = collect_rows(
        encode_rows(decode_messages(messages(spark, input_record)))
    )
    value = json.loads(encoded["value"])
    assert encoded["key"] == b"ann"
    assert "merchant" not in value
    assert value["event_ts"] == "2025-03-31T12:00:00.123Z"
    assert value["timestamp"] == input_record["timestamp"]


_TEXT = st.none() | st.text()
_RECORDS = st.fixed_dictionaries(
    dict.fromkeys(NULL_RECORD, _TEXT)
    | {
        "amount": st.none() | st.floats(),
        "is_flagged": st.none() | st.booleans(),
        "metadata": st.none() | st.dictionaries(st.text(), _TEXT, max_size=3),
    }
)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(rows=st.lists(_RECORDS, min_size=10, max_size=30))
def test_encode_decode_round_trip_preserves_records(spark, rows):
    records_df = records(spark, *rows)
    decoded_df = decode_rows(encode_rows(records_df), schemas.RECORD_SCHEMA).drop(
        "message_key"
    )
    assert_same_rows(collect_rows(decoded_df), collect_rows(records_df))


def test_serialize_map_sorts_keys_and_distinguishes_null_from_empty(spark):
    maps = (None, {}, {"b": "", "a-": "2", "a": None})
    records_df = records(spark, *(record(metadata=entries) for entries in maps))
    serialized_df = records_df.select(serialize_map("metadata").alias("text"))
    assert collect_sorted_values(serialized_df, "text") == [None, "", "a;a-=2;b="]


def test_schema_drift_reports_json_type_of_last_value_per_key(spark):
    payload = '{"a": 1, "a": "1", "amount": NaN, "b": null, "c": [{"d": 1}], "": false}'
    drift_df = detect_schema_drift(messages(spark, payload, payload[:-1], "[1]"))
    assert collect_sorted_values(
        drift_df, "field_name", "json_type", "in_schema", "message_count"
    ) == [
        ("", "boolean", False, 1),
        ("a", "string", False, 1),
        ("amount", "number", True, 1),
        ("b", "null", False, 1),
        ("c", "array", False, 1),
    ]


@pytest.mark.parametrize(("limit", "count"), [(3, 3), (0, 6), (20_000, 6)])
def test_first_messages_orders_by_offset_then_partition(spark, limit, count):
    positions = [(offset, partition) for offset in (5, 6, 9) for partition in (0, 1)]
    rows = [
        make_message(None, offset, partition=partition)
        for offset, partition in positions[::-1]
    ]
    head_df = first_messages(make_dataframe(spark, rows, schemas.MESSAGE_SCHEMA), limit)
    numbered_df = head_df.select(
        "message_number", array("offset", "partition").alias("position")
    )
    expected = list(enumerate(map(list, positions[:count]), start=1))
    assert collect_sorted_values(numbered_df, "message_number", "position") == expected


def test_first_messages_rejects_negative_limit(spark):
    with pytest.raises(ValueError, match="limit"):
        first_messages(messages(spark), -1)


def test_parses_wide_message_in_subquadratic_time(spark):
    fields = ", ".join(f'"m{i % 40_000}": {i}' for i in range(40_001))
    wide_df = messages(spark, f'{{{fields}, "metadata": {{{fields}}}}}')
    start_time = time.monotonic()
    assert detect_schema_drift(wide_df).count() == 40_001
    assert decode_messages(wide_df).select(col("metadata")["m0"]).first()[0] == "40000"
    assert time.monotonic() - start_time < 30
