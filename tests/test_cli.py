"""End-to-end CLI tests using file-backed topics instead of a Kafka broker."""

from __future__ import annotations

import inspect
import json
import os
from contextlib import nullcontext
from pathlib import Path
from unittest.mock import patch

import pytest

from tests.building import NOON, make_message, record, write_table
from txflow import cli, commands, schemas
from txflow.plans.catalog import QUERIES
from txflow.streaming.job import Job


@pytest.fixture
def txflow(spark, tmp_path, monkeypatch, capsys):
    """Provide a CLI runner that uses the test Spark session and returns stdout lines."""
    monkeypatch.setattr(cli, "start_session", lambda master: nullcontext(spark))
    for name in ("TOPIC_DIR", "OUTPUT_DIR", "CHECKPOINT_DIR"):
        monkeypatch.setenv(name, str(tmp_path / name.lower()))
    monkeypatch.setenv("KAFKA_TOPIC_RAW", "payments")
    monkeypatch.setenv("STARTING_OFFSETS", "earliest")

    def run(*arguments: object) -> list[str]:
        cli.main([str(argument) for argument in arguments])
        return capsys.readouterr().out.splitlines()

    return run


@pytest.fixture
def table(tmp_path) -> str:
    rows = [
        record("a"),
        record("a"),
        record("miscased", currency="eur"),
        record(amount=-1.0),
    ]
    return write_table(tmp_path / "records.parquet", rows, schemas.RECORD_SCHEMA)


def field(name: str, lines: list[str]) -> list:
    return sorted(json.loads(line)[name] for line in lines)


def test_publish_stream_redrive_and_compact_end_to_end(txflow, spark, table, tmp_path):
    assert txflow("publish", table) == ["published 4 messages to payments"]
    txflow("stream", "--once")
    dead_letters = txflow("read", "--letters")
    assert field("dq_reason", dead_letters) == [
        "AMOUNT_OUT_OF_RANGE",
        "INVALID_CURRENCY",
    ]

    assert txflow("redrive") == ["replayed 1 records to payments"]
    assert field("missing_count", txflow("audit")) == [1]
    assert "miscased" in "".join(
        txflow("stream", "--once", "--preview", "--outputs", "enriched")
    )
    assert field("missing_count", txflow("audit")) == [0]

    assert txflow("compact", "--days", "2025-04-01") == [
        "the compacted table has 0 files fewer"
    ]
    assert txflow("compact") == ["the compacted table has 1 files fewer"]
    txflow("rewrite-day", "2025-03-31")
    compacted = tmp_path / "output_dir" / "compacted"
    assert spark.read.parquet(str(compacted)).count() == 2
    obsolete_files = (
        Path(path).rglob("*.parquet") for path in txflow("obsolete-files", compacted)
    )
    assert sum(len(list(files)) for files in obsolete_files) == 1


def test_compacts_live_detail_table_in_place(txflow, spark, table, tmp_path):
    for reduction in (0, 1):
        txflow("publish", table)
        txflow("stream", "--once", "--outputs", "live_detail")
        assert txflow("compact", "--live") == [
            f"the compacted table has {reduction} files fewer"
        ]
    detail_df = spark.read.parquet(str(tmp_path / "output_dir" / "live_detail"))
    assert (detail_df.count(), len(detail_df.inputFiles())) == (4, 1)


def test_fold_makes_merged_output_readable_as_plain_parquet(
    txflow, spark, table, tmp_path
):
    for _ in range(2):
        txflow("publish", table)
        txflow("stream", "--once", "--outputs", "account_profiles")
    txflow("fold", "account_profiles")
    profiles_df = spark.read.parquet(str(tmp_path / "output_dir" / "account_profiles"))
    assert [row.tx_count for row in profiles_df.collect()] == [4]


def test_reads_topic_with_limit_start_offset_and_consumer_group(
    txflow, table, tmp_path
):
    txflow("publish", table, "--topic", "other")
    (first_message,) = txflow("read", "--topic", "other", "--limit", 1)
    partition = json.loads(first_message)["partition"]
    offsets = json.dumps({partition: 1})
    assert field("offset", txflow("read", "--topic", "other", "--start", offsets)) == [
        1,
        2,
        3,
    ]

    commits_dir = tmp_path / "commits"
    commits_dir.mkdir()
    commit = {
        "group_id": "g",
        "partition": partition,
        "next_offset": 3,
        "committed_at": NOON,
    }
    write_table(commits_dir / "first.parquet", [commit], schemas.OFFSET_COMMIT_SCHEMA)
    for lag in (1, 0):
        assert field(
            "messages_read", txflow("resume", commits_dir, "--topic", "other")
        ) == [lag]


def test_follow_prints_each_message_once(txflow, table):
    txflow("publish", table)
    assert field("offset", txflow("follow", "--once")) == [0, 1, 2, 3]
    assert txflow("follow", "--once") == []


def test_follow_stops_at_limit_and_resumes_from_next_offset(txflow, table):
    txflow("publish", table)
    assert txflow("follow", "--start", "latest", "--once") == []
    txflow("publish", table)
    assert field("offset", txflow("follow", "--limit", 1)) == [4]
    assert field("offset", txflow("follow", "--limit", 2)) == [5, 6]
    assert field("offset", txflow("follow", "--once")) == [7]


def test_show_bytes_prints_undecodable_values_as_hex(txflow, tmp_path):
    topic_dir = tmp_path / "topic_dir" / "payments"
    topic_dir.mkdir(parents=True)
    # The payload is deliberately invalid UTF-8.
    write_table(
        topic_dir / "log.parquet", [make_message(b"\xff\x00")], schemas.MESSAGE_SCHEMA
    )
    for command in (["read"], ["follow", "--once"]):
        assert field("value_hex", txflow(*command, "--show-bytes")) == ["FF00"]
    assert "value_hex" not in txflow("read")[0]


def test_backfill_reports_loaded_and_quarantined_counts(txflow, table, tmp_path):
    assert txflow("backfill", table, tmp_path / "history") == [
        "loaded 2 records and quarantined 2"
    ]


def test_model_and_fx_quotes_enable_optional_outputs(txflow, spark, table, tmp_path):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    model_path = tmp_path / "model"
    assert (
        "fraud_score"
        in txflow("train", data_dir, model_path, "--before", "2025-03-28")[0]
    )
    txflow("publish", table)
    input_args = "--model", model_path, "--quotes", f"{data_dir}/fx_quotes.parquet"
    txflow("stream", "--once", *input_args, "--outputs", "fraud_scores", "converted")
    for output in ("fraud_scores", "converted"):
        assert spark.read.parquet(str(tmp_path / "output_dir" / output)).count() == 2


def test_rejects_output_without_required_input(txflow):
    with pytest.raises(SystemExit, match="--model"):
        txflow("stream", "--outputs", "fraud_scores")


def test_interrupted_command_exits_with_code_130(txflow):
    with patch.object(Job, "run", side_effect=KeyboardInterrupt), pytest.raises(
        SystemExit
    ) as exc_info:
        txflow("stream", "--outputs", "received")
    assert exc_info.value.code == 130


def test_query_prints_or_saves_results(txflow, spark, tmp_path):
    query_args = "query", "topic_head", f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    assert field("message_number", txflow(*query_args, "--limit", 3)) == [1, 2, 3]
    assert txflow(*query_args, "--save", tmp_path / "head") == []
    assert spark.read.parquet(str(tmp_path / "head")).count() == 100


def test_help_lists_every_command():
    usage = cli.build_parser().format_help()
    for name, command in inspect.getmembers(commands, inspect.isfunction):
        if command.__module__ == commands.__name__ and not name.startswith("_"):
            assert name.replace("_", "-") in usage


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    assert set(QUERIES) <= set(capsys.readouterr().out.split())
