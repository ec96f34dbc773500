"""Test failure recovery and idempotency of backfills, merges, compaction and redrive."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.building import (
    StreamingJobHarness,
    at_minute,
    make_dataframe,
    messages,
    record,
    records,
    transactions,
)
from tests.comparing import assert_same_rows, collect_rows, collect_sorted_values
from txflow import schemas
from txflow.analytics.reconciliation import reconcile_outputs
from txflow.maintenance import merges
from txflow.maintenance.compaction import CompactionError, compact
from txflow.maintenance.detail import backfill, detail_table, deduplicate_day
from txflow.maintenance.merges import (
    AccountProfiles,
    CompleteStatistics,
    CurrentTransactions,
)
from txflow.maintenance.readers import commit_table, resume_consumer_groups
from txflow.maintenance.redrive import DeadLetterRedriver
from txflow.operators.transactions import get_valid_messages
from txflow.sources.deliveries import Delivery
from txflow.sources.files import Location
from txflow.sources.tables import Table, replaced_folders
from txflow.sources.topics import ParquetTopic
from txflow.streaming import outputs

NEXT_DAY = 24 * 60


def interrupt_method(target_class: type, method: str):
    return patch.object(target_class, method, side_effect=InterruptedError)


def interrupt_after_moves(moves: int):
    original_move_to = Location.move_to
    remaining_moves = iter(range(moves))

    def move_or_fail(source, target):
        if next(remaining_moves, None) is None:
            raise InterruptedError
        original_move_to(source, target)

    return patch.object(Location, "move_to", move_or_fail)


@pytest.fixture
def detail(spark, tmp_path) -> Table:
    """Append twice to three partitions, one needing path escaping and one with an empty region."""
    table = detail_table(spark, str(tmp_path / "detail table"))
    rows = (
        record("a", region="AT SEA/AIR"),
        record("", region=""),
        record("a", NEXT_DAY),
    )
    for start_offset in (0, 3):
        table.append(transactions(spark, *rows, first=start_offset))
    return table


def list_data_files(table: Table, subdir: str = "") -> list[Path]:
    """List the files visible to a plain Parquet reader, relative to the table root."""
    paths = (
        file.relative_to(table.path)
        for file in Path(table.path, subdir).rglob("*.parquet")
    )
    return sorted(file for file in paths if not str(file).startswith("_"))


def read_parquet_values(table: Table, *columns: str) -> list:
    return collect_sorted_values(table.spark.read.parquet(table.path), *columns)


def test_backfill_overwrites_previous_load_for_plain_parquet_readers(spark, tmp_path):
    backfill(
        records(spark, record("old", NEXT_DAY), record("old", amount=0.0)),
        str(tmp_path),
    )
    records_df = records(spark, record("a"), record("a"), record("bad", currency="???"))
    for _ in range(2):
        result = backfill(records_df, str(tmp_path))
        assert read_parquet_values(result.detail, "transaction_id") == ["a", "a"]
        assert read_parquet_values(result.rejects, "dq_reason") == ["INVALID_CURRENCY"]


def test_preserves_regions_that_are_invalid_partition_names(spark, tmp_path):
    regions = sorted(["/" * 80, "/" * 300, "nul\0", "__HIVE_DEFAULT_PARTITION__"])
    table = detail_table(spark, str(tmp_path))
    for _ in range(2):
        table.append(
            transactions(spark, *(record(region=region) for region in regions))
        )
    assert compact(table) == 4
    assert collect_sorted_values(table.read(), "region") == sorted(regions * 2)


def test_compaction_writes_one_file_per_partition_and_preserves_rows(spark, detail):
    rows_before = collect_rows(spark.read.parquet(detail.path))
    assert compact(detail, target_bytes=1) == 0
    assert [compact(detail), compact(detail)] == [3, 0]
    assert (
        len(list_data_files(detail))
        == len({file.parent for file in list_data_files(detail)})
        == 3
    )
    assert_same_rows(collect_rows(spark.read.parquet(detail.path)), rows_before)
    (obsolete_dir,) = replaced_folders(spark, detail.path)
    assert len(list(Path(obsolete_dir).rglob("*.parquet"))) == 6


@pytest.mark.parametrize("live", [False, True])
def test_compaction_rebalances_skewed_files_evenly(spark, tmp_path, live):
    table = detail_table(spark, str(tmp_path))
    single_row_df = transactions(spark, record())
    for row_count in (900, 3, 3, 3, 3):
        table.append(single_row_df.crossJoin(spark.range(row_count)).coalesce(1))
    total_bytes = sum(
        (tmp_path / file).stat().st_size for file in list_data_files(table)
    )
    compact(table, target_bytes=total_bytes // 3 + 1, live=live)
    assert [
        pq.read_metadata(tmp_path / file).num_rows for file in list_data_files(table)
    ] == [304] * 3


def test_compaction_aborts_when_staged_data_differs(detail):
    files_before = list_data_files(detail)
    original_stage = Table.stage

    def stage_corrupted(table, df):
        return original_stage(table, df.withColumn("merchant", lit("changed")))

    with patch.object(Table, "stage", stage_corrupted), pytest.raises(CompactionError):
        compact(detail)
    assert list_data_files(detail) == files_before


@pytest.mark.parametrize("moves", [0, 2, 3, 7])
def test_next_job_completes_interrupted_swap(detail, moves):
    with interrupt_after_moves(moves), pytest.raises(InterruptedError):
        compact(detail)
    assert collect_sorted_values(detail.read(), "offset") == [0, 1, 2, 3, 4, 5]
    compact(detail)
    assert (
        read_parquet_values(detail, "offset") == [0, 1, 2, 3, 4, 5]
        and len(list_data_files(detail)) == 3
    )


def test_compacts_streaming_sink_into_separate_table_while_stream_continues(
    spark, tmp_path
):
    harness = StreamingJobHarness(spark, tmp_path)
    sink = outputs.enriched(harness.job)
    source, target = (
        detail_table(spark, harness.job.path_of(name)) for name in (sink.name, "copy")
    )
    for name in "ab":
        harness.send(record(name))
        harness.job.run(sink)
    with pytest.raises(ValueError, match="a stream writes"):
        compact(source)
    assert compact(source, into=target) == 1
    harness.send(record("c"))
    harness.job.run(sink)
    assert read_parquet_values(source, "transaction_id") == ["a", "b", "c"]
    assert read_parquet_values(target, "transaction_id") == ["a", "b"]


def test_concurrent_batch_survives_live_compaction_and_restart(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path)
    sink = outputs.live_detail(harness.job)
    table = detail_table(spark, harness.job.path_of(sink.name))
    original_exchange = Table.exchange

    def ingest(transaction_id):
        harness.send(record(transaction_id))
        harness.job.run(sink)

    def exchange_after_concurrent_write(self, staged, exchanges):
        with patch.object(Table, "exchange", original_exchange):
            ingest("c")
        original_exchange(self, staged, exchanges)

    ingest("a")
    ingest("b")
    with patch.object(Table, "exchange", exchange_after_concurrent_write):
        assert compact(table, live=True) == 1
    assert (
        read_parquet_values(table, "transaction_id") == ["a", "b", "c"]
        and len(list_data_files(table)) == 2
    )

    assert compact(table, live=True) == 1
    harness.forget_last_commit(sink.name)
    ingest("d")
    assert read_parquet_values(table, "transaction_id") == ["a", "b", "c", "d"]


@pytest.mark.parametrize("moves", [1, 2, 3, 10])
def test_append_succeeds_after_interrupted_live_compaction(spark, detail, moves):
    with interrupt_after_moves(moves), pytest.raises(InterruptedError):
        compact(detail, live=True)
    files_before = list_data_files(detail)
    detail.append_once(
        transactions(spark, record(region="AT SEA/AIR"), first=6), "later"
    )
    assert set(files_before) < set(list_data_files(detail))
    assert collect_sorted_values(detail.read(), "offset") == list(range(7))
    compact(detail, live=True)
    assert (
        read_parquet_values(detail, "offset") == list(range(7))
        and len(list_data_files(detail)) == 3
    )


def test_interrupted_append_resumes_after_first_file_is_compacted(spark, detail):
    df = transactions(
        spark, record(region="AT SEA/AIR"), record("a", NEXT_DAY), first=6
    )
    with interrupt_after_moves(3), pytest.raises(InterruptedError):
        detail.append_once(df, "later")
    assert compact(detail, live=True) == 4
    detail.append_once(df, "later")
    assert read_parquet_values(detail, "offset") == list(range(8))


def test_deduplicate_day_is_idempotent_and_leaves_other_days_unchanged(detail):
    files_before = list_data_files(detail, "processing_date=2025-04-01")
    for _ in range(2):
        deduplicate_day(detail, date(2025, 3, 31))
        assert read_parquet_values(detail, "offset") == [1, 2, 3, 4, 5]
    assert list_data_files(detail, "processing_date=2025-04-01") == files_before


@pytest.mark.parametrize(
    "kind", [CurrentTransactions, CompleteStatistics, AccountProfiles]
)
def test_merge_cost_is_independent_of_table_size(spark, tmp_path, kind):
    def make_rows(count):
        return (record(f"t{n}", 5 * n, account_id=f"a{n}") for n in range(count))

    rows_written = []
    for size in (30, 300):
        target = kind(spark, str(tmp_path / str(size)))
        target.merge(transactions(spark, *make_rows(size)))
        files_before = list_data_files(target.table)
        with patch.object(
            Table, "read", side_effect=AssertionError("stored rows were read")
        ):
            target.merge(transactions(spark, *make_rows(20), first=1_000))
        assert set(files_before) < set(list_data_files(target.table))
        rows_written.append(spark.read.parquet(target.table.path).count() - size)
        assert target.read().count() == size
    assert rows_written == [20, 20]
    target.fold()
    assert spark.read.parquet(target.table.path).count() == 300


def test_merge_applies_tiered_compaction_to_delta_directories(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(merges, "FOLD_WIDTH", 2)
    profiles = AccountProfiles(spark, str(tmp_path))
    df = transactions(spark, record())
    for batch_id in range(1, 6):
        profiles.merge(df, Delivery("feed", batch_id))
        assert len(profiles.table.folder.names()) == batch_id.bit_count()
        assert not profiles.merge(df, Delivery("feed", batch_id))
    assert collect_sorted_values(profiles.read(), "tx_count") == [5]


def test_merge_is_atomic_and_idempotent(spark, tmp_path):
    statistics = CompleteStatistics(spark, str(tmp_path))
    df = transactions(spark, record())
    statistics.merge(df, Delivery("feed", 0))
    with interrupt_method(Location, "move_to"), pytest.raises(InterruptedError):
        statistics.merge(df, Delivery("feed", 1))
    assert collect_sorted_values(statistics.read(), "tx_count") == [1]
    assert [statistics.merge(df, Delivery("feed", n)) for n in (1, 1, 0)] == [
        True,
        False,
        False,
    ]
    assert collect_sorted_values(statistics.read(), "tx_count", "delivery_count") == [
        (2, 2)
    ]


def test_upsert_does_not_overwrite_newer_version(spark, tmp_path):
    current = CurrentTransactions(spark, str(tmp_path))
    current.merge(transactions(spark, record(amount=2.0, merchant=None), first=9))
    current.merge(transactions(spark, record(amount=1.0)))
    assert collect_sorted_values(current.read(), "amount", "merchant") == [(2.0, None)]


def test_caught_up_consumer_group_reads_no_messages(spark, tmp_path):
    commits = commit_table(spark, str(tmp_path))
    messages_df = messages(spark, "a", "bb", None, first=10)
    future_commit = {
        "group_id": "g",
        "partition": 0,
        "next_offset": 11,
        "committed_at": at_minute(10**8),
    }
    history_df = make_dataframe(spark, [future_commit], schemas.OFFSET_COMMIT_SCHEMA)
    columns = ["start_offset", "messages_read", "bytes_read"]
    assert collect_sorted_values(
        resume_consumer_groups(messages_df, commits, history_df), *columns
    ) == [(11, 2, 2)]
    assert collect_sorted_values(
        resume_consumer_groups(messages_df, commits, history_df), *columns
    ) == [(13, 0, 0)]


def test_interrupted_redrive_resumes_without_publishing_duplicates(spark, tmp_path):
    def make_dead_letter(offset, **overrides):
        return record(
            partition=0, offset=offset, dq_reason="INVALID_CURRENCY", **overrides
        )

    dlq_df = messages(
        spark,
        *[make_dead_letter(1, currency=" eur")] * 2,
        make_dead_letter(2, currency="???"),
        "probe",
    )
    target = ParquetTopic("payments", str(tmp_path / "payments"))
    redriver = DeadLetterRedriver(spark, str(tmp_path / "redrive"), target)
    with interrupt_method(ParquetTopic, "publish"), pytest.raises(InterruptedError):
        redriver.run(dlq_df)
    assert [redriver.run(dlq_df), redriver.run(dlq_df)] == [1, 0]
    replayed_df = get_valid_messages(target.read(spark))
    assert collect_sorted_values(replayed_df, "kafka_key", "currency") == [
        ("ann", "EUR")
    ]
    assert collect_sorted_values(redriver.outcomes.read(), "outcome") == [
        "PARKED",
        "REPLAYED",
    ]
    assert collect_sorted_values(redriver.strays.read(), "value") == [b"probe"]


def test_reconciliation_detects_missing_duplicate_and_expired_messages(spark):
    def make_offsets_df(*offsets):
        return make_dataframe(
            spark,
            ({"partition": 0, "offset": n} for n in offsets),
            schemas.ENVELOPE_SCHEMA,
        )

    audit_df = reconcile_outputs(
        make_offsets_df(1, 2, 3, 4, 5),
        make_offsets_df(0, 1, 2, 2, 3),
        make_offsets_df(3, 4, 4),
    )
    assert collect_sorted_values(
        audit_df, "missing_count", "doubled_count", "expired_count"
    ) == [(1, 2, 1)]
