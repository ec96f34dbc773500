"""Test stateful streaming outputs when related records arrive in separate runs."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from tests.building import StreamingJobHarness, messages, plain, record
from tests.comparing import collect_sorted_values
from txflow.streaming import monitors
from txflow.streaming.replay import Replay


@pytest.fixture(params=[False, True], ids=["own decoding", "shared decoding"])
def feed(request, spark, tmp_path) -> StreamingJobHarness:
    harness = StreamingJobHarness(spark, tmp_path)
    harness.job = replace(harness.job, decode_once=request.param)
    return harness


def make_refund(tx_id: str, minute: float, of: str) -> dict:
    return record(tx_id, minute, transaction_type="REFUND", metadata={"refund_of": of})


def read_state_store(feed: StreamingJobHarness, sink_name: str, **options: object):
    reader = feed.job.spark.read.format("statestore").options(**options)
    return reader.load(f"{feed.job.checkpoint_dir}/{sink_name}")


def test_deduplication_emits_each_id_once_despite_crashes_and_late_duplicates(feed):
    dedup_sink = monitors.deduplicated(feed.job)
    feed.send(record("b", amount=-1.0), record("a"), record("a"), record(""))
    feed.job.run(dedup_sink)
    feed.forget_last_commit(dedup_sink.name)
    feed.send(record("a", 99_999), record("b", -99_999), record(""), logged=99_999)
    feed.job.run(dedup_sink)
    assert collect_sorted_values(dedup_sink.read(), "offset") == [1, 3, 5, 6]


def test_deduplication_emits_id_when_duplicates_were_decoded_in_separate_batches(feed):
    for tx_ids in ("ab", "ac"):
        feed.send(*map(record, tx_ids))
        feed.job.run()
    dedup_sink = monitors.deduplicated(feed.job)
    feed.job.run(dedup_sink)
    assert collect_sorted_values(dedup_sink.read(), "transaction_id") == ["a", "b", "c"]


def test_account_profile_counts_retried_batch_once(feed):
    profiles_sink = monitors.account_profiles(feed.job)
    feed.send(record("newest", 9, region=None), record("b", 1))
    feed.job.run(profiles_sink)
    feed.forget_last_commit(profiles_sink.name)
    feed.send(record("straggler", -600))
    feed.job.run(profiles_sink)
    columns = [
        "tx_count",
        "volume_usd",
        "first_event_ts",
        "last_transaction_id",
        "last_region",
    ]
    assert collect_sorted_values(profiles_sink.read(), *columns) == [
        (3, 60.0, plain(-600), "newest", None)
    ]


def test_out_of_order_message_merges_two_open_sessions(feed):
    sessions_sink = monitors.sessions(feed.job)
    for minutes in ((0, 10), (5, 15.5, 30)):
        feed.send(*(record("t", minute) for minute in minutes))
        feed.job.run(sessions_sink)
    closed_sessions = collect_sorted_values(
        sessions_sink.read(), "session_start", "session_end", "tx_count"
    )
    assert closed_sessions == [(plain(0), plain(15), 3)]


def test_refund_join_matches_in_either_arrival_order_then_evicts_state(feed):
    pairs_sink = monitors.refund_pairs(feed.job)
    feed.send(record("p1", 0), make_refund("early", 3, of="p2"))
    feed.job.run(pairs_sink)
    feed.send(
        record("p2", 2),
        make_refund("just", 360, of="p1"),
        make_refund("too late", 361, of="p1"),
    )
    feed.send(record("p3", 2_000), make_refund("before its purchase", 1_999, of="p3"))
    feed.job.run(pairs_sink)
    assert collect_sorted_values(pairs_sink.read(), "refund_id", "purchase_id") == [
        ("early", "p2"),
        ("just", "p1"),
    ]
    state_df = read_state_store(feed, pairs_sink.name, joinSide="right")
    assert set(collect_sorted_values(state_df, "value.purchase_id")) == {"p3"}


def test_purchases_are_evicted_from_state_when_no_refunds_arrive(feed):
    pairs_sink = monitors.refund_pairs(feed.job)
    feed.send(record("old", 0), record("new", 2_000))
    feed.job.run(pairs_sink)
    state_df = read_state_store(feed, pairs_sink.name, joinSide="right")
    assert set(collect_sorted_values(state_df, "value.purchase_id")) == {"new"}


def test_duplicate_refunds_are_distributed_across_state_keys(spark, tmp_path):
    feed = StreamingJobHarness(spark, tmp_path)
    pairs_sink = monitors.refund_pairs(feed.job)
    feed.send(record("p", 0), *[make_refund("r", 1, of="p")] * 200)
    feed.job.run(pairs_sink)
    assert pairs_sink.read().count() == 200
    rows_per_key = Counter(
        read_state_store(feed, pairs_sink.name, joinSide="left").select("key").collect()
    )
    assert max(rows_per_key.values()) < 130


def test_refund_join_matches_backlog_once_and_stores_only_recent_rows_in_state(feed):
    pairs_sink = monitors.refund_pairs(feed.job)
    hours = range(24)
    purchases = [record(f"p{hour}", 60 * hour) for hour in hours]
    feed.send(
        *purchases,
        *(make_refund(f"r{hour}", 60 * hour + 5, of=f"p{hour}") for hour in hours),
    )
    feed.job.run(pairs_sink)
    initial_state_df = read_state_store(
        feed, pairs_sink.name, joinSide="right", batchId=0
    )
    assert set(collect_sorted_values(initial_state_df, "value.purchase_id")) == {
        f"p{hour}" for hour in hours[17:]
    }

    feed.forget_last_commit(pairs_sink.upstream.name)
    feed.send(
        make_refund("next", 60 * 23, of="p17"),
        record("p23", 60 * 23),
        record("new", 9_999),
    )
    feed.job.run(pairs_sink)
    expected = [
        *((f"r{hour}", f"p{hour}") for hour in hours),
        ("next", "p17"),
        ("r23", "p23"),
    ]
    assert collect_sorted_values(
        pairs_sink.read(), "refund_id", "purchase_id"
    ) == sorted(expected)


def test_state_per_purchase_does_not_grow_with_cluster_size(spark, tmp_path):
    feed = StreamingJobHarness(spark, tmp_path)
    feed.job.pinned("refund_width", lambda: 4_000)
    pairs_sink = monitors.refund_pairs(feed.job)
    feed.send(record("p"))
    feed.job.run(pairs_sink)
    assert read_state_store(feed, pairs_sink.name, joinSide="right").count() == 2


def test_running_stream_matches_refunds_within_and_across_batches(spark, tmp_path):
    first_batch = record("p1", 0), make_refund("r1", 5, of="p1"), record("p2", 900)
    archive_df = messages(spark, *first_batch, make_refund("r2", 905, of="p2"))
    replay = Replay(
        archive_df, (col("offset") >= len(first_batch)).cast("int"), str(tmp_path)
    )
    pairs_sink = monitors.refund_pairs(replay.job)
    replay.run(pairs_sink)
    assert collect_sorted_values(pairs_sink.read(), "refund_id", "purchase_id") == [
        ("r1", "p1"),
        ("r2", "p2"),
    ]


def test_velocity_alerts_ignore_late_messages(feed):
    alerts_sink = monitors.velocity_alerts(feed.job)
    feed.send(record("sets the watermark to minute 3", 13, account_id="bob"))
    feed.job.run(alerts_sink)
    late_minutes = (0.5, 1, 1.5, 2)
    on_time_minutes = [4 + i / 2 for i in range(11)]
    feed.send(
        *(
            record(f"t{minute}", minute)
            for minute in (*late_minutes, *on_time_minutes, 60)
        )
    )
    feed.job.run(alerts_sink)
    assert collect_sorted_values(alerts_sink.read(), "alert_ts", "tx_count") == [
        (plain(6), 5)
    ]


def test_velocity_alerts_track_burst_across_runs_then_evict_account_state(feed):
    alerts_sink = monitors.velocity_alerts(feed.job)
    burst = [record(f"t{minute}", minute) for minute in range(7, 14)]
    feed.send(*burst[:4])
    feed.job.run(alerts_sink)
    feed.send(*burst[2:], record("other", 21, account_id="bob"))
    feed.job.run(alerts_sink)
    assert collect_sorted_values(
        alerts_sink.read(), "account_id", "alert_ts", "tx_count"
    ) == [("ann", plain(11), 5)]

    feed.send(record("much later", 500, account_id="cy"))
    feed.job.run(alerts_sink)
    assert alerts_sink.read().count() == 1
    assert collect_sorted_values(
        read_state_store(feed, alerts_sink.name), "value.groupState.accounts"
    ) == [["cy"]]
