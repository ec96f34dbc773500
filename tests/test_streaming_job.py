"""Test the streaming job across batches, restarts and crashes. Malformed messages are synthetic."""

from __future__ import annotations

import base64
import json
from dataclasses import replace
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit, raise_error

from tests.awkward import write_input_tables
from tests.building import StreamingJobHarness, make_message, plain, record, records
from tests.comparing import collect_sorted_values
from txflow.plans.recovery.queries import stream_job_restart
from txflow.settings import Settings
from txflow.sources.topics import LATEST, ParquetTopic
from txflow.streaming import outputs
from txflow.streaming.handover import bootstrap_from_batch
from txflow.streaming.job import Job
from txflow.streaming.progress import ProgressLogger
from txflow.streaming.sinks import create_parquet_sink


@pytest.fixture
def feed(spark, tmp_path) -> StreamingJobHarness:
    return StreamingJobHarness(spark, tmp_path)


def test_late_message_is_stored_without_updating_closed_windows(feed):
    sinks = enriched_sink, stats_sink = outputs.enriched(
        feed.job
    ), outputs.aggregations(feed.job)
    feed.send(
        record("a", 0), record("b", 5), record("c", 15), record("bad", 999, amount=0.0)
    )
    feed.job.run(*sinks)
    assert collect_sorted_values(stats_sink.read(), "window_start", "tx_count") == [
        (plain(0), 1)
    ]

    feed.send(record("late", 4), record("in time", 5), record("newest", 29))
    feed.job.run(*sinks)
    closed_windows = collect_sorted_values(
        stats_sink.read(), "window_start", "tx_count"
    )
    assert closed_windows == [(plain(0), 1), (plain(5), 2)]
    assert enriched_sink.read().count() == 6
    assert (feed.folder / "enriched/processing_date=2025-03-31/region=NORTH").is_dir()
    assert (feed.folder / "aggregations/window_start=2025-03-31 12%3A05%3A00").is_dir()


def test_pre_epoch_events_are_not_late_in_first_batch(feed):
    stats_sink = outputs.aggregations(feed.job)
    timestamps = ["1900-01-01 00:00:00", "1969-12-31 23:55:00", "1970-01-01 00:00:00"]
    feed.send(record(), *(record(timestamp=ts) for ts in timestamps))
    feed.job.run(stats_sink)
    assert [
        str(start) for start in collect_sorted_values(stats_sink.read(), "window_start")
    ] == timestamps


def test_progress_logger_warns_about_late_messages(feed, caplog):
    stats_sink = outputs.aggregations(feed.job)
    feed.send(record("a", 60))
    feed.job.run(stats_sink)
    feed.send(record("late", 0))
    with feed.job.started(stats_sink) as (query,):
        query.awaitTermination()
        ProgressLogger().onQueryProgress(SimpleNamespace(progress=query.lastProgress))
    assert "aggregations: at least 1 messages came too late" in caplog.text


def test_batch_retry_is_idempotent(feed):
    sinks = enriched_sink, dlq_sink = outputs.enriched(feed.job), outputs.dlq(feed.job)
    feed.send(record("a"), "not json")
    feed.job.run(*sinks)
    for sink in sinks:
        feed.forget_last_commit(sink.name)
    feed.send(record("b"), None)
    feed.job.run(*sinks)
    assert collect_sorted_values(enriched_sink.read(), "offset") == [0, 2]
    assert collect_sorted_values(dlq_sink.read(), "offset") == [1, 3]
    assert feed.job.dead_letter_topic.read(feed.job.spark).count() == 2


def test_initial_latest_offsets_are_persisted_for_empty_topic(feed):
    job = replace(feed.job, start_at=LATEST)
    job.run(outputs.received(job))
    feed.send(record("a"))
    received_sink = outputs.received(job)
    job.run(received_sink)
    assert collect_sorted_values(received_sink.read(), "transaction_id") == ["a"]


def test_future_dated_events_are_quarantined_without_advancing_watermark(feed):
    stats_sink = outputs.guarded_aggregations(feed.job)
    quarantine_sink = outputs.quarantine(feed.job)
    feed.send(
        record("a", 0), record("ahead", 15), record("too far ahead", 15.01), logged=13
    )
    feed.send(record("next year", 525_600), logged=13)
    feed.job.run(stats_sink, quarantine_sink)
    assert collect_sorted_values(stats_sink.read(), "window_start") == [plain(0)]
    assert collect_sorted_values(quarantine_sink.read(), "offset") == [2, 3]


def test_sinks_share_decoded_messages_across_restarts(feed):
    job = replace(feed.job, decode_once=True)
    sinks = enriched_sink, stats_sink = outputs.enriched(job), outputs.aggregations(job)
    for batch in ([record("a", region=""), "not json"], [record("b", 15)]):
        feed.send(*batch)
        job.run(*sinks)
    assert collect_sorted_values(enriched_sink.read(), "offset") == [0, 2]
    assert collect_sorted_values(stats_sink.read(), "window_start", "region") == [
        (plain(0), "")
    ]


@pytest.mark.parametrize("decode_once", [False, True])
def test_dlq_message_can_include_original_payload(feed, decode_once):
    job = replace(feed.job, decode_once=decode_once)
    feed.send(b"\xff" * 100)
    job.run(outputs.dlq(job, keep_payload=True))
    (dlq_message,) = collect_sorted_values(
        job.dead_letter_topic.read(job.spark), "value"
    )
    assert base64.b64decode(json.loads(dlq_message)["payload"]) == b"\xff" * 100


def test_preview_prints_three_untruncated_rows(feed, capsys):
    merchant = "A Very Long Name " * 10
    feed.send(*[record(merchant=merchant)] * 5)
    preview_sink = outputs.preview(feed.job)
    feed.job.run(preview_sink)
    assert capsys.readouterr().out.count(merchant) == 3
    assert preview_sink.trigger == "10 seconds"


def test_sink_failure_stops_all_queries_and_propagates_error(feed):
    job = replace(feed.job, trigger="1 second")
    feed.send(record())
    failing_df = job.messages().select(
        raise_error(lit("disk on fire")).cast("string").alias("x")
    )
    with pytest.raises(StreamingQueryException, match="disk on fire"):
        job.run(
            outputs.received(job),
            create_parquet_sink("doomed", failing_df, job.path_of("doomed")),
        )
    assert not [
        query for query in job.spark.streams.active if job.checkpoint_dir in query.name
    ]


def test_job_defaults_to_30_second_trigger_latest_offsets_and_shared_checkpoint_dir(
    spark,
):
    job = Job.from_settings(spark, Settings.from_environment({}))
    assert (job.trigger, job.start_at) == ("30 seconds", LATEST)
    assert job.checkpoint_dir.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_restart_resumes_without_configured_checkpoint_dir(feed):
    settings = Settings(
        topic_dir=str(feed.folder / "topics"),
        output_dir=str(feed.folder / "tables"),
        starting_offsets="earliest",
    )
    for tx_id in "ab":
        feed.send(record(tx_id))
        with patch("txflow.streaming.job.named_folder", return_value=None):
            job = replace(Job.from_settings(feed.job.spark, settings), trigger=None)
        job.run(outputs.enriched(job))
    assert job.checkpoint_dir == f"{settings.output_dir}/_checkpoints"
    assert collect_sorted_values(outputs.enriched(job).read(), "transaction_id") == [
        "a",
        "b",
    ]


def test_rejects_new_checkpoint_for_existing_output(feed):
    feed.send(record())
    feed.job.run(outputs.enriched(feed.job))
    job = replace(feed.job, checkpoint_dir=str(feed.folder / "elsewhere"))
    with pytest.raises(ValueError, match="another checkpoint"):
        job.run(outputs.enriched(job))


def test_rejects_local_output_dir_on_cluster(spark):
    with patch("txflow.sources.files.is_local", return_value=False):
        with pytest.raises(ValueError, match="local folder"):
            Job.from_settings(spark, Settings())


def test_small_batch_writes_one_file_per_partition_regardless_of_task_count(feed):
    for tx_id in "abcdef":
        feed.send(record(tx_id), record(tx_id, region="SOUTH"))
    feed.job.run(outputs.enriched(feed.job))
    assert len(list((feed.folder / "enriched").rglob("*.parquet"))) == 2


def test_stream_job_restart_reports_duplicate_dlq_messages(spark, tmp_path):
    data_dir = write_input_tables(
        tmp_path, {"raw_messages": [make_message("not json", offset=7)]}
    )
    original_publish = ParquetTopic.publish

    def publish_twice(topic, messages_df, _delivery):
        return original_publish(topic, messages_df) + original_publish(
            topic, messages_df
        )

    with patch.object(ParquetTopic, "publish", publish_twice):
        output_df = stream_job_restart(spark, data_dir)
    assert (
        collect_sorted_values(output_df, "offset", "output", "run_number")
        == [(7, "dlq", 1)] * 2
    )


def test_bootstrap_restart_does_not_duplicate_history_or_messages(spark, feed):
    history_df = records(spark, record("old"), record("both", region=""))
    feed.send(record("both", region=None), record("both", amount=5.0), record("new"))
    feed.job.run(*bootstrap_from_batch(feed.job, history_df))
    feed.forget_last_commit("continued")
    feed.job.run(*bootstrap_from_batch(feed.job, history_df))
    output_df = spark.read.parquet(feed.job.path_of("continued"))
    assert collect_sorted_values(
        output_df.filter("origin = 'history'"), "transaction_id"
    ) == ["both", "old"]
    assert collect_sorted_values(output_df.filter("origin = 'stream'"), "offset") == [
        1,
        2,
    ]
