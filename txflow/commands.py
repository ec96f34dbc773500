"""CLI command handlers. Each takes a SparkSession, the settings, and command-specific options."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from txflow import schemas
from txflow.analytics.dead_letters import parse_dead_letters
from txflow.analytics.reconciliation import reconcile_outputs
from txflow.maintenance import compaction, detail, merges
from txflow.maintenance.readers import commit_table, resume_consumer_groups
from txflow.maintenance.redrive import DeadLetterRedriver
from txflow.models.fraud import FraudModel, train_and_evaluate
from txflow.operators.messages import encode_rows, first_messages, inspect_messages
from txflow.operators.transactions import get_labelled_transactions
from txflow.plans.catalog import QUERIES
from txflow.settings import Settings
from txflow.sources.files import Location
from txflow.sources.inputs import Inputs, read_table
from txflow.sources.tables import Table, replaced_folders
from txflow.sources.topics import Position
from txflow.streaming import follower, monitors
from txflow.streaming import outputs as main_outputs
from txflow.streaming.handover import bootstrap_from_batch
from txflow.streaming.job import Job
from txflow.streaming.progress import ProgressLogger

# Streaming job outputs, keyed by table or topic name. The key is also the checkpoint name.
OUTPUTS = {
    "enriched": main_outputs.enriched,
    "live_detail": main_outputs.live_detail,
    "aggregations": main_outputs.aggregations,
    "dlq": main_outputs.dlq,
    "enriched_topic": main_outputs.enriched_topic,
    "guarded_aggregations": main_outputs.guarded_aggregations,
    "quarantine": main_outputs.quarantine,
    "received": main_outputs.received,
    "deduplicated": monitors.deduplicated,
    "rolling_stats": monitors.rolling_stats,
    "sessions": monitors.sessions,
    "active_accounts": monitors.active_accounts,
    "velocity_alerts": monitors.velocity_alerts,
    "reject_alerts": monitors.reject_alerts,
    "refund_pairs": monitors.refund_pairs,
    "converted": monitors.converted,
    "fraud_scores": monitors.fraud_scores,
    "account_profiles": monitors.account_profiles,
    "current_transactions": monitors.current_transactions,
    "complete_statistics": monitors.complete_statistics,
}
MAIN_OUTPUTS = ("enriched", "aggregations", "dlq")
MERGED_OUTPUTS = {
    "account_profiles": merges.AccountProfiles,
    "current_transactions": merges.CurrentTransactions,
    "complete_statistics": merges.CompleteStatistics,
}


def stream(
    spark: SparkSession,
    settings: Settings,
    outputs: Sequence[str],
    preview: bool,
    once: bool,
    decode_once: bool,
    keep_payload: bool,
    quotes: str | None,
    model: str | None,
) -> None:
    """Run the streaming job, resuming from its checkpoints.

    By default, writes enriched transactions and finalized five-minute aggregates, and publishes
    rejected records to the dead-letter topic. Exits and reports the error when any output stops.
    """
    if "converted" in outputs and not quotes:
        raise SystemExit("the output 'converted' needs --quotes")
    if "fraud_scores" in outputs and not model:
        raise SystemExit("the output 'fraud_scores' needs --model")
    output_options = {
        "enriched": {"added_fields": settings.added_fields},
        "dlq": {"keep_payload": keep_payload},
        "converted": {
            "read_quotes": lambda: read_table(spark, quotes, schemas.FX_QUOTE_SCHEMA)
        },
        "fraud_scores": {"model": FraudModel.load(model) if model else None},
    }
    job = replace(_build_job(spark, settings, once), decode_once=decode_once)
    sinks = [OUTPUTS[name](job, **output_options.get(name, {})) for name in outputs]
    if preview:
        sinks.append(main_outputs.preview(job))

    progress_logger = ProgressLogger()
    spark.streams.addListener(progress_logger)
    try:
        job.run(*sinks)
    finally:
        spark.streams.removeListener(progress_logger)


def publish(
    spark: SparkSession, settings: Settings, table: str, topic: str | None
) -> None:
    """Publish every record of a table to a topic, as JSON keyed by account."""
    target_topic = settings.topic(topic or settings.kafka_topic_raw)
    count = target_topic.publish(
        encode_rows(read_table(spark, table, schemas.RECORD_SCHEMA))
    )
    print(f"published {count} messages to {target_topic.name}")


def read(
    spark: SparkSession,
    settings: Settings,
    topic: str | None,
    start: Position,
    limit: int,
    letters: bool,
    show_bytes: bool,
    save: str | None,
) -> None:
    """Read a topic in batch mode, flagging messages that can't be decoded."""
    default_topic = settings.kafka_topic_dlq if letters else settings.kafka_topic_raw
    messages_df = settings.topic(topic or default_topic).read(spark, start)
    if limit:
        messages_df = first_messages(messages_df, limit)
    _write_or_print(
        (
            parse_dead_letters(messages_df)
            if letters
            else inspect_messages(messages_df, show_bytes)
        ),
        save,
    )


def follow(
    spark: SparkSession,
    settings: Settings,
    topic: str | None,
    once: bool,
    start: Position | None,
    limit: int,
    show_bytes: bool,
) -> None:
    """Print a topic's messages as they arrive, resuming from this command's checkpoint.

    The start position applies only to the first run.
    """
    source_topic = settings.topic(topic or settings.kafka_topic_raw)
    job = _build_job(spark, settings, once)
    job = replace(
        job,
        source=source_topic,
        checkpoint_dir=f"{job.checkpoint_dir}/follow/{source_topic.name}",
    )
    if start is not None:
        job = replace(job, start_at=start)
    count = follower.follow(
        job, lambda rows: _write_or_print(inspect_messages(rows, show_bytes)), limit
    )
    print(f"consumed {count} messages from {source_topic.name}", file=sys.stderr)


def resume(
    spark: SparkSession, settings: Settings, commits: str, topic: str | None
) -> None:
    """Consume a topic's pending messages for each consumer group and commit the new offsets."""
    messages_df = settings.topic(topic or settings.kafka_topic_raw).read(spark)
    _write_or_print(resume_consumer_groups(messages_df, commit_table(spark, commits)))


def backfill(spark: SparkSession, settings: Settings, table: str, folder: str) -> None:
    """Backfill a detail table using the streaming job's validation and enrichment rules."""
    output_tables = detail.backfill(
        read_table(spark, table, schemas.RECORD_SCHEMA), folder
    )
    loaded_count, rejected_count = (
        output_table.read().count() for output_table in output_tables
    )
    print(f"loaded {loaded_count} records and quarantined {rejected_count}")


def handover(spark: SparkSession, settings: Settings, table: str, once: bool) -> None:
    """Bootstrap a detail table with a one-time historical load, then stream into it."""
    job = _build_job(spark, settings, once)
    job.run(*bootstrap_from_batch(job, read_table(spark, table, schemas.RECORD_SCHEMA)))


def redrive(spark: SparkSession, settings: Settings) -> None:
    """Replay repairable dead letters to the input topic and park the rest."""
    target_topic = settings.topic(settings.kafka_topic_raw)
    Location(spark, settings.output_dir).require_shared()
    dlq_df = settings.topic(settings.kafka_topic_dlq).read(spark)
    count = DeadLetterRedriver(
        spark, f"{settings.output_dir}/redrive", target_topic
    ).run(dlq_df)
    print(f"replayed {count} records to {target_topic.name}")


def audit(spark: SparkSession, settings: Settings) -> None:
    """Check that each input message was either stored exactly once or dead-lettered."""
    messages_df = settings.topic(settings.kafka_topic_raw).read(spark)
    dlq_df = parse_dead_letters(
        settings.topic(settings.kafka_topic_dlq).read(spark)
    ).filter("is_letter")
    _write_or_print(
        reconcile_outputs(
            messages_df, _get_detail_table(spark, settings).read(), dlq_df
        )
    )


def compact(
    spark: SparkSession,
    settings: Settings,
    table: str | None,
    megabytes: int,
    days: Sequence[date] | None,
    live: bool,
) -> None:
    """Compact the small files in a detail table.

    The 'enriched' output can't be modified, so by default its daily partitions are compacted into
    the sibling 'compacted' table. With --live, the 'live_detail' output is compacted in place. The
    stream can keep running in both cases.
    """
    if live:
        table = table or f"{settings.output_dir}/live_detail"
    target = _get_compacted_table(spark, settings, table)
    source, destination = (
        (target, None) if table else (_get_detail_table(spark, settings), target)
    )
    file_reduction = compaction.compact(
        source, megabytes * 2**20, days, destination, live
    )
    print(f"the compacted table has {file_reduction} files fewer")


def rewrite_day(
    spark: SparkSession, settings: Settings, table: str | None, day: date
) -> None:
    """Deduplicate one day's transactions in a detail table ('compacted' by default)."""
    detail.deduplicate_day(_get_compacted_table(spark, settings, table), day)


def fold(spark: SparkSession, settings: Settings, output: str) -> None:
    """Compact a merged output to one row per key. Its stream must be stopped."""
    MERGED_OUTPUTS[output](spark, f"{settings.output_dir}/{output}").fold()


def obsolete_files(spark: SparkSession, settings: Settings, table: str) -> None:
    """List the directories containing files that a table no longer references."""
    for path in replaced_folders(spark, table):
        print(path)


def train(
    spark: SparkSession, settings: Settings, data_dir: str, model: str, before: datetime
) -> None:
    """Train and save a fraud model, and compare its ranking quality with the rules on later data."""
    inputs = Inputs(spark, data_dir)
    evaluation = train_and_evaluate(
        get_labelled_transactions(inputs.records, inputs.reviews), before, model
    )
    for score_name, quality in evaluation.quality.items():
        print(f"ranking quality of {score_name}: {quality}")


def query(
    spark: SparkSession,
    settings: Settings,
    name: str,
    data_dir: str,
    save: str | None,
    **parameters: object,
) -> None:
    """Run a predefined query over a directory of input tables."""
    _write_or_print(QUERIES[name](spark, data_dir, **parameters), save)


def _build_job(spark: SparkSession, settings: Settings, once: bool) -> Job:
    job = Job.from_settings(spark, settings)
    return replace(job, trigger=None) if once else job


def _get_detail_table(spark: SparkSession, settings: Settings) -> Table:
    return detail.detail_table(spark, f"{settings.output_dir}/enriched")


def _get_compacted_table(
    spark: SparkSession, settings: Settings, path: str | None
) -> Table:
    return detail.detail_table(spark, path or f"{settings.output_dir}/compacted")


def _write_or_print(rows: DataFrame, save: str | None = None) -> None:
    """Write Parquet to ``save`` if set; otherwise print JSON lines, one partition at a time."""
    if save:
        rows.write.parquet(save)
        return
    for (line,) in rows.select(
        to_json(struct("*"), {"timeZone": "UTC"})
    ).toLocalIterator():
        print(line)
