"""Queries that build a table from the input, run a maintenance job on it, and return the result."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, count_distinct

from txflow.analytics.volumes import roll_up
from txflow.functions.money import sum_usd_volume
from txflow.functions.times import utc_date
from txflow.maintenance.compaction import compact, parent_folder
from txflow.maintenance.detail import DETAIL_PARTITIONS, detail_table, deduplicate_day
from txflow.maintenance.merges import CompleteStatistics, CurrentTransactions
from txflow.operators.frames import null_safe_join, serialize_metadata
from txflow.operators.statistics import window_totals
from txflow.operators.transactions import get_valid_messages, get_valid_records
from txflow.plans.runs import DELIVERY_PERIOD, create_archive_replay
from txflow.sources.inputs import Inputs
from txflow.sources.scratch import materialize, new_scratch_path
from txflow.sources.tables import Table
from txflow.streaming import outputs
from txflow.streaming.replay import build_log_period_filters


def transaction_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic batch by batch into a table with one current row per transaction.

    The first batch is then merged again to simulate an offset rewind, which must be a no-op.
    """
    table = CurrentTransactions(spark, new_scratch_path(spark, "current_transactions"))
    messages = Inputs(spark, data_dir).messages
    transactions = get_valid_messages(messages, table.fields)
    batch_filters = [*build_log_period_filters(messages, DELIVERY_PERIOD).values()]
    for batch_filter in batch_filters + batch_filters[:1]:
        table.merge(transactions.filter(batch_filter))
    return table.read()


def window_stats_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the topic batch by batch into window statistics that include all late data.

    The last batch is then retried to simulate crash recovery, and must be detected as a duplicate.
    """
    table = CompleteStatistics(spark, new_scratch_path(spark, "complete_statistics"))
    messages = Inputs(spark, data_dir).messages
    transactions = get_valid_messages(messages, table.fields)
    batch_filters = [*build_log_period_filters(messages, DELIVERY_PERIOD).items()]
    for batch_id, batch_filter in batch_filters + batch_filters[-1:]:
        table.merge(transactions.filter(batch_filter), batch_id)
    return table.read()


def detail_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each batch to a detail table, compact it, and return per-partition statistics."""
    detail = detail_table(spark, new_scratch_path(spark, "enriched"))
    messages = Inputs(spark, data_dir).messages
    transactions = get_valid_messages(messages)
    for batch_filter in build_log_period_filters(messages, DELIVERY_PERIOD).values():
        detail.append(transactions.filter(batch_filter))

    file_count = count_distinct("file_path")
    before_df = detail.read(with_origin=True)
    file_counts_before = materialize(
        before_df.groupBy(*DETAIL_PARTITIONS).agg(file_count.alias("files_before"))
    )
    compact(detail)

    after_df = detail.read(with_origin=True)
    stats_after = after_df.groupBy(*DETAIL_PARTITIONS).agg(
        count("*").alias("row_count"),
        sum_usd_volume().cast("double").alias("volume_usd"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
        file_count.alias("files_after"),
    )
    partition_stats = null_safe_join(stats_after, file_counts_before, DETAIL_PARTITIONS)
    return partition_stats.select(
        *stats_after.columns[:-1], "files_before", "files_after"
    )


def stream_compaction_under_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream into the detail table, compacting it in the background as later batches arrive.

    After a final compaction, return each row with the file count of its partition directory.
    """
    replay = create_archive_replay(spark, data_dir, "live_detail")
    sink = outputs.live_detail(replay.job)
    detail = detail_table(spark, replay.job.path_of(sink.name))
    compaction_futures = []
    with ThreadPoolExecutor(1) as pool:

        def submit_compaction_if_idle(*_: object) -> None:
            if all(future.done() for future in compaction_futures):
                compaction_futures.append(pool.submit(compact, detail, live=True))

        replay.run(sink, after_each=submit_compaction_if_idle)
    for completed_future in compaction_futures:
        completed_future.result()
    compact(detail, live=True)

    detail_df = detail.read(with_origin=True).withColumn(
        "folder", parent_folder("file_path")
    )
    file_counts = detail_df.groupBy("folder").agg(
        count_distinct("file_path").alias("folder_files")
    )
    output_columns = [
        "partition",
        "offset",
        "transaction_id",
        "event_ts",
        *DETAIL_PARTITIONS,
        "metadata",
    ]
    # Broadcast the counts (one per directory). A shuffle would send each directory's rows to one task.
    joined_df = detail_df.join(broadcast(materialize(file_counts)), "folder")
    return serialize_metadata(
        joined_df.select(*output_columns, "risk_score", "amount_usd", "folder_files")
    )


def detail_day_rewrite(
    spark: SparkSession, data_dir: str, day: date = date(2025, 3, 31)
) -> DataFrame:
    """Write the detail table, deduplicate one day's transactions, and return all rows."""
    detail = detail_table(spark, new_scratch_path(spark, "enriched"))
    detail.append(get_valid_messages(Inputs(spark, data_dir).messages))
    deduplicate_day(detail, day)
    output_columns = [
        "partition",
        "offset",
        "transaction_id",
        *DETAIL_PARTITIONS,
        "amount_usd",
    ]
    return detail.read().select(*output_columns)


def stats_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write five-minute statistics to a table and roll them up by hour and day."""
    window_stats = window_totals(get_valid_records(Inputs(spark, data_dir).records))
    window_stats = window_stats.withColumn("window_date", utc_date("window_start"))
    table = Table(
        spark,
        new_scratch_path(spark, "statistics"),
        window_stats.schema,
        ("window_date",),
    )
    table.overwrite(table.balanced(window_stats))
    return roll_up(table.read())
