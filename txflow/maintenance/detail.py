"""Batch jobs for the detail table: historical backfill and per-day deduplication."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, row_number, struct, when

from txflow import schemas
from txflow.functions.text import has_text
from txflow.operators.enrichment import enrich
from txflow.operators.messages import with_event_time
from txflow.operators.validation import split
from txflow.policy import DEFAULT_POLICY, Policy
from txflow.sources.tables import Table

DETAIL_PARTITIONS = ("processing_date", "region")


class BackfillResult(NamedTuple):
    """The output tables of a backfill. Together they contain every input record."""

    detail: Table
    rejects: Table


def detail_table(spark: SparkSession, path: str) -> Table:
    """Return the table of enriched messages written by the streaming job."""
    return Table(spark, path, schemas.DETAIL_SCHEMA, DETAIL_PARTITIONS)


def backfill(
    records_df: DataFrame, output_dir: str, policy: Policy = DEFAULT_POLICY
) -> BackfillResult:
    """Load historical records into ``enriched`` and ``rejects`` using the streaming job's rules.

    Both tables in ``output_dir`` are overwritten, so reruns are idempotent.
    """
    spark = records_df.sparkSession
    valid_df, rejects_df = split(with_event_time(records_df), policy)
    enriched_df = enrich(valid_df, policy)
    result = BackfillResult(
        Table(spark, f"{output_dir}/enriched", enriched_df.schema, DETAIL_PARTITIONS),
        Table(spark, f"{output_dir}/rejects", rejects_df.schema),
    )
    result.detail.overwrite(result.detail.balanced(enriched_df))
    result.rejects.overwrite(rejects_df)
    return result


def deduplicate_day(table: Table, day: date) -> None:
    """Keep the latest message, in log order, for each transaction id within one event date.

    All rows with an empty id are kept. Other date partitions are neither read nor rewritten.
    """
    table.prepare_for_change()
    partition_dir = f"processing_date={day}"
    if not (table.folder / partition_dir).exists():
        return
    fallback_key = when(~has_text("transaction_id"), struct("partition", "offset"))
    dedup_window = Window.partitionBy("transaction_id", fallback_key)
    # Spark applies the rank limit in each task before the shuffle, so duplicates don't cause skew.
    row_num = row_number().over(dedup_window.orderBy(*map(desc, schemas.LOG_ORDER)))
    deduplicated_df = (
        table.read([partition_dir]).withColumn("age", row_num).filter(col("age") == 1)
    )
    table.swap(table.stage(table.balanced(deduplicated_df)), [partition_dir])
