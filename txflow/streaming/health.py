"""Persist the statistics stream's progress metrics to help detect stalls and state growth."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import count, count_if, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from txflow.operators.enrichment import enrich
from txflow.operators.statistics import STATS_KEYS
from txflow.operators.validation import is_valid, filter_valid
from txflow.sources.tables import Table
from txflow.streaming.job import Job
from txflow.streaming.outputs import create_statistics_sink

_LOG_ENTRY_SCHEMA = """delivery_start timestamp, message_count long, reject_count long, watermark_ts timestamp,
    written_groups long, open_groups long, busy_seconds double"""
_NO_WATERMARK = "1970-01-01T00:00:00.000Z"


class HealthLog:
    """A statistics ``sink`` instrumented with input counts, and a ``table`` of its metrics."""

    def __init__(self, job: Job) -> None:
        reject_count = count("*") - count_if(is_valid(job.policy))
        metrics = count("*").alias("messages"), reject_count.alias("rejects")
        valid_df = filter_valid(
            job.decoded(STATS_KEYS).observe("intake", *metrics), job.policy
        )
        self.sink = create_statistics_sink(
            job, "aggregations", enrich(valid_df, job.policy)
        )
        self.table = Table(
            job.spark, job.path_of("health"), StructType.fromDDL(_LOG_ENTRY_SCHEMA)
        )
        self._last_batch = -1

    def record(self, delivery_start: Column, query: StreamingQuery) -> None:
        """Append one log entry summarizing the micro-batches completed since the previous entry."""
        completed = (
            batch for batch in query.recentProgress if "addBatch" in batch.durationMs
        )
        new_batches = [batch for batch in completed if batch.batchId > self._last_batch]
        if not new_batches:
            return
        self._last_batch = new_batches[-1].batchId
        input_counts = [
            counts for batch in new_batches for counts in batch.observedMetrics.values()
        ]
        watermark = new_batches[-1].eventTime["watermark"]
        values = (
            delivery_start,
            sum(counts.messages for counts in input_counts),
            sum(counts.rejects for counts in input_counts),
            None if watermark == _NO_WATERMARK else watermark,
            sum(batch.stateOperators[0].numRowsRemoved for batch in new_batches),
            new_batches[-1].stateOperators[0].numRowsTotal,
            sum(batch.batchDuration for batch in new_batches) / 1000,
        )
        fields = zip(values, self.table.schema)
        columns = (
            lit(value).cast(field.dataType).alias(field.name) for value, field in fields
        )
        self.table.append(self.table.spark.range(1, numPartitions=1).select(*columns))
