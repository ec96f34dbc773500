"""Replay an archived topic in parts to simulate how a job behaves as messages arrive."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, timestamp_micros

from txflow.functions.times import to_micros, period_index
from txflow.sources.deliveries import Delivery
from txflow.sources.files import Location
from txflow.sources.inputs import RAW_TOPIC
from txflow.sources.topics import ParquetTopic, get_end_offsets, is_at_or_after_offsets
from txflow.streaming.job import Job
from txflow.streaming.sinks import Sink, get_upstream_sinks


class Replay:
    """Feeds an archive, part by part, into the initially empty topic of a job under ``folder``.

    ``part`` assigns a part number to each message. The archive is split in a single pass.
    """

    def __init__(self, archive: DataFrame, part: Column, folder: str) -> None:
        spark = archive.sparkSession
        self._waiting = Location(spark, f"{folder}/waiting")
        self._topic = Location(spark, f"{folder}/topics/{RAW_TOPIC}")
        self._topic.make_folder()
        archive.withColumn("part", part).write.partitionBy("part").parquet(
            self._waiting.path
        )
        self.parts = sorted(
            int(name.removeprefix("part=")) for name in self._waiting.names()
        )
        self.job = Job.in_folder(
            spark, ParquetTopic(RAW_TOPIC, self._topic.path), folder
        )

    @classmethod
    def by_period(cls, archive: DataFrame, period: timedelta, folder: str) -> Replay:
        """Create a replay with one part per ``period``, based on the Kafka timestamp."""
        return cls(archive, period_index("timestamp", period), folder)

    @classmethod
    def split_at(cls, archive: DataFrame, cutoff: datetime, folder: str) -> Replay:
        """Create a two-part replay split at ``cutoff``.

        Part 0 covers each partition up to its last offset logged before ``cutoff``; part 1 is the
        rest. Kafka timestamps need not increase with the offset, so splitting by timestamp alone
        would not give contiguous offset ranges.
        """
        end_offsets = get_end_offsets(archive.filter(col("timestamp") < cutoff))
        return cls(archive, is_at_or_after_offsets(end_offsets).cast("int"), folder)

    def deliver(self, part: int) -> None:
        """Add a part's messages to the topic, all at once."""
        if part in self.parts:
            (self._waiting / f"part={part}").move_to(self._topic / f"part-{part}")

    def run(
        self, *sinks: Sink, after_each: Callable[..., object] = lambda *_: None
    ) -> None:
        """Run the sinks, delivering each part once the previous one has been processed.

        ``after_each`` is called after each part with the part number and the running queries.
        """
        upstream_sinks = get_upstream_sinks(sinks)
        all_sinks = [sink._replace(trigger=None) for sink in (*upstream_sinks, *sinks)]
        with replace(self.job, trigger="0 seconds").started(*all_sinks) as queries:
            for part in self.parts:
                self.deliver(part)
                # Wait twice: a source poll from before the delivery can end the first wait early.
                for query in queries:
                    query.processAllAvailable()
                    query.processAllAvailable()
                after_each(part, *queries[len(upstream_sinks) :])


def build_log_period_filters(
    archive: DataFrame, period: timedelta
) -> dict[Delivery, Column]:
    """Return a ``kafka_ts`` filter on decoded rows for each period in the archive, oldest first.

    Simple range predicates are pushed down to the scan, so each message is decoded only once.
    """
    period_indexes = (
        archive.select(period_index("timestamp", period)).distinct().collect()
    )
    filters = {}
    for (index,) in sorted(period_indexes):
        start, end = (
            timestamp_micros(lit(n * to_micros(period))) for n in (index, index + 1)
        )
        kafka_ts = col("kafka_ts")
        filters[Delivery("log-periods", index)] = (kafka_ts >= start) & (kafka_ts < end)
    return filters
