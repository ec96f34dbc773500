"""Message topics backed by Kafka or by a Parquet directory."""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    shiftright,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from txflow import schemas
from txflow.operators.frames import lookup, empty_dataframe
from txflow.session import shuffle_partitions
from txflow.sources.deliveries import Delivery, foreach_batch_writer
from txflow.sources.files import Location, unique_name

EARLIEST = "earliest"
LATEST = "latest"

# Starting position of a read: EARLIEST, LATEST, or the next offset to read in each partition.
Position = str | Mapping[int, int]

# Number of offsets that a Parquet topic reserves for each write task.
_OFFSETS_PER_TASK = 10**8

# Producer settings: wait for every replica, retry, and send in batches.
_PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "5",
    "kafka.linger.ms": "10",
    "kafka.batch.size": "65536",
}


def parse_position(text: str) -> Position:
    """Parse ``earliest``, ``latest`` or a JSON object of offsets, such as ``{"0": 512}``."""
    if text in (EARLIEST, LATEST):
        return text
    if not text.lstrip().startswith("{"):
        raise ValueError(
            f"expected {EARLIEST}, {LATEST} or a JSON object of offsets, not {text!r}"
        )
    return {
        int(partition): int(offset) for partition, offset in json.loads(text).items()
    }


def get_end_offsets(messages: DataFrame) -> dict[int, int]:
    """Return the offset after the last message in each non-empty partition."""
    return dict(messages.groupBy("partition").agg(F.max("offset") + 1).collect())


def is_at_or_after_offsets(offsets: Mapping[int, int]) -> Column:
    """Match messages at or after their partition's offset. Unlisted partitions always match."""
    return coalesce(col("offset") >= _lookup_partition_offset(offsets), lit(True))


class Topic(Protocol):
    """A partitioned log that is read as ``schemas.MESSAGE_SCHEMA`` and accepts key/value rows."""

    name: str

    def read(self, spark: SparkSession, start: Position = EARLIEST) -> DataFrame:
        """Read messages from ``start`` to the current end of the topic."""

    def stream(self, spark: SparkSession, start: Position = EARLIEST) -> DataFrame:
        """Stream messages from ``start`` onward."""

    def resolve(self, spark: SparkSession, start: Position) -> Position:
        """Resolve ``start`` to a position that is stable across stream restarts."""

    def publish(self, messages: DataFrame, delivery: Delivery | None = None) -> int:
        """Append messages with at-least-once semantics and return the number written."""

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a streaming writer that appends messages with at-least-once semantics."""


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. Requires Spark's Kafka connector on the classpath.

    ``read_options`` apply to the source only. ``client_options`` (such as security settings)
    apply to both the source and the sink.
    """

    name: str
    bootstrap_servers: str
    read_options: Mapping[str, str] = field(default_factory=dict)
    client_options: Mapping[str, str] = field(default_factory=dict)

    def source_options(self, start: Position) -> dict[str, str]:
        offsets = (
            start if isinstance(start, str) else json.dumps({self.name: dict(start)})
        )
        subscription = {"subscribe": self.name, "startingOffsets": offsets}
        return {**self._connection(), **subscription, **self.read_options}

    def sink_options(self) -> dict[str, str]:
        return {**_PRODUCER_OPTIONS, **self._connection(), "topic": self.name}

    def read(self, spark: SparkSession, start: Position = EARLIEST) -> DataFrame:
        if start == LATEST:
            return empty_dataframe(spark, schemas.MESSAGE_SCHEMA)
        return self._load(spark, spark.read, start)

    def stream(self, spark: SparkSession, start: Position = EARLIEST) -> DataFrame:
        return self._load(spark, spark.readStream, start)

    def resolve(self, spark: SparkSession, start: Position) -> Position:
        """Return ``start`` unchanged, since the connector checkpoints its own starting offsets."""
        return start

    def publish(self, messages: DataFrame, delivery: Delivery | None = None) -> int:
        observation = Observation()
        observed_df = messages.observe(observation, count("*").alias("messages"))
        observed_df.write.format("kafka").options(**self.sink_options()).mode(
            "append"
        ).save()
        return observation.get["messages"]

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        return messages.writeStream.format("kafka").options(**self.sink_options())

    def _load(
        self,
        spark: SparkSession,
        reader: DataFrameReader | DataStreamReader,
        start: Position,
    ) -> DataFrame:
        """Load messages, setting ``minPartitions`` so a skewed partition isn't read by one task."""
        source = reader.format("kafka").option(
            "minPartitions", shuffle_partitions(spark)
        )
        columns = (
            col(f.name).cast(f.dataType).alias(f.name) for f in schemas.MESSAGE_SCHEMA
        )
        return source.options(**self.source_options(start)).load().select(*columns)

    def _connection(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            **self.client_options,
        }


@dataclass(frozen=True)
class ParquetTopic:
    """A Parquet-backed topic, for archives and for running without a broker.

    Each publish atomically creates one subdirectory, and a duplicate ``delivery`` is ignored.
    Offsets increase in publish order but are not contiguous. Supports concurrent readers, but
    only one publisher at a time.
    """

    name: str
    path: str
    partitions: int = 8
    read_options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, start: Position = EARLIEST) -> DataFrame:
        source = spark.read.schema(schemas.MESSAGE_SCHEMA).option(
            "recursiveFileLookup", "true"
        )
        return source.parquet(self.path).filter(self._from(spark, start))

    def stream(self, spark: SparkSession, start: Position = EARLIEST) -> DataFrame:
        source = spark.readStream.schema(schemas.MESSAGE_SCHEMA).option(
            "recursiveFileLookup", "true"
        )
        # File streams require a directory or a glob. Using a glob also supports single-file paths.
        parent, slash, name = self.path.rstrip("/").rpartition("/")
        messages = source.options(**self.read_options).parquet(
            f"{parent}{slash}{{{name}}}"
        )
        return messages.filter(self._from(spark, start))

    def resolve(self, spark: SparkSession, start: Position) -> Position:
        return self._ends(spark) if start == LATEST else start

    def publish(self, messages: DataFrame, delivery: Delivery | None = None) -> int:
        spark = messages.sparkSession
        segment = Location(spark, self.path) / (
            delivery.label if delivery else unique_name()
        )
        if segment.exists():
            return 0
        base_offset = max(self._ends(spark).values(), default=0)
        observation = Observation()
        metrics = count("*").alias("messages"), (F.max("offset") + 1).alias("end")
        with segment.drafted() as temp_dir:
            self._logged(messages, base_offset).observe(
                observation, *metrics
            ).write.parquet(temp_dir.path)
            # Reserve the offsets first, so a crash before the segment commits only leaves a gap.
            self._note(spark, self._count_notes(spark)).write_json(
                observation.get["end"] or base_offset
            )
        return observation.get["messages"]

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        Location(messages.sparkSession, self.path).make_folder()
        return foreach_batch_writer(messages, self.publish)

    def _ends(self, spark: SparkSession) -> dict[int, int]:
        """Return the end offsets from the latest offset file, falling back to a scan."""
        if file_count := self._count_notes(spark):
            return dict.fromkeys(
                range(self.partitions), self._note(spark, file_count - 1).read_json()
            )
        return (
            get_end_offsets(self.read(spark))
            if Location(spark, self.path).has_entries()
            else {}
        )

    def _note(self, spark: SparkSession, index: int) -> Location:
        return Location(spark, f"{self.path}/_ends/{index:09}.json")

    def _count_notes(self, spark: SparkSession) -> int:
        """Count the consecutively numbered offset files by exponential search to avoid a listing."""
        upper_bound = 1
        while self._note(spark, upper_bound - 1).exists():
            upper_bound *= 2
        return bisect_left(
            range(upper_bound), True, key=lambda i: not self._note(spark, i).exists()
        )

    def _from(self, spark: SparkSession, start: Position) -> Column:
        offsets = self.resolve(spark, start)
        return lit(True) if offsets == EARLIEST else is_at_or_after_offsets(offsets)

    def _logged(self, messages: DataFrame, base_offset: int) -> DataFrame:
        """Assign each message a partition and offset. Each task has its own offset range, so no
        count or shuffle is needed, regardless of key skew.
        """
        task_index = shiftright("number", 33)
        row_index = col("number") % 2**33
        overflow_error = raise_error(
            "too many messages in one task; repartition them first"
        )
        offset = when(
            row_index < _OFFSETS_PER_TASK,
            base_offset + task_index * _OFFSETS_PER_TASK + row_index,
        )
        return messages.withColumn("number", monotonically_increasing_id()).select(
            "key",
            "value",
            lit(self.name).alias("topic"),
            pmod(xxhash64(coalesce("key", "value")), self.partitions).alias(
                "partition"
            ),
            offset.otherwise(overflow_error).alias("offset"),
            current_timestamp().alias("timestamp"),
            lit(0).alias("timestamptype"),
        )


def _lookup_partition_offset(offsets: Mapping[int, int]) -> Column:
    return lookup(offsets, col("partition")).cast("long")
