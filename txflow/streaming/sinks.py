"""Streaming sinks that can be started, restarted and read back."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from txflow.operators.frames import empty_dataframe
from txflow.operators.messages import decode_rows, encode_rows
from txflow.sources.deliveries import Delivery, foreach_batch_writer
from txflow.sources.files import Location
from txflow.sources.tables import FOLDER_OPTIONS, Table
from txflow.sources.topics import Topic


class Sink(NamedTuple):
    """A stream bound to its destination, but not yet started.

    ``name`` identifies its checkpoint, ``read`` returns the rows written so far, and ``trigger``
    overrides the job's trigger interval. ``log`` is its metadata log directory, if it has one.
    ``upstream`` is a sink whose output this one reads, so the two are run together.
    """

    name: str
    writer: DataStreamWriter
    read: Callable[[], DataFrame]
    trigger: str | None = None
    log: str | None = None
    upstream: Sink | None = None


def get_upstream_sinks(sinks: Iterable[Sink]) -> list[Sink]:
    """Return the sinks that the given sinks depend on for input."""
    return [sink.upstream for sink in sinks if sink.upstream]


def create_parquet_sink(
    name: str, df: DataFrame, path: str, partition_by: tuple[str, ...] = ()
) -> Sink:
    """Create a sink that appends to a Parquet table with exactly-once semantics."""
    table = Table(df.sparkSession, path, df.schema, partition_by)
    writer = (
        table.as_stored(df)
        .writeStream.format("parquet")
        .partitionBy(list(partition_by))
    )
    writer = writer.options(path=path, **FOLDER_OPTIONS)
    return Sink(name, writer, table.read, log=f"{path}/_spark_metadata")


def create_topic_sink(name: str, df: DataFrame, topic: Topic) -> Sink:
    """Create an at-least-once sink that publishes decoded messages as JSON keyed by account."""

    def read() -> DataFrame:
        return decode_rows(topic.read(df.sparkSession), df.schema)

    return Sink(name, topic.stream_writer(encode_rows(df)), read)


def deduplicate_by_source_offset(published_df: DataFrame) -> DataFrame:
    """Drop duplicates caused by retries from a topic sink's output, by source partition and offset."""
    dedup_keys = ["partition", "offset"]
    # Duplicates are rare, so partial aggregation before the shuffle would only add a sort.
    return published_df.repartition(*dedup_keys).dropDuplicates(dedup_keys)


def create_foreach_batch_sink(
    name: str,
    df: DataFrame,
    path: str,
    transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    mode: str = "append",
) -> Sink:
    """Create an exactly-once sink that writes each micro-batch to its own Parquet subdirectory.

    ``transform`` is applied before writing. Use this for streams that Spark's file sink does not
    support: those in update mode, and those that end in a batch-only transformation.
    """
    spark = df.sparkSession
    output_dir = Location(spark, path)

    def append_batch(batch_df: DataFrame, delivery: Delivery) -> None:
        target_dir = output_dir / f"delivery={delivery.label}"
        if target_dir.exists():
            # A retried batch must still run: its state is committed only when its rows are consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            with target_dir.drafted() as staging_dir:
                transform(batch_df).write.parquet(staging_dir.path)

    def read() -> DataFrame:
        if output_dir.has_entries():
            return spark.read.parquet(path).drop("delivery")
        return transform(empty_dataframe(spark, df.schema))

    return Sink(name, foreach_batch_writer(df, append_batch).outputMode(mode), read)
