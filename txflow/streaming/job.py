"""A streaming job with one input topic and multiple sinks that start and stop together."""

from __future__ import annotations

import time
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from itertools import chain
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from txflow import schemas
from txflow.operators.enrichment import enrich
from txflow.operators.messages import ALL_FIELDS, decode_messages
from txflow.operators.transactions import RULE_FIELDS
from txflow.operators.validation import is_valid, filter_valid
from txflow.policy import DEFAULT_POLICY, Policy
from txflow.session import session_defaults, shuffle_partitions
from txflow.settings import Settings
from txflow.sources.files import Location
from txflow.sources.inputs import DEAD_LETTER_TOPIC, ENRICHED_TOPIC
from txflow.sources.scratch import named_folder
from txflow.sources.topics import (
    EARLIEST,
    ParquetTopic,
    Position,
    Topic,
    parse_position,
)
from txflow.streaming.sinks import Sink, create_parquet_sink, get_upstream_sinks

# State grows with accounts and merchants, so store it off-heap unless the session overrides this.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Merge session windows before the shuffle to reduce skew from high-volume accounts.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Both sides of a join read the same topic, so an idle side must not hold back the watermark.
    "spark.sql.streaming.multipleWatermarkPolicy": "max",
}

# Renames on a local disk are already atomic. Without Hadoop's native library, Spark's default
# manager would spawn several processes for each local checkpoint file.
_LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    )
}

_DECODED_SINK_NAME = "decoded"


@dataclass(frozen=True)
class Job:
    """A streaming job's source, output and checkpoint configuration.

    With a ``trigger`` interval, the job runs until it is stopped. Without one, it processes all
    available messages and exits. In both modes it resumes from its checkpoints.

    Streaming queries don't share computation, so each output reads and parses the topic
    independently. With ``decode_once``, a single query writes the parsed messages to the
    ``decoded`` table, and the outputs stream the columns they need from it. The extra copy is
    worthwhile for jobs with many outputs.
    """

    spark: SparkSession
    source: Topic
    dead_letter_topic: Topic
    enriched_topic: Topic
    output_dir: str
    checkpoint_dir: str
    trigger: str | None = None
    start_at: Position = EARLIEST
    policy: Policy = DEFAULT_POLICY
    decode_once: bool = False

    @classmethod
    def from_settings(cls, spark: SparkSession, settings: Settings) -> Job:
        """Create a job from deployment settings, with a checkpoint path stable across restarts."""
        shared_dir = named_folder(spark)
        default_dir = (
            f"{shared_dir}/txflow/stream"
            if shared_dir
            else f"{settings.output_dir}/_checkpoints"
        )
        checkpoint_dir = settings.checkpoint_dir or default_dir
        for path in (settings.output_dir, checkpoint_dir):
            Location(spark, path).require_shared()
        return cls(
            spark,
            source=settings.topic(settings.kafka_topic_raw),
            dead_letter_topic=settings.topic(settings.kafka_topic_dlq),
            enriched_topic=settings.topic(settings.kafka_topic_enriched),
            output_dir=settings.output_dir,
            checkpoint_dir=checkpoint_dir,
            trigger=settings.trigger_interval,
            start_at=parse_position(settings.starting_offsets),
        )

    @classmethod
    def in_folder(cls, spark: SparkSession, source: Topic, base_dir: str) -> Job:
        """Create a job that drains ``source`` and writes all output and topics under ``base_dir``."""
        dead_letter_topic, enriched_topic = (
            ParquetTopic(name, f"{base_dir}/topics/{name}")
            for name in (DEAD_LETTER_TOPIC, ENRICHED_TOPIC)
        )
        return cls(
            spark,
            source,
            dead_letter_topic,
            enriched_topic,
            base_dir,
            f"{base_dir}/checkpoints",
        )

    def messages(self) -> DataFrame:
        """Return the input topic as a stream."""
        return self.source.stream(self.spark, self._starting_point())

    def decoded(
        self, fields: Collection[str] = ALL_FIELDS, keep_payload: bool = False
    ) -> DataFrame:
        """Stream all messages as typed rows, with ``fields`` plus those required for validation."""
        if not self.decode_once:
            return decode_messages(
                self.messages(), {*RULE_FIELDS, *fields}, keep_payload
            )
        table_dir = Location(self.spark, self.path_of(_DECODED_SINK_NAME))
        table_dir.make_folder()
        schema = (
            schemas.DECODED_WITH_PAYLOAD_SCHEMA
            if keep_payload
            else schemas.DECODED_SCHEMA
        )
        return self.spark.readStream.schema(schema).parquet(table_dir.path)

    def transactions(self, fields: Collection[str] = ALL_FIELDS) -> DataFrame:
        """Return the stream of valid, enriched transactions."""
        return enrich(filter_valid(self.decoded(fields), self.policy), self.policy)

    def path_of(self, table_name: str) -> str:
        """Return the path of an output table."""
        return f"{self.output_dir}/{table_name}"

    def pinned(self, name: str, value_factory: Callable[[], Any]) -> Any:
        """Return a JSON value from the checkpoint, computing and saving it on the first run."""
        value_file = Location(self.spark, f"{self.checkpoint_dir}/{name}.json")
        if not value_file.exists():
            value_file.write_json(value_factory())
        return value_file.read_json()

    def run(self, *sinks: Sink) -> None:
        """Run the sinks concurrently. If one fails, stop the others and raise its error."""
        stages = [
            [self._decoding()] if self.decode_once else [],
            get_upstream_sinks(sinks),
            sinks,
        ]
        if self.trigger:
            with self.started(*chain(*stages)) as queries:
                _await_termination(queries, of=any, poll_seconds=1.0)
            return
        for stage in stages:
            with self.started(*stage) as queries:
                _await_termination(queries, of=all, poll_seconds=0.05)

    @contextmanager
    def started(self, *sinks: Sink) -> Iterator[list[StreamingQuery]]:
        """Start one query per sink, and stop them all when the context exits."""
        with ExitStack() as stack:
            queries = []
            for sink in sinks:
                queries.append(self._start(sink))
                stack.callback(queries[-1].stop)
            yield queries

    def _decoding(self) -> Sink:
        """Create the sink for the ``decoded`` table, keeping raw payloads only for rejected rows."""
        decoded_df = decode_messages(self.messages(), keep_payload=True)
        payload = when(is_valid(self.policy), None).otherwise(col("payload"))
        return create_parquet_sink(
            _DECODED_SINK_NAME,
            decoded_df.withColumn("payload", payload),
            self.path_of(_DECODED_SINK_NAME),
        )

    def _start(self, sink: Sink) -> StreamingQuery:
        checkpoint = f"{self.checkpoint_dir}/{sink.name}"
        is_new_checkpoint = not Location(self.spark, f"{checkpoint}/offsets").exists()
        if (
            is_new_checkpoint
            and sink.log
            and Location(self.spark, sink.log).has_entries()
        ):
            # Spark would silently skip new batches whose IDs are already in the sink's log.
            raise ValueError(f"{sink.log} is from another checkpoint than {checkpoint}")
        writer = sink.writer.option("checkpointLocation", checkpoint).queryName(
            checkpoint
        )
        if self.trigger:
            writer = writer.trigger(processingTime=sink.trigger or self.trigger)
        else:
            writer = writer.trigger(availableNow=True)
        with session_defaults(self.spark, self._defaults()):
            return writer.start()

    def _defaults(self) -> dict[str, str]:
        shuffle_conf = {
            "spark.sql.shuffle.partitions": str(shuffle_partitions(self.spark))
        }
        on_local_disk = (
            Location(self.spark, self.checkpoint_dir).file_system.getScheme() == "file"
        )
        return (
            _STATE_DEFAULTS
            | shuffle_conf
            | (_LOCAL_DISK_DEFAULTS if on_local_disk else {})
        )

    def _starting_point(self) -> Position:
        """Return the first run's starting position, even if that run received no messages."""
        start = self.pinned(
            "start", lambda: self.source.resolve(self.spark, self.start_at)
        )
        if isinstance(start, str):
            return start
        return {int(partition): offset for partition, offset in start.items()}


def _await_termination(
    queries: Sequence[StreamingQuery],
    of: Callable[[list[bool]], bool],
    poll_seconds: float,
) -> None:
    """Wait for any or all of the queries to terminate, raising as soon as one fails."""
    while not of([_has_terminated(query) for query in queries]):
        time.sleep(poll_seconds)


def _has_terminated(query: StreamingQuery) -> bool:
    if query.isActive:
        return False
    query.awaitTermination()
    return True
