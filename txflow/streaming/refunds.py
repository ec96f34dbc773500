"""Join refunds to purchases within each micro-batch to minimize stream-stream join state."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, unix_micros, when

from txflow.functions.times import to_micros
from txflow.sources.deliveries import Delivery, foreach_batch_writer
from txflow.sources.files import Location
from txflow.streaming import stateful
from txflow.streaming.job import Job
from txflow.streaming.sinks import Sink

_REFUND_BATCHES_DIR = "refund_batches"


@dataclass(frozen=True)
class RefundRouter:
    """Splits each batch from ``stateful.select_refund_join_candidates`` into two streams.

    ``waiting`` contains the messages that may have a match in another batch. ``settled`` contains
    the pairs joined within a batch, except those where both sides are waiting. The settled pairs
    and the stateful join of ``waiting`` together yield every pair exactly once. A backlog
    therefore needs only a batch join, and just its last few hours go through the state store.
    """

    job: Job
    messages: DataFrame
    within: timedelta = stateful.REFUND_WINDOW

    def sink(self) -> Sink:
        """Create the sink that writes the ``waiting`` and ``settled`` streams."""
        return Sink(
            "refund_triage",
            foreach_batch_writer(self.messages, self._divide),
            self._read_settled,
        )

    def waiting(self) -> DataFrame:
        return self._stream("waiting", like=self.messages)

    def settled(self) -> DataFrame:
        return self._stream(
            "settled", like=stateful.match_refunds_in_batch(self.messages, lit(False))
        )

    def _divide(self, batch_df: DataFrame, delivery: Delivery) -> None:
        """Write a batch's settled pairs and waiting messages idempotently.

        A retry reuses the saved maximum event times and writes only the missing outputs.
        """
        batch_df.persist(StorageLevel.DISK_ONLY)
        try:
            previous_delivery = delivery._replace(number=delivery.number - 1)
            previous_max_ts = (
                self._note(previous_delivery).read_json() if delivery.number else None
            )
            if not self._note(delivery).exists():
                current_max_ts = greatest(
                    F.max(unix_micros("event_ts")), lit(previous_max_ts)
                )
                self._note(delivery).write_json(batch_df.agg(current_max_ts).first()[0])
            needs_state = self._waits(previous_max_ts, self._note(delivery).read_json())
            settled_df = stateful.match_refunds_in_batch(
                batch_df, needs_state, self.within
            )
            for name, df in (
                ("settled", settled_df),
                ("waiting", batch_df.filter(needs_state)),
            ):
                target_dir = self._folder(name) / delivery.label
                if not target_dir.exists():
                    with target_dir.drafted() as staging_dir:
                        df.write.parquet(staging_dir.path)
        finally:
            batch_df.unpersist()

    def _waits(self, previous_max_ts: int | None, current_max_ts: int | None) -> Column:
        """Return whether a match may be in an earlier batch or still arrive within the watermark.

        ``previous_max_ts`` and ``current_max_ts`` are the maximum event times excluding and
        including this batch, in epoch microseconds.
        """
        event_ts = unix_micros("event_ts")
        is_refund = col("transaction_type") == "REFUND"
        earliest_match_ts = when(
            is_refund, event_ts - to_micros(self.within)
        ).otherwise(event_ts)
        latest_match_ts = earliest_match_ts + to_micros(self.within)
        watermark = lit(current_max_ts).cast("long") - to_micros(
            self.job.policy.lateness
        )
        needs_state = (earliest_match_ts <= lit(previous_max_ts)) | (
            latest_match_ts >= watermark
        )
        return coalesce(needs_state, lit(False))

    def _stream(self, name: str, like: DataFrame) -> DataFrame:
        self._folder(name).make_folder()
        reader = self.job.spark.readStream.schema(like.schema)
        return reader.parquet(self._folder(name).path, recursiveFileLookup=True)

    def _read_settled(self) -> DataFrame:
        reader = self.job.spark.read.schema(self.settled().schema)
        return reader.parquet(self._folder("settled").path, recursiveFileLookup=True)

    def _note(self, delivery: Delivery) -> Location:
        return self._folder("newest") / f"{delivery.label}.json"

    def _folder(self, name: str) -> Location:
        return Location(
            self.job.spark, f"{self.job.checkpoint_dir}/{_REFUND_BATCHES_DIR}/{name}"
        )
