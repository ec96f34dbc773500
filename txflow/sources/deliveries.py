"""Batch identifiers that let sinks detect retries and write idempotently."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter


class Delivery(NamedTuple):
    """Identifier for batch ``number`` of a ``feed``. Each feed emits batches in ascending order."""

    feed: str
    number: int = 0

    @property
    def label(self) -> str:
        return f"{self.feed}-{self.number}"


def foreach_batch_writer(
    stream: DataFrame, batch_handler: Callable[[DataFrame, Delivery], object]
) -> DataStreamWriter:
    """Return a writer that passes each micro-batch to ``batch_handler`` with a retry-stable ID.

    The feed is the query ID stored in the checkpoint. A new checkpoint restarts batch IDs at 0
    but also gets a new query ID, so its batches aren't mistaken for duplicates.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_handler(batch_df, Delivery(query_id, batch_id))

    return stream.writeStream.foreachBatch(process_batch)
