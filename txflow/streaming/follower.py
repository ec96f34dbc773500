"""Tail a topic with an optional message limit, resuming exactly where the last run stopped."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from txflow import schemas
from txflow.operators.frames import empty_dataframe
from txflow.operators.messages import first_messages
from txflow.sources.files import Location
from txflow.sources.topics import get_end_offsets, is_at_or_after_offsets
from txflow.streaming.job import Job
from txflow.streaming.sinks import Sink


def follow(job: Job, callback: Callable[[DataFrame], object], limit: int = 0) -> int:
    """Pass up to ``limit`` messages (0 for no limit) to ``callback`` and return the count.

    The micro-batch that reaches the limit is left uncommitted, and the consumed offsets are saved.
    The next run replays that batch and skips the messages that were already consumed.
    """
    offsets_dir = Location(job.spark, f"{job.checkpoint_dir}/shown")
    offset_files = offsets_dir.names()
    saved_offsets = (
        dict((offsets_dir / offset_files[-1]).read_json()) if offset_files else {}
    )
    message_count, stopped_at_limit = 0, False

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        nonlocal message_count, stopped_at_limit
        unread_df = batch_df.filter(is_at_or_after_offsets(saved_offsets))
        output_df = (
            first_messages(unread_df, limit - message_count) if limit else unread_df
        )
        callback(output_df.select(*schemas.MESSAGE_SCHEMA.names))
        message_count += output_df.count()
        if 0 < limit <= message_count:
            end_offsets = saved_offsets | get_end_offsets(output_df)
            (offsets_dir / f"{len(offset_files):09}.json").write_json(
                sorted(end_offsets.items())
            )
            stopped_at_limit = True
            raise InterruptedError(f"stopping at the limit of {limit} messages")

    writer = job.messages().writeStream.foreachBatch(process_batch)
    try:
        job.run(
            Sink(
                "printed",
                writer,
                lambda: empty_dataframe(job.spark, schemas.MESSAGE_SCHEMA),
                "2 seconds",
            )
        )
    except StreamingQueryException:
        if not stopped_at_limit:
            raise
    return message_count
