"""Parse the dead-letter topic and report rejected messages by reason and source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    min_by,
    struct,
    when,
)

from txflow import schemas
from txflow.functions.times import utc_date
from txflow.operators.frames import all_of
from txflow.operators.messages import decode_rows
from txflow.operators.transactions import metadata_entry


def parse_dead_letters(
    messages: DataFrame, *passthrough_cols: Column | str
) -> DataFrame:
    """Parse each message into a row with its dead-letter topic position and payload fields.

    ``is_letter`` is true if the payload has the rejected message's partition, offset and rejection
    reason. Otherwise all payload fields are null. Values are read as is, not recomputed.
    """
    position_cols = [
        col("partition").alias("letter_partition"),
        col("offset").alias("letter_offset"),
        col("timestamp").alias("letter_ts"),
    ]
    decoded = decode_rows(
        messages, schemas.DEAD_LETTER_SCHEMA, *passthrough_cols, *position_cols
    )
    is_letter = all_of(map(isnotnull, ("partition", "offset", "dq_reason")))
    payload_cols = [
        when(is_letter, col(name)).alias(name)
        for name in schemas.DEAD_LETTER_SCHEMA.names
    ]
    return decoded.select(
        *decoded.columns[: -len(payload_cols)],
        is_letter.alias("is_letter"),
        *payload_cols,
    )


def deduplicate_dead_letters(
    dead_letters: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return each rejected message's position, ``letter_count`` and ``columns`` from its first dead letter."""
    log_order = struct("letter_ts", "letter_partition", "letter_offset")
    earliest = min_by(struct(*columns), log_order).alias("first")
    return (
        dead_letters.filter("is_letter")
        .groupBy("partition", "offset")
        .agg(count("*").alias("letter_count"), earliest)
        .select("partition", "offset", "letter_count", "first.*")
    )


def summarise_dead_letters(messages: DataFrame) -> DataFrame:
    """Count rejected messages per day, reason and source, deduplicating repeated dead letters."""
    rejected = deduplicate_dead_letters(
        parse_dead_letters(messages),
        utc_date("letter_ts").alias("rejected_on"),
        "dq_reason",
        metadata_entry("source"),
        "account_id",
        all_of(map(isnull, schemas.RECORD_SCHEMA.names)).alias("contentless"),
    )
    return rejected.groupBy("rejected_on", "dq_reason", "source").agg(
        count("*").alias("rejected_count"),
        F.sum("letter_count").alias("letter_count"),
        count_distinct("account_id").alias("account_count"),
        count_if("contentless").alias("contentless_count"),
    )
