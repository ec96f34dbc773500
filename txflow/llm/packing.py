"""Pack documents into training sequences using bulk-synchronous best-fit bin packing.

A chunk longer than half a sequence starts its own sequence. The rest are assigned in supersteps:

1. Range-partition and sort the pending chunks together with the gaps (the remaining capacity of
   each open sequence), by descending size.
2. Compute a lower bound on the number of additional sequences needed, and open that many.
3. Sweep the sorted entries to assign each chunk to the smallest free gap that fits it. Gaps and
   chunks match like parentheses, so only their nesting depth is needed. The depth is a prefix sum:
   a row's rank within its partition, plus the carry-in from earlier partitions. Chunks competing
   for the same gap get consecutive depths by rank, and therefore consecutive gaps.
4. Shrink each gap by the size of its assigned chunks. Unassigned chunks go to the next superstep.

A large gap provides several slots at once, so a few supersteps suffice regardless of corpus size.
Supersteps process only sizes and ids, and no shuffle group grows with the input.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    greatest,
    lag,
    lit,
    monotonically_increasing_id,
    raise_error,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from txflow.llm.batches import (
    Batches,
    to_binary_column,
    split_batches,
    doc_id_ddl,
    lengths_to_offsets,
)
from txflow.llm.columns import unwrap_row, text_or_empty, wrap_row
from txflow.llm.tokens import TokenizerConfig
from txflow.sources.scratch import Scratch, materialize

_BATCH_BYTES = 4 * 2**20

# New sequences have the largest gaps, so they get a partition id that precedes all others.
_RANGE_START_MARKER = -1


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_config: TokenizerConfig, capacity: int = 1024
) -> DataFrame:
    """Tokenize each text and split it into chunks of ``capacity`` tokens. The first may be shorter.

    Each output row has the ``doc_id``, the chunk index ``piece``, the ``start`` offset within the
    document, the ``length``, and the token ``ids`` as little-endian unsigned 32-bit integers.

    Null or empty text produces one chunk containing only the end token. There is no limit on text
    length. ``doc_id`` is passed through and may be null, and duplicate rows are chunked separately.
    All other columns are ignored, regardless of name. Empty input produces empty output.
    """
    get_encoder = tokenizer_config.shipped(docs.sparkSession)

    def chunk_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            token_ids, offsets = get_encoder().encode(batch["text"])
            chunk_counts = -(-np.diff(offsets) // capacity)
            doc_idx = np.repeat(np.arange(len(batch)), chunk_counts)
            chunk_idx = (
                np.arange(len(doc_idx)) - lengths_to_offsets(chunk_counts)[doc_idx]
            )
            bounds = np.append(
                0,
                offsets[doc_idx + 1]
                - (chunk_counts[doc_idx] - chunk_idx - 1) * capacity,
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": bounds[:-1] - offsets[doc_idx],
                    "length": np.diff(bounds),
                    "ids": to_binary_column(token_ids, bounds),
                }
            )

    schema = f"{doc_id_ddl(docs)}, piece int, start long, length long, ids binary"
    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(
        chunk_batches, schema
    )


def pack(chunks: DataFrame, capacity: int = 1024) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, filling sequences contiguously from 0.

    Only ``length`` is read, and it must be between 1 and ``capacity``; other columns may be null.
    Ties on length are broken by row order, and duplicate rows are placed separately. Existing
    columns with an output column's name are overwritten. Empty input produces empty output.
    """
    length_error = raise_error(f"a piece's length must be from 1 to {capacity}")
    size = when(col("length").between(1, capacity), col("length")).otherwise(
        length_error
    )
    rows = materialize(
        wrap_row(chunks, size=size.cast("int"), id=monotonically_increasing_id())
    )

    # Sequences started by a chunk get even ids; sequences opened empty get odd ids.
    own_sequence_id = col("id") * 2
    starts_sequence = col("size") * 2 > capacity
    entries = rows.select(
        starts_sequence.alias("is_gap"),
        when(starts_sequence, own_sequence_id).otherwise(col("id")).alias("id"),
        when(starts_sequence, capacity - col("size"))
        .otherwise(col("size"))
        .alias("size"),
        array().cast("array<long>").alias("taken"),
    )
    assignments = _assign_sequences(entries.filter("size > 0"), capacity)
    assigned = rows.select("id", "size").join(assignments, "id", "left")
    assigned = assigned.withColumn(
        "sequence_id", coalesce("sequence_id", own_sequence_id)
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(desc("size"), "id")
    offset = F.sum("size").over(sequence_window) - col("size")
    packed = rows.join(
        assigned.select("id", "sequence_id", offset.alias("offset")), "id"
    )
    return unwrap_row(packed, sequence_id=col("sequence_id"), offset=col("offset"))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate token ``ids`` per ``sequence_id``, listing chunk ``doc_ids`` and ``offsets``."""
    chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        aggregate(chunks["ids"], lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        chunks["doc_id"].alias("doc_ids"),
        chunks["offset"].alias("offsets"),
    )


def _assign_sequences(entries: DataFrame, capacity: int) -> DataFrame:
    """Assign all pending chunks in supersteps, and return their ``id`` and ``sequence_id``."""
    spark = entries.sparkSession
    num_opened = 0
    history = entries.limit(0)
    with Scratch(spark) as scratch:
        while True:
            sorted_entries = scratch.store(_range_partition_and_sort(entries))
            history = history.unionByName(sorted_entries.select(*history.columns))
            runs = _collect_runs(sorted_entries)
            if all(run.is_gap for run in runs):
                break
            num_needed = _min_sequence_count(runs, capacity)
            new_sequences = spark.range(num_opened, num_opened + num_needed).selectExpr(
                "true AS is_gap",
                "id * 2 + 1 AS id",
                f"{capacity} AS size",
                f"{_RANGE_START_MARKER} AS range",
                "id AS position",
            )
            new_run = Row(
                range=_RANGE_START_MARKER,
                is_gap=True,
                size=capacity,
                first=num_opened,
                rows=num_needed,
            )
            num_opened += num_needed
            entries = _run_superstep(
                sorted_entries.drop("taken").unionByName(new_sequences),
                [new_run, *runs],
            )
        assignments = history.select(
            col("id").alias("sequence_id"), explode("taken").alias("id")
        )
        return materialize(assignments)


def _range_partition_and_sort(entries: DataFrame) -> DataFrame:
    sort_keys = [desc("size"), desc("is_gap"), asc("id")]
    sorted_entries = entries.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    position_cols = {
        "range": spark_partition_id(),
        "position": monotonically_increasing_id(),
    }
    return sorted_entries.withColumns(position_cols)


def _collect_runs(sorted_entries: DataFrame) -> list[Row]:
    """Collect runs of equal entries in sort order: at most two per size, plus one per partition."""
    aggregations = F.min("position").alias("first"), count("*").alias("rows")
    runs = (
        sorted_entries.groupBy("range", "is_gap", "size").agg(*aggregations).collect()
    )
    return sorted(runs, key=lambda run: run.first)


def _min_sequence_count(runs: list[Row], capacity: int) -> int:
    """Return a lower bound on the number of new sequences needed.

    For each size, all chunks at least that large must fit, both by count and by total size.
    """
    chunk_counts, gap_counts = counts = np.zeros((2, capacity + 1), np.int64)
    for run in runs:
        counts[int(run.is_gap), run.size] += run.rows
    sizes, num_needed = np.arange(capacity + 1), 0
    for size in np.flatnonzero(chunk_counts):
        excess_chunks = chunk_counts[size:].sum() - gap_counts @ (sizes // size)
        excess_tokens = (chunk_counts[size:] - gap_counts[size:]) @ sizes[size:]
        num_needed = max(
            num_needed,
            -(-excess_chunks // (capacity // size)),
            -(-excess_tokens // capacity),
        )
    return int(num_needed)


def _compute_carry_in(runs: list[Row]) -> pa.Table:
    """Compute the sweep's prefix-sum carry-in for each run.

    A chunk decrements the depth, and a gap increments it once per slot. The slot count is based on
    the largest chunk size that fits the gap, so its assigned chunks can never overflow it.
    Slots at or below ``floor``, the minimum depth over the rest of the sweep, remain unused.
    """
    chunk_sizes = np.unique([0, *(run.size for run in runs if not run.is_gap)])
    slot_sizes = chunk_sizes[
        np.searchsorted(chunk_sizes, [run.size for run in runs], "right") - 1
    ].tolist()
    steps = [
        (slot_size and run.size // slot_size) if run.is_gap else -1
        for run, slot_size in zip(runs, slot_sizes)
    ]
    depths = [0, *accumulate(step * run.rows for step, run in zip(steps, runs))]
    floors = list(accumulate(reversed(depths[1:]), min))[::-1]
    key_cols = {
        name: [run[name] for run in runs]
        for name in ("range", "is_gap", "size", "first")
    }
    carry_cols = {
        "run": range(len(runs)),
        "step": steps,
        "depth": depths[:-1],
        "floor": floors,
    }
    return pa.table(key_cols | carry_cols)


def _run_superstep(entries: DataFrame, runs: list[Row]) -> DataFrame:
    """Run one sweep and return the updated entries, with each gap's new chunks in ``taken``."""
    min_chunk_size = min(run.size for run in runs if not run.is_gap)
    entries = entries.filter(col("size") >= min_chunk_size)
    carry_in = broadcast(entries.sparkSession.createDataFrame(_compute_carry_in(runs)))

    depth = col("depth") + (col("position") - col("first")) * col("step")
    min_level = greatest(depth, "floor") + 1
    max_level = depth + col("step")
    slots = when(min_level <= max_level, sequence(min_level, max_level))
    levels = when(col("is_gap"), slots).otherwise(array(depth))
    # Each size crosses a level at most twice. Within a level, a chunk's gap is the preceding entry.
    previous_id = lag("id").over(Window.partitionBy("level").orderBy("run"))
    matches = (
        entries.join(carry_in, ["range", "is_gap", "size"])
        .select("is_gap", "id", "size", "run", explode(levels).alias("level"))
        .withColumn("gap", previous_id)
    )

    is_assigned = col("gap").isNotNull()
    chunks = matches.filter("NOT is_gap").select(
        is_assigned.alias("is_gap"),
        coalesce("gap", "id").alias("id"),
        when(is_assigned, -col("size")).otherwise(col("size")).alias("size"),
        when(is_assigned, col("id")).alias("piece"),
    )
    gaps = entries.filter("is_gap").select("is_gap", "id", "size")
    return (
        chunks.unionByName(gaps, allowMissingColumns=True)
        .groupBy("is_gap", "id")
        .agg(
            F.sum("size").cast("int").alias("size"),
            collect_list("piece").alias("taken"),
        )
    )
