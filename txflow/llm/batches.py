"""Helpers for operators that process Arrow record batches."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

Batches = Iterable[pa.RecordBatch]

# Maximum number of partial sums merged per task.
_FAN_IN = 8


def split_batches(
    batches: Batches, column: str, max_bytes: int, max_rows: int = 10_000
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most ``max_bytes`` in ``column``. Oversized values get their own slice."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())
        start = 0
        while start < len(batch):
            byte_limit_stop = (
                int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
            )
            stop = min(max(byte_limit_stop, start + 1), start + max_rows)
            yield batch.slice(start, stop - start)
            start = stop
    # The Python worker outlives the task and would otherwise retain this memory while idle.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten_column(values: pa.Array, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a non-null string or binary column into a ``dtype`` array and its row offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    flat_values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return flat_values, (offsets - offsets[0]) // flat_values.itemsize


def to_binary_column(flat_values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``flat_values`` at ``offsets`` into a binary column. Inverse of ``flatten_column``."""
    byte_offsets = (offsets * flat_values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(flat_values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def doc_id_ddl(df: DataFrame) -> str:
    """Return the DDL for ``doc_id`` with its type in ``df``, for use in an output schema."""
    return f"doc_id {df.select('doc_id').dtypes[0][1]}"


def tree_sum(
    materialized_df: DataFrame,
    partition_func: Callable[[Batches], np.ndarray],
    shape: tuple[int, ...],
    dtype: type,
) -> np.ndarray:
    """Apply ``partition_func`` to each partition and sum the resulting arrays by tree reduction."""

    def compute_partial_sum(batches: Batches) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"sum": [partition_func(batches).tobytes()]})

    def merge_partial_sums(batches: Batches) -> Iterator[pa.RecordBatch]:
        partial_sums = (
            np.frombuffer(value.as_buffer(), dtype)
            for batch in batches
            for value in batch["sum"]
        )
        yield pa.record_batch(
            {"sum": [sum(partial_sums, np.zeros(shape, dtype).ravel()).tobytes()]}
        )

    # The arrays are large, so coalesce partitions as long as no core is left idle.
    num_partitions = materialized_df.rdd.getNumPartitions()
    num_tasks = max(
        1,
        min(
            num_partitions, materialized_df.sparkSession.sparkContext.defaultParallelism
        ),
    )
    num_tasks = max(num_tasks, num_partitions // _FAN_IN)
    sums_df = materialized_df.coalesce(num_tasks).mapInArrow(
        compute_partial_sum, "sum binary"
    )
    while num_tasks > 1:
        num_tasks = math.ceil(num_tasks / _FAN_IN)
        sums_df = sums_df.repartition(num_tasks).mapInArrow(
            merge_partial_sums, "sum binary"
        )
    rows = sums_df.collect()
    return (
        np.frombuffer(rows[0].sum, dtype).reshape(shape)
        if rows
        else np.zeros(shape, dtype)
    )
