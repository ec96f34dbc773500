"""Compact the small files produced by streaming writes."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from datetime import date
from itertools import accumulate, batched
from posixpath import dirname

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    map_entries,
    pmod,
    regexp_replace,
    xxhash64,
)
from pyspark.sql.types import MapType

from txflow.sources.tables import APPEND, COMPACTION, Exchange, Table

TARGET_FILE_BYTES = 128 * 2**20

# Compact a partition once its file count exceeds this multiple of its target file count.
_EXCESS_FILE_FACTOR = 1.5

_DAYS_PER_SWAP = 32


class CompactionError(RuntimeError):
    """Raised when compacted data does not match the source. The original files remain in use."""


def compact(
    table: Table,
    target_bytes: int = TARGET_FILE_BYTES,
    days: Collection[date] | None = None,
    into: Table | None = None,
    live: bool = False,
) -> int:
    """Rewrite fragmented partitions as files of about ``target_bytes``.

    ``days`` filters on the first partition column, and other partitions are not even listed. New
    partitions are swapped in only after their rows are validated against the originals. A table
    written by Spark's file sink can't be modified, so its partitions are all copied ``into``
    another table instead, overwriting the matching partitions there.

    Set ``live`` if a stream appends concurrently through ``Table.append_once``. Only the files that
    were read are then replaced, with one rename each, and files added since are preserved.

    Returns the net reduction in file count.
    """
    if into and live:
        raise ValueError("a live table is compacted in place")
    target = into or table
    target.prepare_for_change(beside=APPEND if live else None)
    day_dirs = table.folder.names()
    if days is not None:
        day_dirs = sorted(
            {f"{table.partition_by[0]}={day}" for day in days}.intersection(day_dirs)
        )

    net_files_removed = 0
    for day_batch in batched(day_dirs, _DAYS_PER_SWAP):
        stats = _sizes(table, day_batch)
        target_counts = {
            path: max(1, math.ceil(size / target_bytes)) for path, _, size in stats
        }
        to_compact = {
            path: count
            for path, count, _ in stats
            if into or count > _EXCESS_FILE_FACTOR * target_counts[path]
        }
        if to_compact:
            plan = {
                path: min(count, target_counts[path])
                for path, count in to_compact.items()
            }
            net_files_removed += sum(to_compact.values()) - _rewrite_files(
                table, target, plan, live
            )
    return net_files_removed


def parent_folder(path_col: str) -> Column:
    """Return the parent directory of the file path in ``path_col``."""
    return regexp_replace(path_col, "/[^/]*$", "")


def _sizes(table: Table, days: Sequence[str]) -> list[Row]:
    """Return the path, file count and bytes of each leaf partition in ``days``. Opens no files."""
    paths = [f"{table.path}/{day}" for day in days]
    files_df = table.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    by_partition = files_df.groupBy(parent_folder("_metadata.file_path"))
    return by_partition.agg(F.count("*"), F.sum("length")).collect()


def _rewrite_files(
    table: Table, target: Table, target_counts: dict[str, int], live: bool
) -> int:
    """Rewrite each partition as at most its target number of files. Return the number written."""
    partition_dirs = table.folder.relative(list(target_counts))
    counts = list(target_counts.values())
    plan = pa.table(
        {"folder": [*target_counts], "files": counts, "end": [*accumulate(counts)]}
    )
    source_paths = table.files(partition_dirs) if live else partition_dirs
    # File sink output may include files from failed batches, which only its metadata log excludes.
    df = table.read(source_paths if table is target else None, with_origin=True)
    days = {path.partition("=")[2].partition("/")[0] for path in partition_dirs}
    source_df = (
        df.filter(col(table.partition_by[0]).cast("string").isin(days))
        .withColumn("folder", parent_folder("file_path"))
        .join(broadcast(table.spark.createDataFrame(plan)), "folder")
    )
    # Assign rows round-robin to avoid skew: whole files vary in size and could all go to one task.
    file_id = col("end") - 1 - pmod(F.hash("file_path") + col("row_index"), "files")
    assigned_df = source_df.select(
        *table.schema.names, file_id.cast("int").alias("_file")
    )
    compacted_df = assigned_df.repartitionById(sum(counts), col("_file"))
    staged = (
        target.stage(compacted_df, COMPACTION) if live else target.stage(compacted_df)
    )
    staged_fingerprint = _compute_fingerprint(staged.read(with_origin=True), table)
    if staged_fingerprint[1:] != _compute_fingerprint(source_df, table)[1:]:
        raise CompactionError(
            f"the compacted rows of {table.path} differ from the originals"
        )
    if live:
        target.exchange(staged, _exchanges_by_folder(source_paths, staged.files()))
    else:
        target.swap(staged, source_paths)
    return staged_fingerprint[0]


def _exchanges_by_folder(
    old_files: Sequence[str], new_files: Sequence[str]
) -> Iterable[Exchange]:
    """Group file swaps by partition so that at most one partition is incomplete at a time."""
    exchanges = defaultdict(lambda: Exchange([], []))
    for file in old_files:
        exchanges[dirname(file)].leaving.append(file)
    for file in new_files:
        exchanges[dirname(file)].entering.append(file)
    return exchanges.values()


def _compute_fingerprint(df: DataFrame, table: Table) -> Row:
    """Return the file count, row count and an order-independent checksum over all columns."""
    hashable_cols = [
        (
            map_entries(field.name)
            if isinstance(field.dataType, MapType)
            else col(field.name)
        )
        for field in table.schema
    ]
    checksum = F.sum(xxhash64(*hashable_cols).cast("decimal(20,0)"))
    return df.agg(count_distinct("file_path"), F.count("*"), checksum).first()
