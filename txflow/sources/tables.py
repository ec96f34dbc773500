"""Plain Parquet tables that support replacing partition directories.

A job that modifies existing rows writes the new data to the hidden ``_staging`` directory, adds a
swap marker, and then swaps the directories one at a time. The result is visible to any Parquet
reader. If the job is interrupted, the next job completes the swap from the marker. Nothing is
deleted: old directories are archived under ``_replaced`` and listed by ``replaced_folders``. If a
stream is still appending to a directory, individual files are swapped in the same way.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import coalesce, col, octet_length, sha2, when
from pyspark.sql.types import LongType, StringType, StructType

from txflow.operators.frames import empty_dataframe
from txflow.schemas import build_schema
from txflow.sources.files import Location, unique_name

# Timestamps in partition directory names use UTC, regardless of the session time zone.
FOLDER_OPTIONS = {"timeZone": "UTC"}

REPLACED_DIR = "_replaced"
_STAGING_DIR = "_staging"
_SWAP_MARKER_FILE = "_swap.json"

# Write operation types. An append and a file-level compaction may run concurrently.
APPEND = "append"
COMPACTION = "compaction"
REWRITE = "rewrite"

# Escaping can triple a string's length, and file systems limit names to 255 bytes.
_MAX_PARTITION_VALUE_BYTES = 80
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

_ROW_ORIGIN_SCHEMA = build_schema(file_path=StringType(), row_index=LongType())


class Exchange(NamedTuple):
    """Files or directories to remove from a table, and their staged replacements."""

    leaving: Sequence[str]
    entering: Sequence[str]


@dataclass(frozen=True)
class Table:
    """A directory of Parquet files with a known schema.

    Supports one writer at a time, except that a compaction may run concurrently with an append.

    A string partition value that can't be used as a directory name is stored in full in the
    ``<name>_text`` column, and its hash is used as the partition value instead.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()

    @property
    def folder(self) -> Location:
        return Location(self.spark, self.path)

    def read(
        self, relative_paths: Sequence[str] | None = None, with_origin: bool = False
    ) -> DataFrame:
        """Read the whole table, or only the given directories or files.

        ``with_origin`` adds each row's ``file_path`` and its ``row_index`` within that file.

        A full read includes rows that are temporarily missing because of an interrupted swap. An
        empty string in a partition column is read back as null.
        """
        text_columns = {name: f"{name}_text" for name in self._text_partitions}
        storage_schema = build_schema(
            self.schema, **dict.fromkeys(text_columns.values(), StringType())
        )
        origin_schema = _ROW_ORIGIN_SCHEMA if with_origin else StructType()
        if not (self.folder.exists() if relative_paths is None else relative_paths):
            return empty_dataframe(self.spark, build_schema(self.schema, origin_schema))
        reader = self.spark.read.schema(storage_schema).options(**FOLDER_OPTIONS)
        if relative_paths is None:
            df = reader.parquet(self.path)
        else:
            paths = [f"{self.path}/{name}" for name in relative_paths]
            df = reader.load(paths, "parquet", basePath=self.path)
        restored = {
            name: coalesce(text_col, name).alias(name)
            for name, text_col in text_columns.items()
        }
        columns = (restored.get(name, name) for name in self.schema.names)
        df = df.select(*columns, *(f"_metadata.{name}" for name in origin_schema.names))
        for staging_dir in self._unfinished_swaps() if relative_paths is None else ():
            for base_dir, in_flight_paths in _locate_in_flight_files(staging_dir):
                df = df.union(
                    replace(self, path=base_dir.path).read(in_flight_paths, with_origin)
                )
        return df

    def files(self, directories: Sequence[str] | None = None) -> list[str]:
        """List the current data files in the table or given directories, relative to the table root."""
        return self.folder.relative(self.read(directories).inputFiles())

    def as_stored(self, df: DataFrame) -> DataFrame:
        """Convert rows to the storage schema, hashing partition values that are unsafe in paths."""
        encoded_columns: dict[str, Column] = {}
        for name in self._text_partitions:
            value = col(name)
            needs_hash = octet_length(value) > _MAX_PARTITION_VALUE_BYTES
            needs_hash |= value.contains("\0") | (value == _NULL_PARTITION_VALUE)
            encoded_columns[name] = when(needs_hash, sha2(value, 256)).otherwise(value)
            encoded_columns[f"{name}_text"] = when(needs_hash, value)
        return df.select(*self.schema.names).withColumns(encoded_columns)

    def balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance rows so small partitions get one file and large ones are written in parallel."""
        return df.hint("rebalance", *self.partition_by)

    def append(self, df: DataFrame) -> None:
        """Append rows to the partition directories with a regular Parquet write."""
        self.prepare_for_change()
        self._writer(df).mode("append").parquet(self.path)

    def append_once(self, df: DataFrame, idempotency_key: str) -> None:
        """Append rows once per ``idempotency_key``, completing an interrupted attempt on retry."""
        self.prepare_for_change(beside=COMPACTION)
        manifest_file = self.folder / f"_appended/{idempotency_key}.json"
        if not manifest_file.exists():
            staging_table = self.stage(df, APPEND)
            manifest_file.write_json(
                {"staged": staging_table.path, "files": staging_table.files()}
            )
        manifest = manifest_file.read_json()
        staging_table = replace(self, path=manifest["staged"])
        if staging_table.folder.exists():
            self.exchange(staging_table, [Exchange([], manifest["files"])])

    def overwrite(self, df: DataFrame) -> None:
        """Replace the table's contents with ``df``."""
        self.prepare_for_change()
        if self.folder.exists():
            staging_table = self.stage(df)
            self.swap(
                staging_table, {*self.folder.names(), *staging_table.folder.names()}
            )
        else:
            with self.folder.drafted() as temp_dir:
                self._writer(df).parquet(temp_dir.path)

    def stage(self, df: DataFrame, operation: str = REWRITE) -> Table:
        """Write rows to a staging table that has the same layout but is hidden from readers."""
        staging_table = replace(
            self, path=f"{self.path}/{_STAGING_DIR}/{operation}-{unique_name()}"
        )
        self._writer(df).parquet(staging_table.path)
        return staging_table

    def swap(self, staging_table: Table, directories: Collection[str]) -> None:
        """Replace directories with their staged versions, removing any that were not staged."""
        exchanges = (
            Exchange(
                _existing_names(self.folder, [name]),
                _existing_names(staging_table.folder, [name]),
            )
            for name in sorted(directories)
        )
        self.exchange(staging_table, exchanges)

    def exchange(self, staging_table: Table, exchanges: Iterable[Exchange]) -> None:
        """Apply the exchanges in order, leaving all other paths unchanged."""
        (staging_table.folder / _SWAP_MARKER_FILE).write_json(list(exchanges))
        self._finish_swap(staging_table.folder)

    def prepare_for_change(self, beside: str | None = None) -> None:
        """Reject tables that have a streaming metadata log, and complete any interrupted swaps.

        Swaps whose operation type is ``beside`` are skipped, as their job may still be running.
        """
        if (self.folder / "_spark_metadata").exists():
            raise ValueError(
                f"a stream writes {self.path}, so only a copy of it can be changed"
            )
        for staging_dir in self._unfinished_swaps():
            if staging_dir.hadoop_path.getName().partition("-")[0] != beside:
                self._finish_swap(staging_dir)

    def _unfinished_swaps(self) -> list[Location]:
        staging = self.folder / _STAGING_DIR
        return [
            staging / name
            for name in staging.names()
            if (staging / name / _SWAP_MARKER_FILE).exists()
        ]

    def _finish_swap(self, staging_dir: Location) -> None:
        """Apply the moves in the swap marker. Completed moves are skipped, so retries are safe."""
        for old_paths, new_paths in (staging_dir / _SWAP_MARKER_FILE).read_json():
            for name in old_paths:
                if not (staging_dir / "old" / name).exists():
                    (self.folder / name).move_to(staging_dir / "old" / name)
            for name in _existing_names(staging_dir, new_paths):
                (staging_dir / name).move_to(self.folder / name)
        staging_dir.move_to(
            self.folder / REPLACED_DIR / staging_dir.hadoop_path.getName()
        )

    @property
    def _text_partitions(self) -> list[str]:
        return [
            name
            for name in self.partition_by
            if self.schema[name].dataType == StringType()
        ]

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = self.as_stored(df).write.options(**FOLDER_OPTIONS)
        return writer.partitionBy(list(self.partition_by))


def replaced_folders(spark: SparkSession, path: str) -> Iterator[str]:
    """Return the archive directories that hold a table's replaced data."""
    archive_dir = Location(spark, path) / REPLACED_DIR
    return ((archive_dir / name).path for name in archive_dir.names())


def _existing_names(directory: Location, names: Iterable[str]) -> list[str]:
    return [name for name in names if (directory / name).exists()]


def _locate_in_flight_files(staging_dir: Location) -> list[tuple[Location, list[str]]]:
    """Locate the data that is temporarily missing from a table during a swap.

    While an exchange is still moving old files out, return the ones already moved. After that,
    return the new files that are still staged.
    """
    moved_paths, pending_paths = [], []
    for old_paths, new_paths in (staging_dir / _SWAP_MARKER_FILE).read_json():
        removed_paths = _existing_names(staging_dir / "old", old_paths)
        if removed_paths == old_paths:
            pending_paths += _existing_names(staging_dir, new_paths)
        else:
            moved_paths += removed_paths
    return [(staging_dir / "old", moved_paths), (staging_dir, pending_paths)]
