"""Scratch space in the cluster's shared checkpoint directory.

Intermediate results are materialized there as Parquet. This truncates their lineage, lets them
survive executor loss, and gives the query planner accurate size statistics.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

from txflow.memory import release_unused
from txflow.session import is_local
from txflow.sources.files import Location, unique_name

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def named_folder(spark: SparkSession) -> str | None:
    """Return the configured checkpoint directory, if any, which is stable across restarts."""
    return spark.conf.get(_CHECKPOINT_DIR_KEY, None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local mode falls back to a new temp directory per application."""
    sc = spark.sparkContext
    checkpoint_dir = named_folder(spark) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise ValueError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="txflow-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique directory path under the scratch root."""
    return f"{get_scratch_root(spark).rstrip('/')}/txflow/{label}-{unique_name()}"


class Scratch:
    """A temporary directory for intermediate tables.

    It is deleted on exit from a ``with`` block, or otherwise when the application ends.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._folder = Location(spark, new_scratch_path(spark, "scratch"))
        self._folder.make_folder()
        self._folder.file_system.deleteOnExit(self._folder.hadoop_path)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_: object) -> None:
        self.discard()

    def discard(self) -> None:
        """Delete the directory. DataFrames backed by it can no longer be read."""
        self._folder.file_system.cancelDeleteOnExit(self._folder.hadoop_path)
        self._folder.file_system.delete(self._folder.hadoop_path, True)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and return a DataFrame backed by the written files."""
        path = f"{self._folder.path}/{unique_name()}"
        df.write.parquet(path)
        release_unused(df.sparkSession.sparkContext)
        return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for the application's lifetime, so lazily evaluated results can still read it."""
    return Scratch(df.sparkSession).store(df)
