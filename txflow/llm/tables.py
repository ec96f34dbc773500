"""Read the corpus tables, which are stored under a common directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txflow.sources.files import Location

# Typical Parquet row group size. A row group cannot be split across tasks.
_ROW_GROUP_BYTES = 128 * 2**20


def read(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read ``<corpus_dir>/<table_name>.parquet`` from any file system that Spark supports.

    Text processing costs far more than the scan, so a single small file is repartitioned to use
    all cores.
    """
    location = Location(spark, corpus_dir) / f"{table_name}.parquet"
    df = spark.read.parquet(location.path)
    status = location.file_system.getFileStatus(location.hadoop_path)
    if status.isFile() and status.getLen() <= _ROW_GROUP_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df
