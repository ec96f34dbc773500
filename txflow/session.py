"""SparkSession creation and configuration."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_COMMAND_LINE_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike Spark's default encoding, this one supports row group pruning on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Session config is shared across threads, so only one at a time may apply temporary defaults.
_CONF_OVERRIDE_LOCK = threading.RLock()


def start_session(master: str | None = None) -> SparkSession:
    """Get or create the CLI session. Resource sizing and connectors are left to ``spark-submit``."""
    builder = SparkSession.builder.appName("txflow").config(map=_COMMAND_LINE_SETTINGS)
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, defaulting to the number of cores in local mode."""
    conf_key = "spark.sql.shuffle.partitions"
    if is_local(spark) and spark.conf.get(conf_key, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(conf_key))


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that aren't already set on the session."""
    with _CONF_OVERRIDE_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
