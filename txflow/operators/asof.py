"""As-of (point-in-time) joins against versioned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    explode,
    from_json,
    isnull,
    lead,
    lit,
    percentile_approx,
    sequence,
    unix_micros,
)

from txflow.operators.ordered import with_slice

_NUM_TIME_BUCKETS = 4_095


def as_of_join(
    df: DataFrame, versions: DataFrame, key: str, time_column: str
) -> DataFrame:
    """Join each row to its key's latest version with ``valid_from`` at or before ``time_column``.

    ``versions`` must have one row per ``key`` and ``valid_from``. Unmatched rows get nulls.

    Each version is replicated across the time buckets in which it is valid, allowing an equi-join
    on key and bucket. Bucket boundaries are quantiles of ``valid_from``, so each row is compared
    with few versions regardless of their spacing. ``df`` needs no sort by time, skewed keys are
    spread across buckets, and the planner broadcasts the versions when they are small enough.
    """
    boundaries = compute_time_boundaries(versions)

    def with_time_bucket(
        input_df: DataFrame, ts_column: str, bucket_column: str
    ) -> DataFrame:
        with_micros = input_df.withColumn("_micros", unix_micros(ts_column))
        return with_slice(with_micros, bucket_column, "_micros", boundaries).drop(
            "_micros"
        )

    version_window = Window.partitionBy(key).orderBy("valid_from")
    validity_end_columns = {
        "_until": lead("valid_from").over(version_window),
        "_last": lead("_first", default=len(boundaries)).over(version_window),
    }
    bucketed_versions = (
        with_time_bucket(versions, "valid_from", "_first")
        .withColumns(validity_end_columns)
        .withColumn("_listed", explode(sequence("_first", "_last")))
        .withColumnRenamed(key, "_key")
    )
    join_conditions = [
        col(key) == col("_key"),
        col("_stretch") == col("_listed"),
        col(time_column) >= col("valid_from"),
        isnull("_until") | (col(time_column) < col("_until")),
    ]
    value_columns = (
        name for name in versions.columns if name not in (key, "valid_from")
    )
    joined = with_time_bucket(df, time_column, "_stretch").join(
        bucketed_versions, join_conditions, "left"
    )
    return joined.select(*df.columns, *value_columns)


def compute_time_boundaries(versions: DataFrame) -> list[int]:
    """Return bucket boundaries at approximate ``valid_from`` quantiles, in epoch microseconds."""
    fractions = from_json(
        lit(str([n / _NUM_TIME_BUCKETS for n in range(_NUM_TIME_BUCKETS)])),
        "array<double>",
    )
    quantiles = percentile_approx(
        unix_micros("valid_from"), fractions, 4 * _NUM_TIME_BUCKETS
    )
    return sorted(set(versions.agg(quantiles).first()[0] or []))
