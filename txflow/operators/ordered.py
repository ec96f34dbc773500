"""Running totals, lag values and exact percentiles within groups of any size.

A window function sorts each group in one task, and a single account or region can hold a third of
the feed. To handle this skew, rows are range-partitioned by group and sort order into slices of
roughly equal size. Window functions run within a slice, and the few groups that span a slice
boundary are corrected using a summary with one row per group and slice. The boundaries come from a
sample, but they affect only load balancing and never the result.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    from_json,
    get,
    greatest,
    inline,
    lag,
    lit,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType

from txflow.operators.frames import any_of
from txflow.session import shuffle_partitions
from txflow.sources.scratch import materialize

# Each boundary splits at most one group, so the broadcast tables (the split groups and their
# per-slice summaries) have at most 2 * MAX_SLICES rows, regardless of input size.
MAX_SLICES = 16_384

_SLICES_PER_PARTITION = 8
_SAMPLES_PER_SLICE = 16
_LOSSLESS_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_SLICE_KEYS = ["_group", "_slice"]


class OrderedGroups:
    """Skew-resistant window operations on ``rows`` grouped by ``keys`` and sorted by ``order``.

    Sorting is ascending with nulls first. Ties can't be split across slices, so ``order`` should
    end with a unique column. The input is materialized once, on construction.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> None:
        self._keys = list(keys)
        self._order = list(order)
        self._columns = rows.columns
        # Sorting by a hash first avoids most comparisons of keys that share a long prefix.
        self._in_piece = Window.partitionBy("_hash", *keys, "_slice").orderBy(*order)
        self._in_group = Window.partitionBy("_group").orderBy("_slice")

        group_key = struct(*keys) if keys else lit(0)
        sort_key = struct(group_key.alias("_group"), struct(*order).alias("_order"))
        materialized_df = materialize(rows).withColumns(
            {"_group": group_key, "_position": sort_key}
        )
        boundaries = _sample_slice_boundaries(materialized_df)
        sliced_df = with_slice(materialized_df, "_slice", "_position", boundaries)
        self._rows = sliced_df.withColumn("_hash", xxhash64(*keys, "_slice"))
        exploded_boundaries = inline(
            _constant_array(boundaries, materialized_df.schema["_position"].dataType)
        )
        self._split_groups = (
            rows.sparkSession.range(1).select(exploded_boundaries).select("_group")
        )

    def running(
        self,
        sums: Mapping[str, Column] | None = None,
        maxima: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add named running sums and maxima within each group, including the current row."""
        agg_specs = [
            (name, value, F.sum, _null_safe_add) for name, value in (sums or {}).items()
        ]
        agg_specs += [
            (name, value, F.max, greatest) for name, value in (maxima or {}).items()
        ]
        preceding_slices = self._in_group.rowsBetween(Window.unboundedPreceding, -1)
        running_window = self._in_piece.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )

        partials_df = self._pieces(
            *(agg_fn(value).alias(name) for name, value, agg_fn, _ in agg_specs)
        )
        prefix_aggs = [
            agg_fn(name).over(preceding_slices).alias(name)
            for name, _, agg_fn, _ in agg_specs
        ]
        running_cols = [
            merge_fn(agg_fn(value).over(running_window), col("_carried")[name]).alias(
                name
            )
            for name, value, agg_fn, merge_fn in agg_specs
        ]
        return self._carry(partials_df, struct(*prefix_aggs)).select(
            *self._columns, *running_cols
        )

    def with_previous(self, *columns: str) -> DataFrame:
        """Add ``previous``, a struct of the prior row's ``columns`` (null on a group's first row)."""
        current_row = struct(*columns)
        last_row = F.max(struct(*self._order, current_row.alias("_own")))["_own"].alias(
            "last"
        )
        df = self._carry(self._pieces(last_row), lag("last").over(self._in_group))
        previous_row = coalesce(lag(current_row).over(self._in_piece), "_carried")
        return df.select(*self._columns, previous_row.alias("previous"))

    def percentiles(self, percents: Mapping[str, int]) -> DataFrame:
        """Return one row per group, with named percentiles of the first ``order`` column.

        Uses the nearest-rank method: percentile p of n values has 1-based rank
        ceiling(p * n / 100). Only the slices of a group that contain such a rank are sorted.
        """
        return self._percentiles(percents, "left").drop("_group", "_total")

    def with_median(self, name: str, min_rows: int = 1) -> DataFrame:
        """Add the group's 50th percentile to each row, dropping groups smaller than ``min_rows``."""
        is_median = row_number().over(self._in_piece) == _percentile_position(
            50, col("_total")
        )
        unsplit_df = (
            self._rows.join(broadcast(self._split_groups), "_group", "left_anti")
            .withColumn("_total", self._over_piece(count("*")))
            .withColumn(name, when(is_median, col(self._order[0])))
            .withColumn(name, self._over_piece(F.max(name)))
        )
        split_medians_df = self._percentiles({name: 50}, "inner").select(
            "_group", "_total", name
        )
        df = unsplit_df.unionByName(
            self._rows.join(broadcast(split_medians_df), "_group")
        )
        return df.filter(col("_total") >= min_rows).select(*self._columns, name)

    def aggregate(self, *aggregates: Column) -> DataFrame:
        """Aggregate the materialized rows by group."""
        return self._rows.groupBy(*self._keys).agg(*aggregates)

    def _percentiles(self, percents: Mapping[str, int], how: str) -> DataFrame:
        cumulative_count = F.sum("size").over(self._in_group)
        rank_range = struct(
            (cumulative_count - col("size")).alias("before"),
            cumulative_count.alias("through"),
            F.sum("size").over(Window.partitionBy("_group")).alias("total"),
        )
        bounds = col("_carried")
        contains_target_rank = any_of(
            _percentile_position(percent, bounds["total"]).between(
                bounds["before"] + 1, bounds["through"]
            )
            for percent in percents.values()
        )
        rank_cols = {
            "_place": _null_safe_add(
                row_number().over(self._in_piece), bounds["before"]
            ),
            "_total": coalesce(bounds["total"], self._over_piece(count("*"))),
        }
        value = col(self._order[0])
        percentile_aggs = [
            F.max(
                when(
                    col("_place") == _percentile_position(percent, col("_total")), value
                )
            ).alias(name)
            for name, percent in percents.items()
        ]
        return (
            self._carry(self._pieces(count("*").alias("size")), rank_range, how)
            .filter(bounds.isNull() | contains_target_rank)
            .withColumns(rank_cols)
            .groupBy("_group", "_total", *self._keys)
            .agg(*percentile_aggs)
        )

    def _over_piece(self, aggregate: Column) -> Column:
        unbounded_window = self._in_piece.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return aggregate.over(unbounded_window)

    def _pieces(self, *aggregates: Column) -> DataFrame:
        """Compute partial aggregates for each slice of the split groups."""
        split_df = self._rows.join(broadcast(self._split_groups), "_group", "left_semi")
        return split_df.groupBy(*_SLICE_KEYS).agg(*aggregates)

    def _carry(
        self, partials_df: DataFrame, carried: Column, how: str = "left"
    ) -> DataFrame:
        """Broadcast-join cross-slice values onto each row. An inner join drops unsplit groups."""
        summary_df = partials_df.select(*_SLICE_KEYS, carried.alias("_carried"))
        return self._rows.join(broadcast(summary_df), _SLICE_KEYS, how)


def _sample_slice_boundaries(rows: DataFrame) -> list[dict]:
    """Return fewer than ``MAX_SLICES`` evenly spaced sort keys from a sample, as parsed JSON."""
    num_slices = min(
        MAX_SLICES, shuffle_partitions(rows.sparkSession) * _SLICES_PER_PARTITION
    )
    fraction = min(1.0, num_slices * _SAMPLES_PER_SLICE / max(rows.count(), 1))
    sample_df = rows.sample(fraction, seed=0).agg(
        sort_array(collect_list("_position")).alias("sample")
    )
    stride = floor(size("sample") / num_slices) + 1
    boundaries = F.filter("sample", lambda _, index: pmod(index + 1, stride) == 0)
    return json.loads(
        sample_df.select(to_json(boundaries, _LOSSLESS_JSON_OPTIONS)).first()[0]
    )


def with_slice(
    rows: DataFrame, name: str, sort_col: str, boundaries: list
) -> DataFrame:
    """Add the slice index (the number of ``boundaries`` <= ``sort_col``) using binary search."""
    sort_key_type = rows.schema[sort_col].dataType
    rows = rows.withColumn(name, lit(0))
    for bit in reversed(range(len(boundaries).bit_length())):
        midpoints = _constant_array(
            boundaries[2**bit - 1 :: 2 ** (bit + 1)], sort_key_type
        )
        in_upper_half = when(get(midpoints, name) <= col(sort_col), 1).otherwise(0)
        rows = rows.withColumn(name, col(name) * 2 + in_upper_half)
    return rows


def _constant_array(values: list, element_type: DataType) -> Column:
    return from_json(
        lit(json.dumps(values)), ArrayType(element_type), _LOSSLESS_JSON_OPTIONS
    )


def _percentile_position(percent: int, row_count: Column) -> Column:
    return call_function("div", row_count * percent + 99, lit(100))


def _null_safe_add(own: Column, carried: Column) -> Column:
    return coalesce(own + carried, own, carried)
