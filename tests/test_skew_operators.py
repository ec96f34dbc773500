"""Test skew-handling operators against reference implementations and check partition balance."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, spark_partition_id, struct
from pyspark.sql.types import BooleanType, LongType, StringType, TimestampType

from tests.building import at_minute, make_dataframe
from tests.comparing import assert_same_rows, collect_rows, collect_sorted_values
from txflow.operators.asof import as_of_join, compute_time_boundaries
from txflow.operators.frames import null_safe_join
from txflow.operators.graphs import (
    connected_components,
    propagate_values,
    temporal_reachability,
)
from txflow.operators.ordered import OrderedGroups
from txflow.operators.salting import SaltedRows
from txflow.schemas import build_schema
from txflow.session import session_defaults

NUM_ROWS = 6_000
EDGE_SCHEMA = build_schema(
    src=StringType(), dst=StringType(), time=LongType(), starts=BooleanType()
)

# Disable automatic broadcast joins and partition coalescing to get the plans used for large tables.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def skewed(spark):
    """Build rows with tied and null values. Two thirds share a hot key; a tenth have a null key."""
    return spark.range(NUM_ROWS).selectExpr(
        "CASE WHEN id % 3 > 0 THEN 'hot \"é' WHEN id % 10 > 2 THEN string(id % 200) END AS key",
        "nullif(pmod(hash(id), 50), 7) AS value",
        "nullif(id, 0) AS id",
    )


@pytest.fixture(scope="module")
def groups(skewed):
    return OrderedGroups(skewed, ["key"], ["value", "id"])


def ordered_window():
    return Window.partitionBy("key").orderBy("value", "id")


def max_partition_share(df) -> float:
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def test_running_aggregates_match_window_functions(skewed, groups):
    actual_df = groups.running(sums={"sum": col("value")}, maxima={"max": col("id")})
    aggregates = {
        "sum": F.sum("value").over(ordered_window()),
        "max": F.max("id").over(ordered_window()),
    }
    assert_same_rows(
        collect_rows(actual_df), collect_rows(skewed.withColumns(aggregates))
    )


def test_with_previous_matches_window_lag(skewed, groups):
    expected_df = skewed.withColumn(
        "previous", lag(struct("value", "id")).over(ordered_window())
    )
    assert_same_rows(
        collect_rows(groups.with_previous("value", "id")), collect_rows(expected_df)
    )


def test_percentiles_and_medians_match_nearest_rank_reference(skewed, groups):
    values_by_key = {}
    for key, value in collect_sorted_values(skewed, "key", "value"):
        values_by_key.setdefault(key, []).append(value)
    percentiles = {"p1": 1, "p50": 50, "p99": 99, "p100": 100}
    expected = {
        key: [
            sorted_values[-(-percent * len(sorted_values) // 100) - 1]
            for percent in percentiles.values()
        ]
        for key, sorted_values in values_by_key.items()
    }
    actual = collect_sorted_values(groups.percentiles(percentiles), "key", *percentiles)
    assert {key: percentile_values for key, *percentile_values in actual} == expected

    medians = collect_sorted_values(
        groups.with_median("median", min_rows=11), "key", "median"
    )
    eligible_keys = [key for key in values_by_key if len(values_by_key[key]) >= 11]
    assert medians == [
        (key, expected[key][1]) for key in eligible_keys for _ in values_by_key[key]
    ]


def test_ordered_groups_distribute_hot_key_across_partitions(spark, groups):
    with session_defaults(spark, LARGE_SCALE_CONF):
        assert max_partition_share(groups.running(sums={"place": lit(1)})) < 0.45


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_and_distributes_hot_key(spark, skewed, how):
    counts_df = skewed.groupBy("key").count().filter("key IS NULL OR key > '3'")
    with session_defaults(spark, LARGE_SCALE_CONF):
        joined_df = SaltedRows(skewed, ["key"]).join(counts_df, how)
        assert_same_rows(
            collect_rows(joined_df),
            collect_rows(null_safe_join(skewed, counts_df, ["key"], how)),
        )
        assert max_partition_share(joined_df) < 0.45


def test_as_of_join_selects_latest_version_at_or_before_row_time(spark):
    rng = Random(0)
    start_minutes = {key: rng.sample(range(100), 15) + [100_000] for key in "ab"}
    versions = [
        {"key": k, "valid_from": at_minute(m), "version": m}
        for k in start_minutes
        for m in start_minutes[k]
    ]
    lookups = [
        (key, minute) for key in "abc" for minute in (-9_999, *range(-2, 103), 200_000)
    ]
    joined_df = as_of_join(
        make_dataframe(
            spark,
            (
                {"key": key, "time": at_minute(minute), "minute": minute}
                for key, minute in lookups
            ),
            build_schema(key=StringType(), time=TimestampType(), minute=LongType()),
        ),
        make_dataframe(
            spark,
            versions,
            build_schema(
                key=StringType(), valid_from=TimestampType(), version=LongType()
            ),
        ),
        "key",
        "time",
    )
    assert collect_sorted_values(joined_df, "key", "minute", "version") == [
        (
            key,
            minute,
            max((m for m in start_minutes.get(key, []) if m <= minute), default=None),
        )
        for key, minute in lookups
    ]


def make_edges(spark, rows):
    return make_dataframe(
        spark, (dict(zip(EDGE_SCHEMA.names, row)) for row in rows), EDGE_SCHEMA
    )


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = [(f"chain{n}", f"chain{n + 1}") for n in range(300)]
    star = [("star", f"star{n}") for n in range(300)]
    cycles = [("pair1", "pair2"), ("pair2", "pair1"), ("loop", "loop")]
    vertices_by_component = {}
    components_df = connected_components(make_edges(spark, chain + star + cycles))
    for vertex, component in collect_sorted_values(
        components_df, "vertex", "component"
    ):
        vertices_by_component.setdefault(component, []).append(vertex)
    expected = [
        sorted({endpoint for edge in edges for endpoint in edge})
        for edges in (chain, cycles[:2], star)
    ]
    assert sorted(vertices_by_component.values()) == expected


def test_value_propagation_converges_on_cycle(spark):
    vertices_df = spark.sql(
        "VALUES ('a', 0.45d, 0.9d), ('b', 0.05d, 0.1d) AS (vertex, constant, value)"
    )
    edges_df = make_edges(spark, [("a", "b"), ("b", "a")]).withColumn(
        "weight", lit(1.0)
    )
    actual = dict(
        collect_sorted_values(
            propagate_values(vertices_df, edges_df, damping=0.5), "vertex", "value"
        )
    )
    assert actual == pytest.approx({"a": 1.9 / 3, "b": 1.1 / 3}, abs=1e-9)


def test_reachability_requires_increasing_times_and_minimizes_arrival_and_hops_separately(
    spark,
):
    payments = [
        ("origin", "a", 1, True),
        ("a", "simultaneous", 1, False),
        ("a", "b", 2, None),
        ("b", "c", 3, False),
        ("origin", "c", 9, True),
        ("c", "d", 5, False),
        ("d", "origin", 6, False),
    ]
    reachable_df = temporal_reachability(make_edges(spark, payments), col("starts"))
    assert collect_sorted_values(reachable_df, "vertex", "arrival", "hops") == [
        ("a", 1, 1),
        ("b", 2, 2),
        ("c", 3, 1),
        ("d", 5, 4),
        ("origin", 6, 5),
    ]


def test_time_boundaries_keep_one_bucket_per_version_despite_outlier(spark):
    versions = (
        {"valid_from": at_minute(minute)} for minute in (-29_000_000, *range(1_000))
    )
    assert (
        len(
            compute_time_boundaries(
                make_dataframe(
                    spark, versions, build_schema(valid_from=TimestampType())
                )
            )
        )
        == 1_001
    )


def test_longer_path_improves_arrival_time_after_edge_pruning(spark):
    chain = [(f"v{step}", f"v{step + 1}", step, step == 0) for step in range(8)]
    shortcut = [
        ("v0", "v8", 50, True),
        ("v8", "early", 20, False),
        ("v8", "late", 60, False),
    ]
    reachable_df = temporal_reachability(
        make_edges(spark, chain + shortcut), col("starts")
    )
    assert collect_sorted_values(
        reachable_df.filter("arrival >= 7"), "vertex", "arrival", "hops"
    ) == [
        ("early", 20, 9),
        ("late", 60, 2),
        ("v8", 7, 1),
    ]
