"""Test the physical plan properties that determine query cost at scale."""

from __future__ import annotations

import os

import pytest

from txflow.plans.catalog import QUERIES

ROW_LEVEL_QUERIES = (
    "message_decode",
    "quality_split",
    "record_enrichment",
    "topic_readback",
    "dead_letter_readback",
)


@pytest.fixture
def plan(spark, capsys):
    def explain(name: str) -> str:
        QUERIES[name](spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001").explain(
            "formatted"
        )
        return capsys.readouterr().out

    return explain


def find_plan_nodes(plan_text: str, *keywords: str) -> list[str]:
    """Return the plan node descriptions that contain all of ``keywords``."""
    return [
        node
        for node in plan_text.split("\n\n")[1:]
        if all(keyword in node for keyword in keywords)
    ]


@pytest.mark.parametrize("name", ROW_LEVEL_QUERIES)
def test_row_level_queries_avoid_shuffles_and_python_udfs(plan, name):
    plan_text = plan(name)
    assert "Exchange" not in plan_text and "Python" not in plan_text


@pytest.mark.parametrize(
    "name", ["quality_report_hourly", "merchant_feed_gaps", "ledger_reconciliation"]
)
def test_filters_on_decoded_fields_do_not_reparse_json(plan, name):
    (parse_node,) = find_plan_nodes(plan(name), "from_json")
    assert "Generate" in parse_node


def test_window_statistics_use_predicate_pushdown_partial_aggregation_and_one_shuffle(
    plan,
):
    plan_text = plan("window_stats_backfill")
    (scan,) = find_plan_nodes(plan_text, "Scan parquet")
    assert "GreaterThanOrEqual(amount,0.01)" in scan and "metadata" not in scan
    assert len(find_plan_nodes(plan_text, ") Exchange")) == 1 and find_plan_nodes(
        plan_text, "partial_sum"
    )


@pytest.mark.parametrize("name", ["audit_sample", "top_merchants_hourly"])
def test_rankings_apply_window_group_limit_before_shuffle(plan, name):
    assert find_plan_nodes(plan(name), "WindowGroupLimit", "Partial")


@pytest.mark.parametrize(
    "name", ["fx_restatement", "consumer_lag", "region_traffic_forecast"]
)
def test_temporal_joins_are_equi_joins(plan, name):
    plan_text = plan(name)
    assert "NestedLoop" not in plan_text and "Cartesian" not in plan_text


def test_offset_audit_prunes_payload_column(plan):
    assert not find_plan_nodes(plan("offset_gap_audit"), "Scan parquet", "value:binary")


def test_topic_head_resolves_offsets_before_reading_payloads(plan):
    (payload_scan,) = find_plan_nodes(
        plan("topic_head"), "Scan parquet", "value:binary"
    )
    assert "IsNotNull(offset)" in payload_scan
