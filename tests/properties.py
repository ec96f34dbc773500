"""Property checks for queries whose results cannot be reproduced exactly in SQL.

Each check is named after its query and takes the result rows and the input data directory.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable

import numpy as np
import pandas as pd
import pytest

from tests.comparing import assert_same_rows, run_sql, drop_columns

_PAYMENTS_SQL = """
    SELECT account_id AS payer, metadata['counterparty'] AS payee, event_ts, is_flagged, usd
    FROM distinct_transactions WHERE transaction_type = 'TRANSFER' AND payee NOT IN ('', payer)"""


def message_decode(rows: list[dict], data_dir: str) -> None:
    columns = 'kafka_key, kafka_ts, partition, "offset", $record_columns, event_ts'
    expected = run_sql(data_dir, f"SELECT {columns} FROM checked_messages")
    assert_same_rows(drop_columns(rows, "ingest_ts"), expected)
    ingest_timestamps = {row["ingest_ts"] for row in rows}
    assert len(ingest_timestamps) <= 1 and None not in ingest_timestamps


def console_preview(rows: list[dict], data_dir: str) -> None:
    valid_rows = run_sql(
        data_dir, 'SELECT partition, "offset", amount_usd FROM valid_messages'
    )
    assert len(rows) == min(3, len(valid_rows))
    assert all(
        {name: row[name] for name in valid_rows[0]} in valid_rows for row in rows
    )


def topic_publish(rows: list[dict], data_dir: str) -> None:
    columns = "'transactions.raw' AS topic, account_id AS message_key, $record_columns"
    expected = run_sql(data_dir, f"SELECT {columns} FROM checked_records")
    assert_same_rows(drop_columns(rows, "partition", "offset"), expected)
    for offsets in _group_values(rows, "offset", "partition").values():
        assert len(set(offsets)) == len(offsets) and min(offsets) >= 0
    partitions_by_key = _group_values(rows, "partition", "message_key")
    assert all(
        len(set(partitions_by_key[key])) == 1
        for key in partitions_by_key
        if key != (None,)
    )


def heavy_hitter_keys(rows: list[dict], data_dir: str) -> None:
    valid_rows = run_sql(data_dir, "SELECT account_id, merchant FROM valid_messages")
    counts = Counter(
        item for row in valid_rows for item in row.items() if item[1] is not None
    )
    heavy_hitters = {(row["dimension"], row["key_value"]): row for row in rows}
    assert len(heavy_hitters) == len(rows)
    assert {key for key in counts if counts[key] >= 0.01 * len(valid_rows)} <= set(
        heavy_hitters
    )
    for key, row in heavy_hitters.items():
        assert row["total_count"] == len(valid_rows)
        assert counts[key] >= 0.005 * len(valid_rows)
        assert abs(row["count_estimate"] - counts[key]) <= 0.002 * len(valid_rows)


def detail_compaction(rows: list[dict], data_dir: str) -> None:
    expected_sql = """
        SELECT processing_date, nullif(region, '') AS region, count(*) AS row_count,
               sum(usd)::DOUBLE AS volume_usd, min(event_ts) AS first_event_ts,
               max(event_ts) AS last_event_ts, 1 AS files_after
        FROM valid_messages GROUP BY ALL"""
    assert_same_rows(
        drop_columns(rows, "files_before"), run_sql(data_dir, expected_sql)
    )
    assert not rows or max(row["files_before"] for row in rows) > 1


def approx_amount_quantiles(rows: list[dict], data_dir: str) -> None:
    valid_rows = run_sql(
        data_dir, "SELECT currency, transaction_type, amount_usd FROM valid_records"
    )
    groups = _group_values(valid_rows, "amount_usd", "currency", "transaction_type")
    assert len(rows) == len(groups)
    for row in rows:
        amounts = np.array(groups[row["currency"], row["transaction_type"]])
        exact_stats = (len(amounts), amounts.min(), amounts.max())
        assert (row["tx_count"], row["min_usd"], row["max_usd"]) == exact_stats
        for name, quantile in (("p50_usd", 0.5), ("p90_usd", 0.9), ("p99_usd", 0.99)):
            assert (amounts < row[name]).sum() <= (quantile + 0.005) * len(amounts) + 1
            assert (amounts <= row[name]).sum() >= (quantile - 0.005) * len(amounts) - 1


def approx_merchant_accounts(rows: list[dict], data_dir: str) -> None:
    exact_sql = """
        SELECT merchant, processing_date, count(*) AS tx_count,
               count(DISTINCT account_id) AS account_estimate
        FROM valid_records GROUP BY merchant, ROLLUP (processing_date)"""
    _assert_close_estimates(rows, run_sql(data_dir, exact_sql))


def approx_active_accounts_stream(rows: list[dict], data_dir: str) -> None:
    exact_sql = """
        SELECT hour AS window_start, hour + INTERVAL 1 HOUR AS window_end, region,
               count(*) AS tx_count, count(DISTINCT account_id) AS account_estimate
        FROM (SELECT date_trunc('hour', event_ts) AS hour, region, account_id FROM valid_messages)
        WHERE hour + INTERVAL 1 HOUR <= (SELECT watermark FROM final_watermark) GROUP BY ALL"""
    _assert_close_estimates(rows, run_sql(data_dir, exact_sql))


def audit_sample(rows: list[dict], data_dir: str) -> None:
    population_sql = """
        SELECT region, risk_score, count(*) OVER (PARTITION BY region, risk_score) AS stratum_size,
               stratum_size / least(stratum_size, 20) AS weight,
               transaction_id, event_ts, amount_usd,
               row_number() OVER (PARTITION BY region, risk_score ORDER BY event_ts, transaction_id)
                   / (stratum_size + 1) AS place
        FROM distinct_transactions"""
    population = run_sql(data_dir, population_sql)
    sampled_ids = {row["transaction_id"] for row in rows}
    sampled_rows = [row for row in population if row["transaction_id"] in sampled_ids]
    assert_same_rows(rows, drop_columns(sampled_rows, "place"))
    strata = _group_values(population, "place", "region", "risk_score")
    samples = _group_values(sampled_rows, "place", "region", "risk_score")
    assert all(len(samples[key]) == min(20, len(strata[key])) for key in strata)
    ranks = [row["place"] for row in sampled_rows if row["stratum_size"] > 20]
    assert not ranks or abs(np.mean(ranks) - 0.5) <= 1.5 / math.sqrt(len(ranks))


def flag_risk_propagation(rows: list[dict], data_dir: str) -> None:
    risk_sql = "SELECT account_id, avg(risk_score) AS risk FROM distinct_transactions GROUP BY ALL"
    payments = run_sql(data_dir, _PAYMENTS_SQL)
    base_risk = {row["payee"]: 0.1 for row in payments}
    base_risk |= {row["account_id"]: row["risk"] for row in run_sql(data_dir, risk_sql)}
    index = {account: i for i, account in enumerate(base_risk)}
    payment_matrix = np.zeros((len(base_risk), len(base_risk)))
    for row in payments:
        payment_matrix[index[row["payee"]], index[row["payer"]]] += float(row["usd"])
    received_usd = payment_matrix.sum(axis=1)
    weights = payment_matrix / np.where(received_usd > 0, received_usd, 1)[:, None]
    weighted_base_risk = np.where(received_usd > 0, 0.5, 1.0) * np.array(
        [*base_risk.values()]
    )
    solution = np.linalg.solve(np.eye(len(base_risk)) - weights / 2, weighted_base_risk)

    assert sorted(row["account_id"] for row in rows) == sorted(base_risk)
    for row in rows:
        assert row["base_risk"] == pytest.approx(
            base_risk[row["account_id"]], abs=1e-12
        )
        assert row["network_risk"] == pytest.approx(
            solution[index[row["account_id"]]], abs=1e-9
        )


def flagged_funds_trace(rows: list[dict], data_dir: str) -> None:
    unvisited = run_sql(data_dir, _PAYMENTS_SQL)
    frontier, reached, hops = (
        [row for row in unvisited if row["is_flagged"]],
        defaultdict(list),
        1,
    )
    while frontier:
        for payment in frontier:
            reached[payment["payee"]].append((payment["event_ts"], hops))
        unvisited = [row for row in unvisited if row not in frontier]
        frontier = [
            row
            for row in unvisited
            if any(
                row["payer"] == p["payee"] and row["event_ts"] > p["event_ts"]
                for p in frontier
            )
        ]
        hops += 1
    expected = [
        {
            "account_id": account,
            "first_reached_at": min(visits)[0],
            "min_hops": visits[0][1],
        }
        for account, visits in reached.items()
    ]
    assert_same_rows(rows, expected)


def fraud_model_training(rows: list[dict], data_dir: str) -> None:
    expected_sql = """
        SELECT transaction_id, if(event_ts < '2025-03-28', 'train', 'test') AS data_split,
               is_fraud, risk_score
        FROM distinct_transactions JOIN labels USING (transaction_id)"""
    assert_same_rows(drop_columns(rows, "fraud_score"), run_sql(data_dir, expected_sql))
    assert all(0 <= row["fraud_score"] <= 1 for row in rows)


def fraud_model_stream_scoring(rows: list[dict], data_dir: str) -> None:
    expected_sql = (
        'SELECT partition, "offset", transaction_id, risk_score FROM valid_messages'
    )
    assert_same_rows(drop_columns(rows, "fraud_score"), run_sql(data_dir, expected_sql))
    scores = {(row["partition"], row["offset"]): row["fraud_score"] for row in rows}
    assert all(0 <= score <= 1 for score in scores.values())
    duplicates_sql = 'SELECT list((partition, "offset")) AS positions FROM valid_messages GROUP BY value'
    for row in run_sql(data_dir, duplicates_sql):
        assert len({scores[position] for position in row["positions"]}) == 1


def account_segments(rows: list[dict], data_dir: str) -> None:
    expected_sql = """
        SELECT account_id, count(*) AS tx_count, sum(usd)::DOUBLE / count(*) AS avg_amount_usd,
               avg((transaction_type = 'PURCHASE')::INT) AS purchase_share,
               count(*) FILTER (is_flagged) / count(*) AS flagged_share
        FROM distinct_transactions GROUP BY ALL"""
    assert_same_rows(drop_columns(rows, "segment"), run_sql(data_dir, expected_sql))
    assert {row["segment"] for row in rows} <= set(range(5))


def region_traffic_forecast(rows: list[dict], data_dir: str) -> None:
    expected_sql = """
        WITH located AS (
            SELECT region, date_trunc('hour', event_ts) AS hour, TIMESTAMP '2025-03-31 12:00' AS cut
            FROM valid_records WHERE region <> ''
        ),
        history AS (
            SELECT region, cut, count(*) AS n, min(min(hour)) OVER () AS earliest
            FROM located WHERE hour < cut GROUP BY region, cut
        )
        SELECT region, hour_start,
               (SELECT count(*) FROM located WHERE region = day.region AND hour = hour_start)
                   AS actual_count,
               n / date_diff('hour', earliest, cut) AS baseline_count
        FROM (SELECT *, cut + to_hours(unnest(range(24))) AS hour_start FROM history) AS day"""
    assert_same_rows(
        drop_columns(rows, "forecast_count"), run_sql(data_dir, expected_sql)
    )
    assert all(0 <= row["forecast_count"] < math.inf for row in rows)


def transaction_anomaly_scores(rows: list[dict], data_dir: str) -> None:
    expected_sql = """
        SELECT transaction_id, account_id, is_fraud
        FROM distinct_transactions LEFT JOIN labels USING (transaction_id)"""
    assert_same_rows(
        drop_columns(rows, "anomaly_score"), run_sql(data_dir, expected_sql)
    )
    assert all(math.isfinite(row["anomaly_score"]) for row in rows)


def ranking_quality(rows: Iterable[dict], score_col: str) -> float:
    """Compute ROC AUC by comparing the scores of all fraud/non-fraud pairs."""
    labelled_df = pd.DataFrame([row for row in rows if row["is_fraud"] is not None])
    scores = labelled_df[score_col].to_numpy()
    is_fraud = labelled_df["is_fraud"].to_numpy()
    return float(np.sign(scores[is_fraud, None] - scores[~is_fraud]).mean() + 1) / 2


def _group_values(
    rows: Iterable[dict], value_col: str, *key_cols: str
) -> dict[tuple, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in key_cols)].append(row[value_col])
    return groups


def _assert_close_estimates(rows: list[dict], exact: list[dict]) -> None:
    assert_same_rows(
        drop_columns(rows, "account_estimate"), drop_columns(exact, "account_estimate")
    )
    exact_counts = {tuple(row.values())[:-1]: row["account_estimate"] for row in exact}
    for *group_key, estimate in map(dict.values, rows):
        assert estimate == pytest.approx(
            exact_counts[tuple(group_key)], rel=0.05, abs=2
        )
