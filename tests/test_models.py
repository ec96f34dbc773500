"""Test which inputs affect the models and sampling. ``test_queries`` evaluates their quality."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, crc32

from tests import properties
from tests.building import NOON, record, records
from tests.comparing import assert_same_rows, collect_rows, collect_sorted_values
from txflow.analytics.reviews import stratified_sample
from txflow.models.anomalies import anomaly_scores
from txflow.models.forecast import forecast_traffic
from txflow.models.fraud import FraudModel, ranking_quality, train_and_evaluate
from txflow.models.segments import SegmentModel, build_account_features
from txflow.operators.transactions import deduplicate_transactions, get_valid_records


def test_future_labels_do_not_leak_into_fraud_model(spark, tmp_path):
    rows = (record(f"t{n}", n - 20, amount=10.0 + 900 * (n % 2)) for n in range(40))
    df = get_valid_records(records(spark, *rows))
    is_large = col("amount") > 100
    is_train = col("event_ts") < NOON
    baseline, flipped = (
        train_and_evaluate(df.withColumn("is_fraud", label), NOON, str(tmp_path / name))
        for name, label in (("honest", is_large), ("reversed", is_large == is_train))
    )
    scores = (
        collect_rows(result.scored.drop("is_fraud")) for result in (baseline, flipped)
    )
    assert_same_rows(*scores)
    assert baseline.quality == {"fraud_score": 1.0, "risk_score": 0.5}
    assert flipped.quality["fraud_score"] == 0.0

    unseen_df = records(
        spark, record(merchant=None, region="MOON", is_flagged=None, metadata=None)
    )
    scored_df = FraudModel.load(str(tmp_path / "honest")).score(
        get_valid_records(unseen_df)
    )
    assert 0 < collect_sorted_values(scored_df, "fraud_score")[0] < 1


def test_fraud_model_converges_with_high_cardinality_merchants(
    spark, tmp_path, monkeypatch
):
    rows = (record(f"t{n}", merchant=f"shop {n % 1_500}") for n in range(9_000))
    is_fraud = crc32("merchant") % 4 == 0
    labelled_df = get_valid_records(records(spark, *rows)).withColumn(
        "is_fraud", is_fraud
    )
    scored_df = FraudModel.train(labelled_df, str(tmp_path / "model")).score(
        labelled_df
    )
    assert (
        collect_sorted_values(
            ranking_quality(scored_df, "fraud_score"), "ranking_quality"
        )[0]
        > 0.99
    )
    # At the optimum, the scores sum to the fraud count, apart from the two blank training examples.
    assert (
        abs(scored_df.select(F.sum("fraud_score") - count_if("is_fraud")).first()[0])
        < 2
    )

    monkeypatch.setattr("txflow.models.fraud._LAST_STEP", 2)
    with pytest.raises(ArithmeticError, match="converge"):
        FraudModel.train(labelled_df, str(tmp_path / "hasty"), buckets=512)


def test_roc_auc_matches_pairwise_reference(spark):
    labelled_df = spark.range(500).selectExpr(
        "id % 3 = 0 AS is_fraud", "id % 7 - id % 3 AS points"
    )
    (auc,) = collect_sorted_values(
        ranking_quality(labelled_df, "points"), "ranking_quality"
    )
    assert auc == pytest.approx(
        properties.ranking_quality(collect_rows(labelled_df), "points")
    )


def test_saved_segment_model_clusters_new_account_with_similar_accounts(
    spark, tmp_path
):
    def make_features(**amounts):
        rows = (
            record(account_id, account_id=account_id, amount=usd)
            for account_id, usd in amounts.items()
        )
        return build_account_features(get_valid_records(records(spark, *rows)))

    SegmentModel.fit(make_features(a=1.0, b=2.0, c=900.0), segments=2).save(
        str(tmp_path / "model")
    )
    assigned_df = SegmentModel.load(str(tmp_path / "model")).assign(
        make_features(a=1.0, c=900.0, d=700.0)
    )
    segments = dict(collect_sorted_values(assigned_df, "account_id", "segment"))
    assert segments["a"] != segments["c"] == segments["d"]


def test_forecast_captures_daily_seasonality_and_ignores_future_data(spark):
    def forecast_counts(rows):
        forecast_df = forecast_traffic(get_valid_records(records(spark, *rows)), NOON)
        return [
            count
            for _, count in collect_sorted_values(
                forecast_df, "hour_start", "forecast_count"
            )
        ]

    history = [record(minute=-24 * 60 * day) for day in (1, 2, 3)] * 10
    counts = forecast_counts(history)
    assert counts == forecast_counts(history + [record(minute=300)] * 99)
    assert counts[0] == max(counts)
    assert sum(counts) == pytest.approx(10, rel=0.05)


def test_forecast_uses_twelve_week_old_history(spark):
    rows = record(minute=-24 * 60), record(minute=-12 * 7 * 24 * 60, region="OLD")
    forecast_df = forecast_traffic(get_valid_records(records(spark, *rows)), NOON)
    assert (
        max(
            collect_sorted_values(
                forecast_df.filter("region = 'OLD'"), "forecast_count"
            )
        )
        > 0
    )


def test_unusual_amount_or_region_for_account_gets_highest_anomaly_score(spark):
    typical_rows = [
        record(f"t{n}", 100 * n, amount=20.0 + n % 3, is_flagged=n == 0)
        for n in range(30)
    ]
    high_value_rows = [
        record(f"w{n}", 100 * n, amount=5_000.0, account_id="bob") for n in range(30)
    ]
    outliers = [
        record("large", 50, amount=5_000.0),
        record("abroad", 150, region="SOUTH"),
    ]
    scores_df = anomaly_scores(
        deduplicate_transactions(
            records(spark, *typical_rows, *high_value_rows, *outliers)
        )
    )
    ranked = collect_sorted_values(scores_df, "anomaly_score", "transaction_id")
    assert {tx_id for _, tx_id in ranked[-2:]} == {"large", "abroad"}


def test_stratified_sample_depends_on_seed_but_not_row_order_or_duplicates(spark):
    def collect_sample(rows, seed=0):
        sample_df = stratified_sample(
            deduplicate_transactions(records(spark, *rows)), 5, seed
        )
        return collect_sorted_values(sample_df, "transaction_id", "weight")

    rows = [record(f"t{n}") for n in range(50)]
    assert (
        collect_sample(rows)
        == collect_sample(rows[::-1] + rows[:9])
        != collect_sample(rows, seed=1)
    )
