"""Queries that fit a model to the input and return predictions for all applicable rows."""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from txflow.models.anomalies import anomaly_scores
from txflow.models.forecast import forecast_traffic
from txflow.models.fraud import FraudModel, train_and_evaluate
from txflow.models.segments import SegmentModel, build_account_features
from txflow.operators.transactions import (
    deduplicate_transactions,
    get_labelled_transactions,
    get_fraud_labels,
    get_valid_records,
)
from txflow.plans.runs import create_archive_job
from txflow.sources.inputs import Inputs
from txflow.sources.scratch import materialize, new_scratch_path
from txflow.streaming import monitors

log = logging.getLogger(__name__)

TRAIN_BEFORE = datetime(2025, 3, 28, tzinfo=timezone.utc)
FORECAST_FROM = datetime(2025, 3, 31, 12, tzinfo=timezone.utc)


def fraud_model_training(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Fit and save a fraud model on data before ``train_before``; score all labelled transactions.

    Test set ranking metrics for the model and the rules are logged and saved alongside the model.
    """
    evaluation = train_and_evaluate(
        _load_labelled_transactions(spark, data_dir),
        train_before,
        new_scratch_path(spark, "model"),
    )
    log.info("ranking quality on the test transactions: %s", evaluation.quality)
    return evaluation.scored


def fraud_model_stream_scoring(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Fit and save a fraud model, then score the topic's stream with the saved model."""
    job = create_archive_job(spark, data_dir, "fraud_scores")
    train_df = _load_labelled_transactions(spark, data_dir).filter(
        col("event_ts") < train_before
    )
    sink = monitors.fraud_scores(job, FraudModel.train(train_df, job.path_of("model")))
    job.run(sink)
    return sink.read()


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into five behavioural segments and save the model for new accounts."""
    transactions_df = deduplicate_transactions(Inputs(spark, data_dir).records)
    features_df = materialize(build_account_features(transactions_df))
    if features_df.isEmpty():
        return features_df.withColumn("segment", lit(0))
    model = SegmentModel.fit(features_df)
    model.save(new_scratch_path(spark, "segment_model"))
    return model.assign(features_df)


def region_traffic_forecast(
    spark: SparkSession, data_dir: str, cut: datetime = FORECAST_FROM
) -> DataFrame:
    """Return forecast, baseline and actual hourly traffic per region for 24 hours from ``cut``."""
    return forecast_traffic(get_valid_records(Inputs(spark, data_dir).records), cut)


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each transaction is for its account. Labels are for evaluation only."""
    inputs = Inputs(spark, data_dir)
    scores_df = anomaly_scores(deduplicate_transactions(inputs.records))
    labelled_df = scores_df.join(
        get_fraud_labels(inputs.reviews), "transaction_id", "left"
    )
    return labelled_df.select(
        "transaction_id", "account_id", "is_fraud", "anomaly_score"
    )


def _load_labelled_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return get_labelled_transactions(inputs.records, inputs.reviews)
