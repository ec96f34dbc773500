"""Queries that each run one optional streaming sink over the archive and return its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txflow.plans.runs import (
    create_archive_job,
    stream_full_archive,
    stream_archive_in_batches,
)
from txflow.sources.inputs import Inputs
from txflow.streaming import monitors


def dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only the first message per transaction, regardless of how late duplicates arrive."""
    return stream_archive_in_batches(spark, data_dir, monitors.deduplicated)


def account_profile_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals and latest activity per account from a table updated after each batch."""
    return stream_archive_in_batches(spark, data_dir, monitors.account_profiles)


def rolling_merchant_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-merchant statistics for closed five-minute windows that slide every minute."""
    return stream_full_archive(spark, data_dir, monitors.rolling_stats)


def account_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closed sessions per account, allowing at most five minutes between transactions."""
    return stream_full_archive(spark, data_dir, monitors.sessions)


def approx_active_accounts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate count of active accounts per region and closed hourly window."""
    return stream_full_archive(spark, data_dir, monitors.active_accounts)


def velocity_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert each time an account starts a burst of five transactions in ten minutes."""
    return stream_full_archive(spark, data_dir, monitors.velocity_alerts)


def reject_rate_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30-minute windows in which a producer's reject rate exceeded 20%."""
    return stream_full_archive(spark, data_dir, monitors.reject_alerts)


def refund_match_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join refunds to the purchases they reference, if those are at most six hours older."""
    return stream_full_archive(spark, data_dir, monitors.refund_pairs)


def quoted_rate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each valid message to USD at the latest rate known as of its Kafka timestamp."""
    job = create_archive_job(spark, data_dir, "converted")
    sink = monitors.converted(job, lambda: Inputs(spark, data_dir).quotes)
    job.run(sink)
    return sink.read()
