"""Optional outputs of the streaming job: live tables, alerts and derived streams."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame

from txflow.analytics.rates import convert_on_arrival
from txflow.maintenance.merges import (
    AccountProfiles,
    CompleteStatistics,
    CurrentTransactions,
    MergedTable,
)
from txflow.models.fraud import FraudModel
from txflow.operators.validation import with_dq_status
from txflow.session import shuffle_partitions
from txflow.sources.deliveries import foreach_batch_writer
from txflow.streaming import stateful
from txflow.streaming.bursts import detect_bursts
from txflow.streaming.job import Job
from txflow.streaming.refunds import RefundRouter
from txflow.streaming.sinks import Sink, create_foreach_batch_sink, create_parquet_sink

_SHARDS_PER_PARTITION = 16

# Each purchase is replicated to every refund salt bucket and stays in state for hours, so the
# bucket count must not grow with the cluster.
_REFUND_SALT_BUCKETS = 2


def deduplicated(job: Job) -> Sink:
    """Create a sink that deduplicates transactions retried or resent by producers."""
    output_columns = [
        "kafka_ts",
        "transaction_id",
        "account_id",
        "event_ts",
        "amount_usd",
    ]
    messages = job.transactions([]).select("partition", "offset", *output_columns)
    df = stateful.deduplicate_transactions(messages)
    return create_foreach_batch_sink(
        "deduplicated", df, job.path_of("deduplicated"), mode="update"
    )


def rolling_stats(job: Job) -> Sink:
    """Create a sink for per-merchant statistics over five-minute windows sliding every minute."""
    df = stateful.compute_rolling_merchant_statistics(
        job.transactions(["merchant"]), policy=job.policy
    )
    return _create_table_sink(job, "rolling_stats", df)


def sessions(job: Job) -> Sink:
    """Create a sink for each account's closed session windows."""
    df = stateful.sessionize_transactions(job.transactions([]), policy=job.policy)
    return _create_table_sink(job, "sessions", df)


def active_accounts(job: Job) -> Sink:
    """Create a sink for the approximate count of active accounts per region and hour."""
    df = stateful.count_active_accounts(job.transactions(["region"]), policy=job.policy)
    return _create_table_sink(job, "active_accounts", df)


def velocity_alerts(job: Job) -> Sink:
    """Create a sink that writes an alert when an account starts a burst of transactions."""
    num_shards = job.pinned(
        "shards", lambda: _SHARDS_PER_PARTITION * shuffle_partitions(job.spark)
    )
    df = detect_bursts(job.transactions([]), num_shards, policy=job.policy)
    return _create_table_sink(job, "velocity_alerts", df)


def reject_alerts(job: Job) -> Sink:
    """Create a sink that writes an alert when a producer's reject rate exceeds 20%."""
    validated_df = with_dq_status(job.decoded(["metadata"]), job.policy)
    df = stateful.detect_high_reject_rates(validated_df, policy=job.policy)
    return _create_table_sink(job, "reject_alerts", df)


def refund_pairs(job: Job) -> Sink:
    """Create a sink for refunds joined to their purchases within the refund window."""
    router = RefundRouter(
        job, stateful.select_refund_join_candidates(job.transactions(["metadata"]))
    )
    num_partitions = job.pinned("refund_width", lambda: shuffle_partitions(job.spark))
    salt_buckets = math.ceil(math.sqrt(num_partitions)), min(
        num_partitions, _REFUND_SALT_BUCKETS
    )
    stream_pairs = stateful.match_refunds(
        router.waiting(), *salt_buckets, policy=job.policy
    )
    sink = _create_table_sink(job, "refund_pairs", stream_pairs.union(router.settled()))
    return sink._replace(upstream=router.sink())


def converted(job: Job, read_quotes: Callable[[], DataFrame]) -> Sink:
    """Create a sink that converts transactions to USD, reloading rate quotes for every batch."""

    def convert_batch(batch_df: DataFrame) -> DataFrame:
        return convert_on_arrival(batch_df, read_quotes(), job.policy).drop("kafka_ts")

    columns = [
        "partition",
        "offset",
        "kafka_ts",
        "transaction_id",
        "currency",
        "amount",
    ]
    df = job.transactions([]).select(*columns)
    return create_foreach_batch_sink(
        "converted", df, job.path_of("converted"), convert_batch
    )


def fraud_scores(job: Job, model: FraudModel) -> Sink:
    """Create a sink for each valid message's model fraud score and rule-based risk score."""
    scored_df = model.score(job.transactions())
    columns = ["partition", "offset", "transaction_id", "risk_score", "fraud_score"]
    return _create_table_sink(job, "fraud_scores", scored_df.select(*columns))


def account_profiles(job: Job) -> Sink:
    """Create a sink that upserts totals and latest activity per account."""
    return _create_merge_sink(job, "account_profiles", AccountProfiles)


def current_transactions(job: Job) -> Sink:
    """Create a sink that upserts the latest version of each transaction."""
    return _create_merge_sink(job, "current_transactions", CurrentTransactions)


def complete_statistics(job: Job) -> Sink:
    """Create a sink that upserts window statistics, including corrections from very late data."""
    return _create_merge_sink(job, "complete_statistics", CompleteStatistics)


def _create_table_sink(job: Job, name: str, df: DataFrame) -> Sink:
    return create_parquet_sink(name, df, job.path_of(name))


def _create_merge_sink(job: Job, name: str, table_cls: type[MergedTable]) -> Sink:
    table = table_cls(job.spark, job.path_of(name), job.policy)
    writer = foreach_batch_writer(job.transactions(table.fields), table.merge)
    return Sink(name, writer, table.read)
