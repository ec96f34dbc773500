"""Fraud review queues and sampling, and evaluation of risk rules against analyst verdicts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    xxhash64,
)

from txflow.functions.money import to_decimal_usd, sum_usd_volume
from txflow.functions.text import has_text
from txflow.functions.times import seconds_between
from txflow.operators.frames import null_safe_join
from txflow.operators.ordered import OrderedGroups
from txflow.operators.transactions import get_fraud_labels, get_review_status
from txflow.policy import DEFAULT_POLICY, Policy
from txflow.sources.scratch import materialize


def rank_pending_reviews(
    transactions: DataFrame, reviews: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Rank unlabelled high-risk transactions per region by descending risk score and amount."""
    output_cols = [
        "transaction_id",
        "account_id",
        "region",
        "event_ts",
        "risk_score",
        "amount_usd",
    ]
    pending = (
        transactions.filter(col("risk_score") >= policy.high_risk_score)
        .join(get_review_status(reviews), "transaction_id", "left")
        .filter(isnull("is_fraud"))
        .select(*output_cols, coalesce("open_reviews", lit(0)).alias("open_reviews"))
    )
    priority = {"by_risk": -col("risk_score"), "by_amount": -to_decimal_usd()}
    queues = OrderedGroups(
        pending.withColumns(priority), ["region"], [*priority, "transaction_id"]
    )
    return queues.running(sums={"queue_position": lit(1)}).drop(*priority)


def backtest_rules(
    transactions: DataFrame, reviews: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute a confusion matrix over labelled transactions for each risk score threshold."""
    is_fraud = col("is_fraud")

    def evaluate(threshold: float) -> Column:
        alerted = col("risk_score") >= threshold
        true_positives = count_if(alerted & is_fraud)
        return struct(
            lit(threshold).alias("threshold"),
            true_positives.alias("true_positives"),
            count_if(alerted & ~is_fraud).alias("false_positives"),
            count_if(~alerted & is_fraud).alias("false_negatives"),
            count_if(~alerted & ~is_fraud).alias("true_negatives"),
            try_divide(true_positives, count_if(alerted)).alias("precision"),
            try_divide(true_positives, count_if(is_fraud)).alias("recall"),
            sum_usd_volume(~alerted & is_fraud)
            .cast("double")
            .alias("missed_fraud_usd"),
        )

    labelled = transactions.join(get_fraud_labels(reviews), "transaction_id")
    return labelled.agg(array(*map(evaluate, policy.scores)).alias("rows")).select(
        inline("rows")
    )


def compute_review_turnaround(transactions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute exact percentiles of event-to-first-verdict time per region and risk score.

    ``disputed_count`` is the number of transactions on which the analysts' verdicts disagree.
    """
    verdicts = (
        reviews.filter(isnotnull("is_fraud"))
        .groupBy("transaction_id")
        .agg(
            F.min("reviewed_at").alias("decided_at"),
            (F.min("is_fraud") != F.max("is_fraud")).alias("disputed"),
        )
    )
    group_keys = ["region", "risk_score"]
    wait_times = (
        transactions.join(verdicts, "transaction_id")
        .withColumn("wait", seconds_between("event_ts", "decided_at"))
        .select(*group_keys, "wait", "transaction_id", "disputed")
    )
    groups = OrderedGroups(wait_times, group_keys, ["wait", "transaction_id"])
    counts = groups.aggregate(
        F.count("*").alias("decided_count"),
        count_if("disputed").alias("disputed_count"),
    )
    percentiles = {"p50_seconds": 50, "p95_seconds": 95, "max_seconds": 100}
    return null_safe_join(counts, groups.percentiles(percentiles), group_keys)


def compute_fraud_rates(labelled: DataFrame, z: float = 1.96) -> DataFrame:
    """Compute each merchant's fraud rate over labelled transactions, with a lower bound.

    The bound comes from the Wilson score interval, at 95% confidence for the default ``z``. Ranking
    by it prevents a merchant with a single fraud label from ranking first.
    """
    count = col("labelled_count")
    rate = col("fraud_rate")
    margin = z * sqrt(rate * (1 - rate) / count + (z / (2 * count)) ** 2)
    lower_bound = (rate + z**2 / (2 * count) - margin) / (1 + z**2 / count)
    return (
        labelled.filter(has_text("merchant"))
        .groupBy("merchant")
        .agg(
            F.count("*").alias("labelled_count"),
            count_if("is_fraud").alias("fraud_count"),
            sum_usd_volume(col("is_fraud")).cast("double").alias("fraud_usd"),
        )
        .withColumn("fraud_rate", col("fraud_count") / count)
        .withColumn("rate_lower_bound", greatest(lower_bound, lit(0.0)))
    )


def stratified_sample(
    transactions: DataFrame, size: int = 20, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` transactions per region and risk score, with sampling weights.

    Rows with the lowest seeded hash of their id are selected, so the sample doesn't depend on row
    order or partitioning. Each task emits at most ``size`` rows per stratum.
    """
    keys = ["region", "risk_score"]
    output_cols = ["transaction_id", "event_ts", "amount_usd"]
    transactions = materialize(transactions.select(*keys, *output_cols))
    id_hash = xxhash64(lit(seed), "transaction_id")
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(id_hash, "transaction_id")
    )
    sampled = transactions.withColumn("place", row_number).filter(col("place") <= size)
    counts = transactions.groupBy(*keys).agg(F.count("*").alias("stratum_size"))
    weight = (col("stratum_size") / least("stratum_size", lit(size))).alias("weight")
    return null_safe_join(sampled, counts, keys).select(
        *keys, "stratum_size", weight, *output_cols
    )
