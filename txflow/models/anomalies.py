"""Unsupervised anomaly scoring of transactions against per-account profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, greatest, lit, log, log1p, sqrt

from txflow.functions.times import HOUR, period_index
from txflow.operators.salting import SaltedRows
from txflow.sources.scratch import materialize

# Weight of the population prior in each account's profile, as a pseudo-count of transactions.
_PRIOR_TRANSACTIONS = 3.0
_MIN_VARIANCE = 0.01


def anomaly_scores(transactions: DataFrame) -> DataFrame:
    """Score each distinct transaction for amount, region and velocity anomalies.

    The score is the sum of three negative log-likelihoods under the account's profile. Amount and
    region use leave-one-out statistics smoothed with a prior, so an outlier is excluded from its
    account's baseline and a new account still gets a score.
    """
    observations = materialize(
        transactions.select(
            "transaction_id",
            "account_id",
            "region",
            period_index("event_ts", HOUR).alias("hour"),
            log("amount_usd").alias("size"),
        )
    )
    group_keys = ["account_id", "region", "hour"]
    hourly_stats = materialize(
        observations.groupBy(*group_keys).agg(
            F.count("*").alias("in_hour"),
            F.sum("size").alias("sum"),
            F.sum(col("size") ** 2).alias("squares"),
        )
    )
    count = F.sum("in_hour")
    mean = F.sum("sum") / count
    global_stats = hourly_stats.agg(
        mean.alias("mean"),
        greatest(F.sum("squares") / count - mean**2, lit(_MIN_VARIANCE)).alias(
            "variance"
        ),
        count_distinct("hour").alias("hours"),
    ).first()

    region_counts = hourly_stats.groupBy("account_id", "region").agg(
        count.alias("in_region")
    )
    account_stats = hourly_stats.groupBy("account_id").agg(
        count.alias("total"),
        F.sum("sum").alias("sum"),
        F.sum("squares").alias("squares"),
    )
    profiles = SaltedRows(
        hourly_stats.select(*group_keys, "in_hour"), ["account_id", "region"]
    ).join(region_counts.join(account_stats, "account_id"))
    score = (
        _amount_anomaly_score(lit(global_stats["mean"]), lit(global_stats["variance"]))
        + _region_anomaly_score()
        + _velocity_anomaly_score(lit(global_stats["hours"]))
    )
    joined = SaltedRows(observations, group_keys).join(profiles)
    return joined.select("transaction_id", "account_id", score.alias("anomaly_score"))


def _amount_anomaly_score(prior_mean: Column, prior_variance: Column) -> Column:
    """Score the amount under a log-normal model. Values below the account's mean score 0."""
    log_amount = col("size")
    weight = col("total") - 1 + _PRIOR_TRANSACTIONS
    mean = (col("sum") - log_amount + _PRIOR_TRANSACTIONS * prior_mean) / weight
    prior_squares = _PRIOR_TRANSACTIONS * (prior_variance + prior_mean**2)
    variance = (col("squares") - log_amount**2 + prior_squares) / weight - mean**2
    excess = greatest(log_amount - mean, lit(0.0))
    return excess**2 / (2 * greatest(variance, lit(_MIN_VARIANCE)))


def _region_anomaly_score() -> Column:
    """Score the region by its smoothed frequency among the account's other transactions."""
    return -log((col("in_region") - 0.5) / col("total"))


def _velocity_anomaly_score(observed_hours: Column) -> Column:
    """Score the count of other transactions in the hour against the account's mean Poisson rate."""
    expected = col("total") / observed_hours
    excess = greatest(col("in_hour") - 1 - expected, lit(0.0))
    return log1p(excess / sqrt(expected + expected**2))
