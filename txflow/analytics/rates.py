"""USD conversion using quoted exchange rates instead of fixed rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, struct, when

from txflow.functions.money import sum_usd_volume
from txflow.operators.asof import as_of_join
from txflow.operators.enrichment import fixed_usd_rate
from txflow.policy import DEFAULT_POLICY, Policy

_BASE_CURRENCY = "USD"


def restate_volumes(
    transactions: DataFrame, quotes: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute volume per day and currency at fixed rates and at rates quoted as of event time.

    Restatement is retrospective, so it uses each quote's latest revision regardless of fetch time.
    """
    versions = (
        _filter_valid_quotes(quotes, policy)
        .groupBy("currency", col("quoted_at").alias("valid_from"))
        .agg(_latest_quote().alias("quote"))
    )
    converted = _with_rate(
        as_of_join(transactions, versions, "currency", "event_ts"), policy
    )
    return converted.groupBy("processing_date", "currency").agg(
        count("*").alias("tx_count"),
        count_if(col("rate_origin") == "FIXED").alias("fallback_count"),
        sum_usd_volume().cast("double").alias("fixed_volume_usd"),
        F.sum("converted_usd").alias("quoted_volume_usd"),
    )


def convert_on_arrival(
    transactions: DataFrame, quotes: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Add ``rate_origin``, ``quoted_at``, ``usd_rate`` and ``converted_usd`` to each message.

    Only quotes fetched by the message's Kafka timestamp are used, so later ones never change a row.
    """
    cumulative_window = Window.partitionBy("currency").orderBy("valid_from")
    versions = (
        _filter_valid_quotes(quotes, policy)
        .groupBy("currency", col("fetched_at").alias("valid_from"))
        .agg(_latest_quote().alias("quote"))
        .withColumn("quote", F.max("quote").over(cumulative_window))
    )
    return _with_rate(
        as_of_join(transactions, versions, "currency", "kafka_ts"), policy
    )


def _filter_valid_quotes(quotes: DataFrame, policy: Policy) -> DataFrame:
    fx_currencies = [
        currency for currency in policy.usd_rates if currency != _BASE_CURRENCY
    ]
    rate = col("usd_rate")
    return quotes.filter(
        col("currency").isin(fx_currencies) & (rate > 0) & (rate < float("inf"))
    )


def _latest_quote() -> Column:
    return F.max(struct("quoted_at", "fetched_at", "usd_rate"))


def _with_rate(df: DataFrame, policy: Policy) -> DataFrame:
    """Convert each amount to USD using the row's ``quote``, falling back to the fixed rate."""
    currency = col("currency")
    origin = when(currency == _BASE_CURRENCY, _BASE_CURRENCY).when(
        isnull("quote"), "FIXED"
    )
    rate = coalesce("quote.usd_rate", fixed_usd_rate(currency, policy))
    conversion_cols = {
        "rate_origin": origin.otherwise("QUOTED"),
        "quoted_at": col("quote.quoted_at"),
        "usd_rate": rate,
        "converted_usd": col("amount") * rate,
    }
    return df.withColumns(conversion_cols).drop("quote")
