"""Data quality metrics, profiling and drift detection for the transaction feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    isnotnull,
    length,
    lit,
    log,
    map_entries,
    struct,
    transform,
    unix_date,
    when,
)
from pyspark.sql.types import StringType

from txflow import schemas
from txflow.functions.money import AMOUNT_TYPE, to_decimal_usd, sum_usd_volume
from txflow.functions.payloads import object_shape, parse_shape_fields
from txflow.functions.text import normalize_text
from txflow.functions.times import HOUR, period_start
from txflow.operators import validation
from txflow.operators.enrichment import enrich
from txflow.operators.frames import all_of, mode_by_count, evaluate_once, share_of_total
from txflow.operators.messages import decode_messages, parse_record, with_event_time
from txflow.operators.transactions import metadata_entry
from txflow.operators.validation import CHECKED_FIELDS, rules, with_dq_status
from txflow.policy import DEFAULT_POLICY, Policy
from txflow.sources.scratch import materialize

_REASON_COLUMNS = {
    "amount_rejects": validation.AMOUNT_OUT_OF_RANGE,
    "currency_rejects": validation.INVALID_CURRENCY,
    "type_rejects": validation.INVALID_TRANSACTION_TYPE,
    "missing_rejects": validation.MISSING_REQUIRED_FIELD,
}

# Bin edges of the amount drift histogram, in USD.
AMOUNT_BIN_EDGES = (3, 10, 30, 100, 300, 1_000, 3_000, 10_000)


def summarise_hourly_quality(
    messages: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return message counts, rejects by reason and the reject rate per log hour and source."""
    validated = with_dq_status(
        decode_messages(messages, [*CHECKED_FIELDS, "metadata"]), policy
    )
    hour = period_start("kafka_ts", HOUR).alias("log_hour")
    reason = col("dq_reason")
    return validated.groupBy(hour, metadata_entry("source")).agg(
        count("*").alias("message_count"),
        count_if(reason.isNull()).alias("valid_count"),
        *(
            count_if(reason == code).alias(name)
            for name, code in _REASON_COLUMNS.items()
        ),
        (count(reason) / count("*")).alias("reject_rate"),
    )


def count_failure_combinations(
    messages: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count messages per combination of failed validation rules. A null field fails its rule."""
    failures = [when(rule.holds, None).otherwise(rule.column) for rule in rules(policy)]
    failed_rules = concat_ws(",", *failures).alias("failed_rules")
    rule_count = sum(failure.isNotNull().cast("int") for failure in failures).alias(
        "rule_count"
    )
    return (
        decode_messages(messages, CHECKED_FIELDS)
        .groupBy(failed_rules, rule_count)
        .agg(count("*").alias("message_count"))
        .withColumn("share", share_of_total("message_count"))
    )


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Report the top-level fields and JSON types observed for each schema version.

    There are few distinct payload shapes, so messages are aggregated by shape before exploding.
    """
    parsed = messages.withColumn(
        "record", evaluate_once(parse_record(["metadata"]))
    ).filter(isnotnull("record"))
    shape = object_shape(col("value").cast("string")).alias("shape")
    shape_counts = (
        parsed.select("timestamp", "record.metadata", shape)
        .groupBy(metadata_entry("schema_version"), "shape")
        .agg(
            count("*").alias("messages"),
            F.min("timestamp").alias("first"),
            F.max("timestamp").alias("last"),
        )
    )
    in_schema = col("field_name").isin(schemas.RECORD_SCHEMA.names).alias("in_schema")
    return (
        shape_counts.select("*", inline(parse_shape_fields(col("shape"))))
        .groupBy("schema_version", "field_name", "json_type", in_schema)
        .agg(
            F.sum("messages").alias("message_count"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
    )


def profile_fields(records: DataFrame) -> DataFrame:
    """Profile completeness, cardinality, length and mode of each string field and metadata key."""

    def field_struct(name: Column, value: Column) -> Column:
        return struct(name.alias("field_name"), value.alias("value"))

    names = [
        field.name
        for field in schemas.RECORD_SCHEMA
        if isinstance(field.dataType, StringType)
    ]
    string_fields = array(*(field_struct(lit(name), col(name)) for name in names))
    metadata_fields = transform(
        map_entries("metadata"),
        lambda entry: field_struct(
            concat(lit("metadata."), entry["key"]), entry["value"]
        ),
    )
    value_counts = (
        records.select(
            inline(coalesce(concat(string_fields, metadata_fields), string_fields))
        )
        .groupBy("field_name", "value")
        .agg(count("value").alias("rows"))
    )
    # Add default rows so the schema's string fields are reported even for an empty table.
    defaults = records.sparkSession.range(1).select(
        explode(lit(names)), lit(None), lit(0)
    )
    profile = value_counts.union(defaults).groupBy("field_name")
    profile = profile.agg(
        F.sum("rows").alias("filled"),
        F.sum(when(col("value") == "", col("rows")).otherwise(0)).alias("empty_count"),
        count("value").alias("distinct_count"),
        F.max(length("value")).alias("max_length"),
        mode_by_count("value", "rows").alias("top_value"),
        F.max("rows").alias("top_count"),
    )
    null_count = records.agg(count("*")).scalar() - col("filled")
    return profile.select(
        "field_name", null_count.alias("null_count"), *profile.columns[2:]
    )


def find_merchant_name_variants(transactions: DataFrame) -> DataFrame:
    """Find merchant names that differ only in case, surrounding spaces or Unicode form.

    The most frequent variant in each group is returned as ``preferred_merchant``.
    """
    variants = materialize(
        transactions.filter(isnotnull("merchant"))
        .groupBy("merchant")
        .agg(
            count("*").alias("tx_count"),
            sum_usd_volume().cast("double").alias("volume_usd"),
        )
        .withColumn("folded", normalize_text("merchant"))
    )
    variant_groups = (
        variants.filter(col("folded") != "")
        .groupBy("folded")
        .agg(
            mode_by_count("merchant", "tx_count").alias("preferred_merchant"),
            count("*").alias("spelling_count"),
        )
        .filter(col("spelling_count") > 1)
    )
    return variants.join(variant_groups, "folded").select(
        "merchant", "preferred_merchant", "spelling_count", "tx_count", "volume_usd"
    )


def simulate_usd_limits(
    records: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count records and accounts by currency, current outcome and outcome under USD limits."""

    def classify_outcome(amount: Column) -> Column:
        in_range = coalesce(
            amount.between(policy.min_amount, policy.max_amount), lit(False)
        )
        tiers = [when(amount > tier.above, tier.name) for tier in policy.risk_tiers]
        override = when(~in_range, "REJECTED").when(col("is_flagged"), "FLAGGED")
        return coalesce(override, *tiers, lit("LOW"))

    passes_other_rules = all_of(
        rule.holds for rule in rules(policy) if rule.column != "amount"
    )
    candidates = with_event_time(records).filter(
        passes_other_rules & isnotnull("amount")
    )
    amount_usd = col("amount_usd").try_cast(AMOUNT_TYPE).cast("double")
    return (
        enrich(candidates, policy)
        .withColumn("dollars", amount_usd)
        .groupBy(
            "currency",
            classify_outcome(col("amount")).alias("current_outcome"),
            classify_outcome(col("dollars")).alias("dollar_outcome"),
        )
        .agg(
            count("*").alias("record_count"),
            count_distinct("account_id").alias("account_count"),
        )
    )


def compute_amount_drift(
    transactions: DataFrame,
    baseline_days: int = 7,
    bin_edges: Sequence[int] = AMOUNT_BIN_EDGES,
) -> DataFrame:
    """Compute the population stability index (PSI) of USD amounts per source and day.

    Each day is compared with the preceding ``baseline_days``. A PSI above 0.25 usually indicates
    drift. Additive smoothing of 0.5 per bin keeps the PSI finite when a bin is empty. The PSI is
    null if there is no baseline.
    """
    bin_index = sum((to_decimal_usd() >= edge).cast("int") for edge in bin_edges)
    bin_cols = [f"band_{i}" for i in range(len(bin_edges) + 1)]
    histograms = (
        transactions.withColumn("band", bin_index)
        .groupBy(metadata_entry("source"), "processing_date")
        .agg(
            count("*").alias("tx_count"),
            *(
                count_if(col("band") == i).alias(name)
                for i, name in enumerate(bin_cols)
            ),
        )
    )
    date_window = Window.partitionBy("source").orderBy(unix_date("processing_date"))
    baselines = {
        f"past_{name}": F.sum(name).over(date_window.rangeBetween(-baseline_days, -1))
        for name in ("tx_count", *bin_cols)
    }

    def psi_term(name: str) -> Column:
        actual, expected = (
            (col(prefix + name) + 0.5) / (col(f"{prefix}tx_count") + len(bin_cols) / 2)
            for prefix in ("", "past_")
        )
        return (actual - expected) * log(actual / expected)

    return histograms.withColumns(baselines).select(
        "source",
        "processing_date",
        "tx_count",
        coalesce("past_tx_count", lit(0)).alias("baseline_count"),
        sum(map(psi_term, bin_cols)).alias("stability_index"),
    )
