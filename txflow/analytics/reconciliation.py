"""Reconciliation checks for missing, duplicate and corrected transactions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    lit,
    sha2,
    struct,
    unhex,
    when,
)

from txflow.functions.money import decimal_sum, to_decimal_usd, sum_usd_volume
from txflow.functions.text import has_text
from txflow.functions.times import seconds_between
from txflow.operators.enrichment import enrich
from txflow.operators.messages import decode_messages, may_contain
from txflow.operators.ordered import OrderedGroups
from txflow.operators.transactions import (
    RULE_FIELDS,
    metadata_entry,
    get_valid_messages,
    get_valid_records,
)
from txflow.operators.validation import filter_valid
from txflow.policy import DEFAULT_POLICY, Policy
from txflow.schemas import LOG_ORDER

# Columns compared to detect corrections. Metadata and timestamp format changes are ignored.
_CONTENT = (
    "account_id",
    "merchant",
    "amount",
    "currency",
    "transaction_type",
    "region",
    "event_ts",
    "is_flagged",
)


def reconcile_ledger(
    records: DataFrame,
    messages: DataFrame,
    source: str,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the transaction ids for which the ledger export and ``source``'s messages disagree.

    Ledger transactions older than the topic's earliest message are treated as expired, not missing.
    The inputs are unioned and aggregated rather than joined, to avoid fan-out on duplicate keys.
    """
    compare_cols = ["transaction_id", "amount", "currency", "amount_usd", "event_ts"]
    candidates = get_valid_messages(
        messages.filter(may_contain(source)), ["metadata"], policy
    )
    published = candidates.filter(metadata_entry("source") == source)
    ledger = get_valid_records(records, policy).select(
        *compare_cols, lit(True).alias("booked")
    )
    versions = (
        ledger.union(published.select(*compare_cols, lit(False)))
        .filter(has_text("transaction_id"))
        .groupBy("transaction_id", "amount", "currency", "amount_usd")
        .agg(
            count_if("booked").alias("rows"),
            count_if(~col("booked")).alias("messages"),
            F.max("event_ts").alias("newest"),
        )
    )
    in_ledger = col("rows") > 0
    in_topic = col("messages") > 0
    comparison = versions.groupBy("transaction_id").agg(
        F.sum("rows").alias("ledger_rows"),
        F.sum("messages").alias("topic_messages"),
        F.max(when(in_ledger, to_decimal_usd())).cast("double").alias("ledger_max_usd"),
        F.max(when(in_topic, to_decimal_usd())).cast("double").alias("topic_max_usd"),
        bool_or(in_ledger != in_topic).alias("differs"),
        F.max("newest").alias("newest"),
    )
    within_retention = col("newest") >= messages.agg(F.min("timestamp")).scalar()
    status = (
        when(col("ledger_rows") == 0, "NOT_IN_LEDGER")
        .when(col("topic_messages") == 0, when(within_retention, "NOT_PUBLISHED"))
        .when(col("differs"), "AMOUNT_DIFFERS")
    )
    metric_cols = ["ledger_rows", "topic_messages", "ledger_max_usd", "topic_max_usd"]
    classified = comparison.select(
        "transaction_id", status.alias("status"), *metric_cols
    )
    return classified.filter(isnotnull("status"))


def find_duplicate_deliveries(
    messages: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find transactions with multiple valid messages, and the USD volume added after the first.

    Payloads are compared by their SHA-256 digests, which keeps them out of the shuffle.
    """
    decoded = decode_messages(messages, RULE_FIELDS, keep_payload=True)
    delivery = struct(*LOG_ORDER, to_decimal_usd().alias("usd"))
    payload_stats = (
        enrich(filter_valid(decoded, policy), policy)
        .filter(has_text("transaction_id"))
        .groupBy("transaction_id", unhex(sha2("payload", 256)))
        .agg(
            count("*").alias("deliveries"),
            F.min(delivery).alias("first"),
            F.max("kafka_ts").alias("last"),
            sum_usd_volume().alias("volume"),
        )
    )
    first_delivery = F.min("first")
    transactions = payload_stats.groupBy("transaction_id").agg(
        F.sum("deliveries").alias("delivery_count"),
        count("*").alias("payload_count"),
        first_delivery["kafka_ts"].alias("first_logged_at"),
        F.max("last").alias("last_logged_at"),
        (decimal_sum("volume") - first_delivery["usd"])
        .cast("double")
        .alias("excess_usd"),
    )
    return transactions.filter(col("delivery_count") > 1)


def find_corrections(transactions: DataFrame) -> DataFrame:
    """Find messages that differ from the same transaction's previous one, and list the changes."""
    deliveries = transactions.filter(has_text("transaction_id")).select(
        "transaction_id", *LOG_ORDER, *_CONTENT, to_decimal_usd().alias("usd")
    )
    previous = col("previous")
    changed_fields = [
        when(~col(name).eqNullSafe(previous[name]), name) for name in _CONTENT
    ]
    return (
        OrderedGroups(deliveries, ["transaction_id"], LOG_ORDER)
        .with_previous("kafka_ts", "usd", *_CONTENT)
        .filter(previous.isNotNull())
        .select(
            "transaction_id",
            *LOG_ORDER,
            concat_ws(",", *changed_fields).alias("changed_fields"),
            (col("usd") - previous["usd"]).cast("double").alias("change_usd"),
            seconds_between(previous["kafka_ts"], "kafka_ts").alias("seconds_after"),
        )
        .filter(col("changed_fields") != "")
    )


def reconcile_outputs(
    messages: DataFrame, detail: DataFrame, dead_letters: DataFrame
) -> DataFrame:
    """Reconcile topic messages against stored detail rows and dead letters, per partition.

    ``missing_count`` counts messages in neither output. ``doubled_count`` counts those with
    multiple detail rows, or with both a detail row and a dead letter; duplicate dead letters alone
    are allowed. ``expired_count`` counts offsets that are in an output but not in the topic.
    """
    message_keys = ["partition", "offset"]
    datasets = {"topic": messages, "detail": detail, "letters": dead_letters}
    tagged = (
        df.select(*message_keys, lit(name).alias("side"))
        for name, df in datasets.items()
    )
    offset_counts = (
        reduce(DataFrame.union, tagged)
        .groupBy(*message_keys)
        .agg(*(count_if(col("side") == name).alias(name) for name in datasets))
    )
    in_topic, in_detail, in_dlq = (col(name) > 0 for name in datasets)
    return offset_counts.groupBy("partition").agg(
        count_if(in_topic).alias("message_count"),
        count_if(in_topic & in_detail).alias("stored_count"),
        count_if(in_topic & in_dlq).alias("rejected_count"),
        count_if(~in_detail & ~in_dlq).alias("missing_count"),
        count_if((col("detail") > 1) | (in_detail & in_dlq)).alias("doubled_count"),
        count_if(~in_topic).alias("expired_count"),
    )
