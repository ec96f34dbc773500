"""Standard views of the transaction feed, shared by the reports."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, try_element_at, when

from txflow.functions.text import has_text, serialize_map
from txflow.operators.enrichment import enrich
from txflow.operators.messages import ALL_FIELDS, decode_messages, with_event_time
from txflow.operators.validation import CHECKED_FIELDS, filter_valid
from txflow.policy import DEFAULT_POLICY, Policy

# Record fields required by validation and enrichment.
RULE_FIELDS = (*CHECKED_FIELDS, "is_flagged")

# For each transaction id, deduplication keeps the row that sorts highest by these columns.
_DEDUP_ORDER = (
    "event_ts",
    "amount",
    "is_flagged",
    "account_id",
    "currency",
    "transaction_type",
    "merchant",
    "region",
)


def metadata_entry(name: str) -> Column:
    """Extract a ``metadata`` entry as a column of the same name; null if the key is missing."""
    return try_element_at("metadata", lit(name)).alias(name)


def get_valid_messages(
    messages: DataFrame,
    fields: Collection[str] = ALL_FIELDS,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return a topic's valid messages, decoded and enriched, for batch or streaming input.

    Only the record fields in ``RULE_FIELDS`` or ``fields`` are parsed.
    """
    decoded_df = decode_messages(messages, {*RULE_FIELDS, *fields})
    return enrich(filter_valid(decoded_df, policy), policy)


def get_valid_records(records: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return the valid records, enriched but not deduplicated."""
    return enrich(filter_valid(with_event_time(records), policy), policy)


def deduplicate_transactions(
    records: DataFrame,
    metadata_keys: Sequence[str] = (),
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return one enriched row per transaction id.

    Only valid records with non-empty transaction and account ids are considered. The selected row
    depends only on row content, and partial aggregation removes duplicates before the shuffle.
    Metadata is the final tiebreaker and the widest column, so it is read only if ``metadata_keys``
    are requested. Those entries are returned as columns.
    """
    dedup_cols = [col(name) for name in _DEDUP_ORDER]
    if metadata_keys:
        dedup_cols += [
            serialize_map("metadata").alias("metadata_text"),
            *map(metadata_entry, metadata_keys),
        ]
    deduplicated_df = (
        filter_valid(with_event_time(records), policy)
        .filter(has_text("transaction_id") & has_text("account_id"))
        .groupBy("transaction_id")
        .agg(F.max(struct(*dedup_cols)).alias("content"))
    )
    return enrich(
        deduplicated_df.select("transaction_id", "content.*").drop("metadata_text"),
        policy,
    )


def get_review_status(reviews: DataFrame) -> DataFrame:
    """Return the ``is_fraud`` label and ``open_reviews`` count for each reviewed transaction.

    The label is the latest non-null verdict, or null if all reviews are undecided.
    """
    has_verdict = col("is_fraud").isNotNull()
    verdict = when(has_verdict, struct("reviewed_at", "review_id", "is_fraud"))
    return reviews.groupBy("transaction_id").agg(
        F.max(verdict)["is_fraud"].alias("is_fraud"),
        count_if(~has_verdict).alias("open_reviews"),
    )


def get_fraud_labels(reviews: DataFrame) -> DataFrame:
    """Return ``transaction_id`` and ``is_fraud`` for each labelled transaction."""
    return (
        get_review_status(reviews)
        .filter(col("is_fraud").isNotNull())
        .drop("open_reviews")
    )


def get_labelled_transactions(
    records: DataFrame, reviews: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Inner-join the deduplicated transactions with their ``is_fraud`` labels."""
    return deduplicate_transactions(records, policy=policy).join(
        get_fraud_labels(reviews), "transaction_id"
    )
