"""Kafka topic health checks: offset gaps, key distribution and hot keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lag,
    lit,
    max_by,
    min_by,
    octet_length,
    pmod,
    spark_partition_id,
    struct,
    when,
)

from txflow.functions.text import decode_utf8
from txflow.operators.frames import mode_by_count, share_of_total
from txflow.operators.messages import parse_record

# Work on a partition is split into blocks of this many offsets.
OFFSETS_PER_BLOCK = 65_536

# A frequent-items sketch that tracks k values has a count error of at most 3.5 / k of all rows.
_MAX_SKETCH_ITEMS = 3_000
_SKETCH_MERGE_GROUPS = 256


def find_offset_gaps(
    messages: DataFrame, block_size: int = OFFSETS_PER_BLOCK
) -> DataFrame:
    """Find missing offset ranges between consecutive messages in each partition.

    Offsets are compared within blocks and then across block boundaries, so no task has to sort a
    whole partition.
    """

    def build_pair_cols(earlier: Column, later: Column) -> list[Column]:
        return [col("partition"), earlier.alias("before"), later.alias("after")]

    message = struct("offset", "timestamp")
    blocks = messages.withColumn(
        "block", call_function("div", "offset", lit(block_size))
    )
    block_window = Window.partitionBy("block", "partition").orderBy("offset")
    within_block_pairs = blocks.select(
        *build_pair_cols(lag(message).over(block_window), message)
    )

    block_bounds = blocks.groupBy("partition", "block").agg(
        struct(F.min("offset"), min_by("timestamp", "offset")).alias("head"),
        struct(F.max("offset"), max_by("timestamp", "offset")).alias("tail"),
    )
    partition_window = Window.partitionBy("partition").orderBy("block")
    cross_block_pairs = block_bounds.select(
        *build_pair_cols(lag("tail").over(partition_window), col("head"))
    )

    before, after = col("before"), col("after")
    gaps = within_block_pairs.union(cross_block_pairs).select(
        "partition",
        (before["offset"] + 1).alias("first_missing"),
        (after["offset"] - 1).alias("last_missing"),
        (after["offset"] - before["offset"] - 1).alias("missing_count"),
        before["timestamp"].alias("before_ts"),
        after["timestamp"].alias("after_ts"),
    )
    return gaps.filter(col("missing_count") > 0)


def summarise_key_health(messages: DataFrame) -> DataFrame:
    """Summarise each partition's load and the null, mismatched and cross-partition keys that break ordering."""
    account_id = parse_record(["account_id"])["account_id"]
    key_stats = messages.groupBy("partition", "key").agg(
        count("*").alias("messages"),
        F.sum(coalesce(octet_length("value"), lit(0))).alias("bytes"),
        count_if(col("key") != account_id.cast("binary")).alias("wrong"),
    )
    # After aggregation a key has at most one row per partition, so the window is small even for hot keys.
    partitions_per_key = count("key").over(Window.partitionBy("key"))
    has_key = isnotnull("key")
    key_message_count = col("messages")
    partition_stats = (
        key_stats.withColumn("homes", partitions_per_key)
        .groupBy("partition")
        .agg(
            F.sum("messages").alias("message_count"),
            F.sum("bytes").alias("value_bytes"),
            F.sum(when(has_key, 0).otherwise(key_message_count)).alias("null_keys"),
            F.sum("wrong").alias("wrong_keys"),
            count("key").alias("distinct_keys"),
            count_if(col("homes") > 1).alias("scattered_keys"),
            mode_by_count("key", "messages").alias("top_key"),
            F.max(when(has_key, key_message_count).otherwise(0)).alias("top_key_count"),
        )
        .withColumn("top_key", decode_utf8("top_key"))
    )
    share = share_of_total("message_count").alias("share")
    return partition_stats.select(
        "partition", "message_count", share, *partition_stats.columns[2:]
    )


def find_heavy_hitters(
    transactions: DataFrame,
    dimensions: tuple[str, ...] = ("account_id", "merchant"),
    min_share: float = 0.01,
) -> DataFrame:
    """Find the values of each dimension that account for at least ``min_share`` of rows, in one pass.

    Counts are estimated with frequent-items sketches, so only per-task sketches are shuffled and
    then merged in two stages. A value is reported if its count is within the error bound of the
    threshold or above it.
    """
    error_bound = 3.5 / _MAX_SKETCH_ITEMS
    if min_share < 2 * error_bound:
        raise ValueError(
            f"the sketches can't resolve shares below {2 * error_bound:.4f}"
        )

    def top_k(step: str, column: str) -> Column:
        return call_function(f"approx_top_k_{step}", column, lit(_MAX_SKETCH_ITEMS))

    value, estimate = col("item"), col("count")
    return (
        transactions.unpivot([], list(dimensions), "dimension", "value")
        .withColumn("merger", pmod(spark_partition_id(), lit(_SKETCH_MERGE_GROUPS)))
        .groupBy("dimension", "merger")
        .agg(count("*").alias("rows"), top_k("accumulate", "value").alias("sketch"))
        .groupBy("dimension")
        .agg(
            F.sum("rows").alias("total_count"),
            top_k("combine", "sketch").alias("sketch"),
        )
        .select("dimension", inline(top_k("estimate", "sketch")), "total_count")
        .filter(
            value.isNotNull()
            & (estimate >= (min_share - error_bound) * col("total_count"))
        )
        .toDF("dimension", "key_value", "count_estimate", "total_count")
    )
