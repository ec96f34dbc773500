"""Salted joins for skewed data, where a few hot keys dominate the larger side."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, when, xxhash64

from txflow.operators.frames import null_safe_join, lookup
from txflow.session import shuffle_partitions

_SALT_BUCKETS_PER_PARTITION = 4
_SAMPLES_PER_SALT_BUCKET = 50


class SaltedRows:
    """Materialized ``rows``, salted for joins on ``keys`` with tables that have one row per key.

    Sampling identifies hot keys that would overload a shuffle partition. Their rows are spread over
    several salt buckets, and only the matching rows on the other side are replicated to each
    bucket. Unlike AQE skew join handling, this also works when the other side comes directly from
    an aggregation.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]) -> None:
        self._keys = list(keys)
        num_partitions = shuffle_partitions(rows.sparkSession)
        sample_size = (
            num_partitions * _SALT_BUCKETS_PER_PARTITION * _SAMPLES_PER_SALT_BUCKET
        )
        sample_df = rows.sample(min(1.0, sample_size / max(rows.count(), 1)), seed=0)
        key_hash = xxhash64(*keys)
        # Each hot key fills more than one salt bucket, so the bucket count bounds this collect.
        hot_key_counts = (
            sample_df.groupBy(key_hash)
            .count()
            .filter(col("count") > _SAMPLES_PER_SALT_BUCKET)
            .collect()
        )
        buckets_per_key = {
            hash_value: math.ceil(count / _SAMPLES_PER_SALT_BUCKET)
            for hash_value, count in Counter(dict(hot_key_counts)).most_common()
        }
        self._lanes = when(
            key_hash.isin(list(buckets_per_key)), lookup(buckets_per_key, key_hash)
        ).otherwise(1)
        self._rows = rows.withColumn("_lane", pmod(F.hash(*rows.columns), self._lanes))

    def join(self, other: DataFrame, how: str = "inner") -> DataFrame:
        """Perform a null-safe inner or left join with ``other``."""
        exploded_salt = explode(sequence(lit(0), self._lanes - 1))
        replicated_df = other.withColumn("_lane", exploded_salt)
        return null_safe_join(
            self._rows, replicated_df, [*self._keys, "_lane"], how
        ).drop("_lane")
