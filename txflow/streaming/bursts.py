"""Sliding-window burst detection that emits one alert per burst of an account's transactions.

A timestamp is a *breach* if the account has at least ``threshold`` transactions in the ``span``
ending at it. A breach triggers an alert unless another occurred less than ``span`` earlier.

Time is divided into buckets of one span. Within a bucket, every timestamp from the
``threshold``-th onward is a breach, and none after that one can alert. Alerts in the next bucket
depend on at most the last ``threshold`` timestamps. So only the first and last ``threshold``
timestamps of each bucket are needed. After duplicates and late messages are dropped, the other
timestamps are pruned, both before the shuffle by account and from the state. This bounds compute
and memory per account, regardless of its volume, without changing any alert.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import timedelta
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, timestamp_micros, unix_micros, xxhash64
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from txflow.functions.times import (
    MINUTE,
    WATERMARK_OFFSET,
    format_interval,
    to_micros,
    shift_timestamp,
)
from txflow.policy import DEFAULT_POLICY, Policy

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCHES_PER_CHUNK = 50
_RECENT_COUNTS_SCHEMA = pa.schema(
    {"account_id": pa.string(), "instant": pa.int64(), "count": pa.int64()}
)
_STATE_SCHEMA = "accounts array<string>, instants array<long>, counts array<long>, decided_until long"
_INITIAL_STATE = ([], [], [], -(2**63))
_MICROS_PER_MILLI = 1000


def detect_bursts(
    transactions: DataFrame,
    num_shards: int,
    span: timedelta = 10 * MINUTE,
    threshold: int = 5,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Emit ``account_id``, ``alert_ts`` and ``tx_count`` once the watermark reaches an alert.

    Messages are deduplicated by account, transaction ID and event time. Messages with an empty
    account ID advance the watermark but never trigger alerts.

    One Python call costs as much as decoding a hundred messages, so accounts are hashed into
    ``num_shards`` state keys and evaluated together. The shard count should scale with the
    cluster, and must not change for the lifetime of the checkpoint.
    """
    detector = BurstDetector(to_micros(span), threshold)
    shifted_ts = shift_timestamp("event_ts", WATERMARK_OFFSET)
    time_columns = shifted_ts.alias("lifted_ts"), unix_micros(shifted_ts).alias(
        "instant"
    )
    messages = transactions.select("account_id", "transaction_id", *time_columns)
    deduplicated_df = (
        messages.mapInArrow(detector.without_copies, messages.schema)
        .withWatermark("lifted_ts", format_interval(policy.lateness))
        .dropDuplicates()
    )
    # Event-time timeouts require a column with watermark metadata. It is left null because pandas
    # can't represent every valid timestamp.
    watermark_metadata = deduplicated_df.schema["lifted_ts"].metadata
    watermark_col = (
        lit(None).cast("timestamp").alias("lifted_ts", metadata=watermark_metadata)
    )
    alerts = (
        deduplicated_df.select("account_id", "instant")
        .mapInArrow(detector.condense, "account_id string, instant long, count long")
        .select(
            "*", watermark_col, pmod(xxhash64("account_id"), num_shards).alias("shard")
        )
        .groupBy("shard")
        .applyInPandasWithState(
            detector.follow,
            outputStructType="account_id string, instant long, tx_count long",
            stateStructType=_STATE_SCHEMA,
            outputMode="append",
            timeoutConf=GroupStateTimeout.EventTimeTimeout,
        )
    )
    alert_ts = shift_timestamp(timestamp_micros("instant"), -WATERMARK_OFFSET).alias(
        "alert_ts"
    )
    return alerts.select("account_id", alert_ts, "tx_count")


@dataclass(frozen=True)
class BurstDetector:
    """Executor-side burst detection logic. All times are in microseconds."""

    span: int
    threshold: int

    def without_copies(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Deduplicate map-side so that a heavily duplicated message doesn't skew the shuffle."""
        for chunk in _chunk_batches(batches):
            deduplicated = chunk.group_by(
                chunk.column_names, use_threads=False
            ).aggregate([])
            yield from deduplicated.to_batches()

    def condense(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pre-aggregate transaction counts by account and timestamp, pruning unneeded rows."""
        for chunk in _chunk_batches(batches):
            unit_counts = chunk.append_column("count", pa.repeat(1, chunk.num_rows))
            yield from self._summed(
                unit_counts.filter(pc.field("account_id") != "")
            ).to_batches()

    def follow(
        self, _shard: tuple[int], batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        """Merge new counts into a shard's state and emit the alerts finalized by the watermark."""
        *columns, previous_watermark = state.getOption or _INITIAL_STATE
        recent_counts = pa.table(columns, schema=_RECENT_COUNTS_SCHEMA)
        for pdf in filter(len, batches):
            new_counts = pa.Table.from_pandas(
                pdf, _RECENT_COUNTS_SCHEMA, preserve_index=False, nthreads=1
            )
            recent_counts = self._summed(pa.concat_tables([recent_counts, new_counts]))
        accounts, timestamps, counts = (
            column.to_numpy() for column in recent_counts.columns
        )
        window_counts, is_alert = self._bursts(accounts, timestamps, counts)
        watermark = state.getCurrentWatermarkMs() * _MICROS_PER_MILLI

        # An alert depends on two spans: its own window and that of a preceding breach.
        # Older timestamps are evicted, which also removes idle accounts.
        is_retained = timestamps > watermark - 2 * self.span
        if is_retained.any():
            state.update(
                (*recent_counts.filter(is_retained).to_pydict().values(), watermark)
            )
            pending_timestamps = timestamps[is_alert & (timestamps > watermark)]
            timeout_micros = pending_timestamps.min(
                initial=timestamps.max() + 2 * self.span
            )
            state.setTimeoutTimestamp(int(timeout_micros - 1) // _MICROS_PER_MILLI)
        else:
            state.remove()

        is_due = (
            is_alert & (timestamps > previous_watermark) & (timestamps <= watermark)
        )
        if is_due.any():
            yield pd.DataFrame(
                {
                    "account_id": accounts[is_due],
                    "instant": timestamps[is_due],
                    "tx_count": window_counts[is_due],
                }
            )

    def _summed(self, counts: pa.Table) -> pa.Table:
        """Sum the last column by account and timestamp, then prune unneeded timestamps."""
        *keys, count_col = counts.column_names
        sums = counts.group_by(keys, use_threads=False).aggregate([(count_col, "sum")])
        return self._near_edges(sums.rename_columns(counts.column_names))

    def _near_edges(self, table: pa.Table) -> pa.Table:
        """Sort rows and keep the first and last ``threshold`` timestamps per account and bucket."""
        table = table.sort_by([("account_id", "ascending"), ("instant", "ascending")])
        accounts = table["account_id"].to_numpy()
        timestamps = table["instant"].to_numpy()
        timestamp_rank = _mark_group_starts(accounts, timestamps).cumsum()
        bucket_ids = _mark_group_starts(accounts, timestamps // self.span).cumsum()
        first_rank = timestamp_rank[bucket_ids.searchsorted(bucket_ids)]
        last_rank = timestamp_rank[
            bucket_ids.searchsorted(bucket_ids, side="right") - 1
        ]
        edge_distance = np.minimum(
            timestamp_rank - first_rank, last_rank - timestamp_rank
        )
        return table.filter(edge_distance < self.threshold)

    def _bursts(
        self, accounts: np.ndarray, timestamps: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return trailing-window counts and alert flags for rows sorted by account and timestamp."""
        # Put all accounts on one timeline, a full span apart so that their windows can't overlap.
        gaps = np.minimum(np.diff(timestamps, prepend=0), self.span)
        timeline = np.where(_mark_group_starts(accounts), self.span, gaps).cumsum()

        totals = np.append(0, counts.cumsum())
        window_counts = (
            totals[1:]
            - totals[timeline.searchsorted(timeline - self.span, side="right")]
        )
        is_breach = window_counts >= self.threshold
        is_alert = is_breach.copy()
        is_alert[is_breach] = np.diff(timeline[is_breach], prepend=0) >= self.span
        return window_counts, is_alert


def _mark_group_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the rows that differ from the previous row in any of the columns."""
    is_group_start = np.ones(len(columns[0]), dtype=bool)
    is_group_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_group_start


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine record batches into larger tables so deduplication and pruning drop more rows."""
    return map(pa.Table.from_batches, batched(batches, _BATCHES_PER_CHUNK))
