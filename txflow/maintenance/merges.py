"""Tables with one row per key, maintained by incrementally merging batches of transactions."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from txflow import schemas
from txflow.functions.money import VOLUME_TYPE, decimal_sum, to_decimal_usd
from txflow.functions.text import has_text
from txflow.operators.frames import cast_decimals_to_double, empty_dataframe
from txflow.operators.statistics import (
    STATS_KEYS,
    rollup_aggregates,
    finalize_statistics,
    window_totals,
)
from txflow.policy import DEFAULT_POLICY, Policy
from txflow.sources.deliveries import Delivery
from txflow.sources.tables import REPLACED_DIR, Table

# Compaction fan-in: this many directories covering equal numbers of batches are merged into one.
FOLD_WIDTH = 10

_FEEDS_FILE = "_feeds.json"


class _BatchRange(NamedTuple):
    """A half-open range ``[start, stop)`` of batches, numbered in merge order."""

    start: int
    stop: int

    @property
    def folder(self) -> str:
        return f"deliveries={self.start:09}-{self.stop:09}"

    @classmethod
    def of(cls, folder: str) -> _BatchRange:
        return cls(*map(int, folder.removeprefix("deliveries=").split("-")))


class MergedTable(ABC):
    """A merge-on-read Parquet table with atomic batch commits whose cost scales with the batch.

    Each batch is reduced to one row per key and written to its own directory, and reads merge the
    directories. Tiered compaction periodically combines directories that cover equal numbers of
    batches. This keeps the directory count low while rewriting a row only once per tenfold growth
    of the table.
    """

    # Record fields the table requires in addition to those used by the rules.
    fields: tuple[str, ...]

    def __init__(
        self, spark: SparkSession, path: str, policy: Policy = DEFAULT_POLICY
    ) -> None:
        self.policy = policy
        schema = self._combine(
            self._contributions(empty_dataframe(spark, schemas.DETAIL_SCHEMA))
        ).schema
        self.table = Table(spark, path, schema)

    def merge(
        self, transactions_df: DataFrame, delivery: Delivery | None = None
    ) -> bool:
        """Merge valid, enriched messages. Return False if ``delivery`` was already merged."""
        spans = self._tidied()
        last_batch_ids = self._feeds(spans)
        if (
            delivery
            and delivery.feed in last_batch_ids
            and delivery.number <= last_batch_ids[delivery.feed]
        ):
            return False
        start = spans[-1].stop if spans else 0
        spans.append(_BatchRange(start, start + 1))
        last_batch_ids |= dict([delivery] if delivery else [])
        self._write(spans[-1], self._contributions(transactions_df), last_batch_ids)

        tier_size = 1
        while (start + 1) % (tier_size * FOLD_WIDTH) == 0:
            tier_size *= FOLD_WIDTH
        self._fold([span for span in spans if span.start > start - tier_size])
        return True

    def fold(self) -> None:
        """Compact all directories into one so a plain Parquet read also returns one row per key."""
        self._fold(self._tidied())

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the merged view of the table."""

    @abstractmethod
    def _contributions(self, transactions_df: DataFrame) -> DataFrame:
        """Convert transactions to the storage schema. A key may still have multiple rows."""

    @abstractmethod
    def _combine(self, rows: DataFrame) -> DataFrame:
        """Aggregate rows in the storage schema to one row per key."""

    def _current(self) -> DataFrame:
        spans = self._spans()[0]
        rows = self.table.read([span.folder for span in spans])
        return self._combine(rows) if len(spans) > 1 else rows

    def _fold(self, spans: Sequence[_BatchRange]) -> None:
        if len(spans) > 1:
            rows = self.table.read([span.folder for span in spans])
            self._write(
                _BatchRange(spans[0].start, spans[-1].stop), rows, self._feeds(spans)
            )
            self._tidied()

    def _write(
        self, span: _BatchRange, rows: DataFrame, last_batch_ids: dict[str, int]
    ) -> None:
        with (self.table.folder / span.folder).drafted() as staging_dir:
            self._combine(rows).write.parquet(staging_dir.path)
            (staging_dir / _FEEDS_FILE).write_json(last_batch_ids)

    def _feeds(self, spans: Sequence[_BatchRange]) -> dict[str, int]:
        """Return each feed's last merged batch id, as recorded in the newest directory."""
        return (
            (self.table.folder / spans[-1].folder / _FEEDS_FILE).read_json()
            if spans
            else {}
        )

    def _spans(self) -> tuple[list[_BatchRange], list[_BatchRange]]:
        """Return the active batch ranges, in order, and those superseded by compaction."""
        active, superseded = [], []
        spans = map(_BatchRange.of, self.table.folder.names())
        for span in sorted(spans, key=lambda span: (span.start, -span.stop)):
            (superseded if active and span.stop <= active[-1].stop else active).append(
                span
            )
        return active, superseded

    def _tidied(self) -> list[_BatchRange]:
        """Move superseded directories to ``REPLACED_DIR`` and return the active batch ranges."""
        active, superseded = self._spans()
        for span in superseded:
            (self.table.folder / span.folder).move_to(
                self.table.folder / REPLACED_DIR / span.folder
            )
        return active


class CurrentTransactions(MergedTable):
    """One row per transaction id, upserted in full from its latest message in log order.

    Replaying or reordering batches does not change the result.
    """

    fields = ("merchant",)

    _CONTENT = (
        "account_id",
        "merchant",
        "amount",
        "currency",
        "transaction_type",
        "is_flagged",
        "event_ts",
        "risk_score",
        "amount_usd",
    )

    def read(self) -> DataFrame:
        metadata_cols = ["partition", "offset", "kafka_ts", "first_logged_at"]
        return self._current().select("transaction_id", *metadata_cols, *self._CONTENT)

    def _contributions(self, transactions_df: DataFrame) -> DataFrame:
        return transactions_df.filter(has_text("transaction_id")).select(
            "transaction_id",
            *schemas.LOG_ORDER,
            *self._CONTENT,
            col("kafka_ts").alias("first_logged_at"),
        )

    def _combine(self, rows: DataFrame) -> DataFrame:
        latest_df = rows.groupBy("transaction_id").agg(
            F.max(struct(*schemas.LOG_ORDER, *self._CONTENT)).alias("last"),
            F.min("first_logged_at").alias("first_logged_at"),
        )
        return latest_df.select("transaction_id", "last.*", "first_logged_at")


class CompleteStatistics(MergedTable):
    """Window statistics that include all late-arriving messages.

    ``delivery_count`` is the number of batches that contributed to a row.
    """

    fields = STATS_KEYS

    def read(self) -> DataFrame:
        return finalize_statistics(self._current()).select(
            *schemas.WINDOW_STATS_SCHEMA.names, "delivery_count"
        )

    def _contributions(self, transactions_df: DataFrame) -> DataFrame:
        totals_df = window_totals(transactions_df, self.policy)
        return totals_df.withColumn("delivery_count", lit(1).cast("long"))

    def _combine(self, rows: DataFrame) -> DataFrame:
        groups = rows.groupBy("window_start", "window_end", *STATS_KEYS)
        return groups.agg(
            *rollup_aggregates(), F.sum("delivery_count").alias("delivery_count")
        )


class AccountProfiles(MergedTable):
    """Totals and latest activity per account. Event time ties use the last message in log order."""

    fields = ("region",)

    def read(self) -> DataFrame:
        latest_cols = (
            col("latest")[name].alias(f"last_{name}")
            for name in ("event_ts", "transaction_id", "region")
        )
        return cast_decimals_to_double(
            self._current().select("*", *latest_cols).drop("latest")
        )

    def _contributions(self, transactions_df: DataFrame) -> DataFrame:
        return transactions_df.select(
            "account_id",
            lit(1).alias("tx_count"),
            to_decimal_usd().cast(VOLUME_TYPE).alias("volume_usd"),
            when(col("is_flagged"), 1).otherwise(0).alias("flagged_count"),
            col("risk_score").alias("max_risk_score"),
            col("event_ts").alias("first_event_ts"),
            struct("event_ts", *schemas.LOG_ORDER, "transaction_id", "region").alias(
                "latest"
            ),
        )

    def _combine(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy("account_id").agg(
            F.sum("tx_count").alias("tx_count"),
            decimal_sum("volume_usd").alias("volume_usd"),
            F.sum("flagged_count").alias("flagged_count"),
            F.max("max_risk_score").alias("max_risk_score"),
            F.min("first_event_ts").alias("first_event_ts"),
            F.max("latest").alias("latest"),
        )
