"""Readers for the feed's six input tables, stored in a single directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from txflow import schemas
from txflow.sources.topics import ParquetTopic

# Default topic names.
RAW_TOPIC = "transactions.raw"
ENRICHED_TOPIC = "transactions.enriched"
DEAD_LETTER_TOPIC = "transactions.dlq"


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or directory with an explicit schema. Missing columns are read as null."""
    return spark.read.schema(schema).parquet(path)


@dataclass(frozen=True)
class Inputs:
    """Reads ``<folder>/<table>.parquet`` (a file or directory) with the table's explicit schema."""

    spark: SparkSession
    folder: str

    @property
    def raw_topic(self) -> ParquetTopic:
        """The archive of the input topic."""
        return ParquetTopic(RAW_TOPIC, self._path("raw_messages"))

    @property
    def messages(self) -> DataFrame:
        """All messages in the input topic."""
        return self.raw_topic.read(self.spark)

    @property
    def dead_letters(self) -> DataFrame:
        """All messages in the dead-letter topic."""
        return ParquetTopic(DEAD_LETTER_TOPIC, self._path("dead_letters")).read(
            self.spark
        )

    @property
    def records(self) -> DataFrame:
        """Unvalidated transaction records exported from the ledger."""
        return self._read("txn_records", schemas.RECORD_SCHEMA)

    @property
    def commits(self) -> DataFrame:
        """Offsets committed by the input topic's consumer groups."""
        return self._read("offset_commits", schemas.OFFSET_COMMIT_SCHEMA)

    @property
    def reviews(self) -> DataFrame:
        """Analyst review outcomes for transactions."""
        return self._read("review_outcomes", schemas.REVIEW_SCHEMA)

    @property
    def quotes(self) -> DataFrame:
        """Quoted exchange rates."""
        return self._read("fx_quotes", schemas.FX_QUOTE_SCHEMA)

    def _path(self, table_name: str) -> str:
        return f"{self.folder.rstrip('/')}/{table_name}.parquet"

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        return read_table(self.spark, self._path(table_name), schema)
