"""Build small inputs. Every account, merchant and payment here is made up for the tests."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txflow import schemas
from txflow.operators.transactions import get_valid_messages
from txflow.sources.inputs import RAW_TOPIC
from txflow.sources.topics import ParquetTopic
from txflow.streaming.job import Job

NOON = datetime(2025, 3, 31, 12, tzinfo=timezone.utc)


def at_minute(minute: float) -> datetime:
    """Return the UTC timestamp ``minute`` minutes after ``NOON``."""
    return NOON + timedelta(minutes=minute)


def plain(minute: float) -> datetime:
    """Return ``at_minute(minute)`` as a naive datetime, matching ``collect_rows`` output."""
    return at_minute(minute).replace(tzinfo=None)


def record(
    transaction_id: str | None = "t", minute: float = 0, **changes: object
) -> dict:
    """Build a valid 20 USD purchase record, with ``changes`` overriding the defaults."""
    defaults = {
        "transaction_id": transaction_id,
        "account_id": "ann",
        "merchant": "Corner Shop",
        "amount": 20.0,
        "currency": "USD",
        "transaction_type": "PURCHASE",
        "region": "NORTH",
        "timestamp": at_minute(minute).isoformat(),
        "is_flagged": False,
        "metadata": {"source": "till"},
    }
    return defaults | changes


def make_message(
    value: dict | str | bytes | None, offset: int = 0, **changes: object
) -> dict:
    """Build a Kafka message from a record or raw payload, timestamped ``NOON`` by default."""
    key = value.get("account_id") if isinstance(value, dict) else None
    payload = json.dumps(value) if isinstance(value, dict) else value
    defaults = {
        "key": None if key is None else str(key).encode(),
        "value": payload.encode() if isinstance(payload, str) else payload,
        "topic": RAW_TOPIC,
        "partition": 0,
        "offset": offset,
        "timestamp": NOON,
        "timestamptype": 0,
    }
    return defaults | changes


def make_dataframe(
    spark: SparkSession, rows: Iterable[dict], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def records(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_dataframe(spark, rows, schemas.RECORD_SCHEMA)


def messages(
    spark: SparkSession, *values: dict | str | bytes | None, first: int = 0
) -> DataFrame:
    """Build a DataFrame of messages for one topic partition, with offsets starting at ``first``."""
    rows = (make_message(value, offset) for offset, value in enumerate(values, first))
    return make_dataframe(spark, rows, schemas.MESSAGE_SCHEMA)


def transactions(spark: SparkSession, *rows: dict, first: int = 0) -> DataFrame:
    """Serialize records as messages, then decode, validate and enrich them as the job does."""
    return get_valid_messages(messages(spark, *rows, first=first))


def write_table(path: Path, rows: Iterable[dict], schema: StructType) -> str:
    pq.write_table(_to_arrow_table(rows, schema), path)
    return str(path)


class StreamingJobHarness:
    """A streaming job in a local directory, with an input topic that tests fill incrementally."""

    def __init__(self, spark: SparkSession, folder: Path) -> None:
        self.folder = folder
        self._topic = folder / "topics" / RAW_TOPIC
        self._topic.mkdir(parents=True)
        self._sent = 0
        self.job = Job.in_folder(
            spark, ParquetTopic(RAW_TOPIC, str(self._topic)), str(folder)
        )

    def send(self, *values: dict | str | bytes | None, logged: float = 0) -> None:
        """Append messages to the input topic, timestamped ``logged`` minutes after ``NOON``."""
        offset_value_pairs = enumerate(values, self._sent)
        rows = [
            make_message(value, offset, timestamp=at_minute(logged))
            for offset, value in offset_value_pairs
        ]
        write_table(
            self._topic / f"{self._sent:06}.parquet", rows, schemas.MESSAGE_SCHEMA
        )
        self._sent += len(values)

    def forget_last_commit(self, output_name: str) -> None:
        """Delete the latest checkpoint commit to simulate a crash just after the output write."""
        commits_dir = self.folder / "checkpoints" / output_name / "commits"
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def _to_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
