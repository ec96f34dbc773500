"""Replay repairable dead letters to the input topic and park the rest."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, trim, upper, when
from pyspark.sql.types import LongType, StringType

from txflow import schemas
from txflow.analytics.dead_letters import deduplicate_dead_letters, parse_dead_letters
from txflow.operators.messages import encode_rows, with_event_time
from txflow.operators.validation import VALID, with_dq_status
from txflow.policy import DEFAULT_POLICY, Policy
from txflow.sources.deliveries import Delivery
from txflow.sources.files import unique_name
from txflow.sources.scratch import Scratch
from txflow.sources.tables import Table
from txflow.sources.topics import Topic

REPLAYED = "REPLAYED"
PARKED = "PARKED"

_POSITION_COLUMNS = ["partition", "offset"]
_OUTCOME_SCHEMA = schemas.build_schema(
    schemas.RECORD_SCHEMA,
    partition=LongType(),
    offset=LongType(),
    outcome=StringType(),
    old_reason=StringType(),
    new_reason=StringType(),
)


def repair_dead_letters(
    dead_letters: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Trim and upper-case ``currency`` and ``transaction_type``, then revalidate each record."""
    normalized_codes = {
        name: upper(trim(name)) for name in ("currency", "transaction_type")
    }
    records = dead_letters.withColumnRenamed("dq_reason", "old_reason").withColumns(
        normalized_codes
    )
    validated = with_dq_status(with_event_time(records), policy)
    outcome = when(col("dq_status") == VALID, REPLAYED).otherwise(PARKED)
    outcome_columns = {"outcome": outcome, "new_reason": col("dq_reason")}
    return validated.withColumns(outcome_columns).select(*_OUTCOME_SCHEMA.names)


@dataclass(frozen=True)
class DeadLetterRedriver:
    """Replays dead letters to ``target`` and tracks processed messages in ``folder``.

    Each run persists its outcomes, publishes the repaired records, then writes a commit marker.
    This makes reruns idempotent and lets the next run complete an interrupted one.
    """

    spark: SparkSession
    folder: str
    target: Topic
    policy: Policy = DEFAULT_POLICY

    @property
    def outcomes(self) -> Table:
        """One row per rejected message, with its record after repair and its redrive outcome."""
        return Table(self.spark, f"{self.folder}/outcomes", _OUTCOME_SCHEMA)

    @property
    def strays(self) -> Table:
        """Raw messages from the dead-letter topic that are not recognized as dead letters."""
        return Table(self.spark, f"{self.folder}/strays", schemas.MESSAGE_SCHEMA)

    def run(self, dead_letters: DataFrame) -> int:
        """Process new messages and return the number of records published."""
        self._decide(dead_letters)
        return sum(
            self._publish(run_partition)
            for run_partition in self.outcomes.folder.names()
        )

    def _decide(self, dead_letters: DataFrame) -> None:
        run_partition = f"run={unique_name()}"
        raw_message = struct(*schemas.MESSAGE_SCHEMA.names).alias("stray")
        decoded = parse_dead_letters(dead_letters, raw_message)
        raw_if_unrecognized = when(~col("is_letter"), col("stray"))
        with Scratch(self.spark) as scratch:
            decoded = scratch.store(decoded.withColumn("stray", raw_if_unrecognized))
            unrecognized = decoded.filter(~col("is_letter")).select("stray.*")
            deduped = deduplicate_dead_letters(
                decoded, *schemas.RECORD_SCHEMA.names, "dq_reason"
            )
            outcomes = repair_dead_letters(deduped, self.policy)
            for table, df in ((self.strays, unrecognized), (self.outcomes, outcomes)):
                with (table.folder / run_partition).drafted() as staging:
                    df.join(table.read(), _POSITION_COLUMNS, "left_anti").write.parquet(
                        staging.path
                    )

    def _publish(self, run_partition: str) -> int:
        run_folder = self.outcomes.folder / run_partition
        commit_marker = run_folder / "_published.json"
        if commit_marker.exists():
            return 0
        outcomes = Table(self.spark, run_folder.path, _OUTCOME_SCHEMA).read()
        repaired = outcomes.filter(col("outcome") == REPLAYED).select(
            *schemas.RECORD_SCHEMA.names
        )
        count = self.target.publish(
            encode_rows(repaired), Delivery(run_partition.removeprefix("run="))
        )
        commit_marker.write_json({"messages": count})
        return count
