"""Deployment settings, read from environment variables."""

from __future__ import annotations

import json
import os
from collections.abc import Mapping
from dataclasses import dataclass, fields

from txflow.sources.inputs import DEAD_LETTER_TOPIC, ENRICHED_TOPIC, RAW_TOPIC
from txflow.sources.topics import LATEST, ParquetTopic, KafkaTopic, Topic


@dataclass(frozen=True)
class Settings:
    """Deployment settings. Each field maps to the uppercase environment variable of the same name."""

    kafka_bootstrap_servers: str = "localhost:9092"
    kafka_topic_raw: str = RAW_TOPIC
    kafka_topic_enriched: str = ENRICHED_TOPIC
    kafka_topic_dlq: str = DEAD_LETTER_TOPIC
    kafka_consumer_group: str = "txflow"
    kafka_client_options: str = "{}"
    kafka_min_partitions: str | None = None
    fail_on_data_loss: str = "true"
    max_offsets_per_trigger: str | None = None
    topic_dir: str | None = None
    max_files_per_trigger: str | None = None
    starting_offsets: str = LATEST
    trigger_interval: str = "30 seconds"
    added_fields: str | None = None
    output_dir: str = "./output/parquet"
    checkpoint_dir: str | None = None
    spark_master: str | None = None

    @classmethod
    def from_environment(cls, environment: Mapping[str, str] = os.environ) -> Settings:
        """Load settings from the environment, using defaults for unset or empty variables."""
        env_values = {
            field.name: environment.get(field.name.upper()) for field in fields(cls)
        }
        return cls(**{name: value for name, value in env_values.items() if value})

    def topic(self, name: str) -> Topic:
        """Return a Parquet-backed topic under ``topic_dir`` if it is set, otherwise a Kafka topic."""
        if self.topic_dir:
            rate_limits = _drop_unset_options(
                maxFilesPerTrigger=self.max_files_per_trigger
            )
            return ParquetTopic(
                name, f"{self.topic_dir}/{name}", read_options=rate_limits
            )
        # Use the consumer group only as a prefix, since queries sharing a group ID would interfere.
        options = _drop_unset_options(
            groupIdPrefix=self.kafka_consumer_group,
            failOnDataLoss=self.fail_on_data_loss,
            maxOffsetsPerTrigger=self.max_offsets_per_trigger,
            minPartitions=self.kafka_min_partitions,
        )
        client_options = json.loads(self.kafka_client_options)
        return KafkaTopic(name, self.kafka_bootstrap_servers, options, client_options)


def _drop_unset_options(**options: str | None) -> dict[str, str]:
    return {name: value for name, value in options.items() if value is not None}
