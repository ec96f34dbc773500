"""Test Parquet-backed topics and the options that Kafka topics pass to the connector."""

from __future__ import annotations

import json
from unittest.mock import patch

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrameReader, DataFrameWriter

from tests.building import record, records
from tests.comparing import collect_sorted_values
from txflow import schemas
from txflow.operators.messages import decode_messages, encode_rows
from txflow.settings import Settings
from txflow.sources.deliveries import Delivery
from txflow.sources.files import Location
from txflow.sources.topics import LATEST, ParquetTopic, KafkaTopic, parse_position


@pytest.fixture
def topic(tmp_path) -> ParquetTopic:
    return ParquetTopic("payments", str(tmp_path / "payments"))


def make_keyed_messages(spark, *tx_ids):
    return encode_rows(records(spark, *map(record, tx_ids)))


def test_messages_with_same_key_get_increasing_offsets_in_publish_order(spark, topic):
    assert topic.publish(make_keyed_messages(spark, *"abcdefghijk")) == 11
    assert topic.publish(make_keyed_messages(spark)) == 0
    assert topic.publish(make_keyed_messages(spark, *"lm")) == 2
    published = collect_sorted_values(
        decode_messages(topic.read(spark)), "offset", "transaction_id"
    )
    assert list(dict(published).values()) == list("abcdefghijklm")


def test_publish_writes_once_without_listing_directories(spark, topic):
    topic.publish(make_keyed_messages(spark, "a"))
    original_parquet = DataFrameWriter.parquet
    write_patch = patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=original_parquet
    )
    with write_patch as mock_write, patch.object(
        Location, "names", side_effect=AssertionError
    ):
        for tx_id in "bcdef":
            topic.publish(make_keyed_messages(spark, tx_id))
    assert mock_write.call_count == 5
    assert collect_sorted_values(topic.read(spark), "offset") == [0, 1, 2, 3, 4, 5]


def test_task_retries_do_not_publish_duplicates(spark, topic):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    messages_df = make_keyed_messages(spark, *"abc").coalesce(1)
    assert (
        topic.publish(messages_df.mapInArrow(fail_on_first_attempt, messages_df.schema))
        == 3
    )
    assert collect_sorted_values(topic.read(spark), "offset") == [0, 1, 2]


def test_publish_is_idempotent_per_delivery(spark, topic):
    counts = [
        topic.publish(make_keyed_messages(spark, "a"), Delivery("feed", batch_id))
        for batch_id in (0, 0, 1)
    ]
    assert counts == [1, 0, 1]
    assert topic.read(spark).count() == 2


def test_read_can_start_from_previous_end_offsets(spark, topic):
    topic.publish(make_keyed_messages(spark, "old"))
    end_offsets = topic.resolve(spark, LATEST)
    topic.publish(make_keyed_messages(spark, "new"))
    assert collect_sorted_values(
        decode_messages(topic.read(spark, end_offsets)), "transaction_id"
    ) == ["new"]
    assert topic.read(spark, LATEST).isEmpty()


def test_parse_position_accepts_valid_offsets_and_rejects_unknown_values():
    assert parse_position("latest") == LATEST
    assert parse_position('{"3": 512}') == {3: 512}
    with pytest.raises(ValueError, match="newest"):
        parse_position("newest")


def test_environment_variables_configure_kafka_connector():
    settings = Settings.from_environment(
        {
            "KAFKA_BOOTSTRAP_SERVERS": "broker.example:9093",
            "KAFKA_TOPIC_RAW": "payments",
            "KAFKA_CONSUMER_GROUP": "",
            "KAFKA_CLIENT_OPTIONS": '{"kafka.security.protocol": "SSL"}',
            "MAX_OFFSETS_PER_TRIGGER": "1000",
        }
    )
    topic = settings.topic(settings.kafka_topic_raw)
    client_options = {
        "kafka.bootstrap.servers": "broker.example:9093",
        "kafka.security.protocol": "SSL",
    }
    assert topic.source_options(settings.starting_offsets) == client_options | {
        "subscribe": "payments",
        "startingOffsets": "latest",
        "groupIdPrefix": "txflow",
        "failOnDataLoss": "true",
        "maxOffsetsPerTrigger": "1000",
    }
    assert json.loads(topic.source_options({0: 7})["startingOffsets"]) == {
        "payments": {"0": 7}
    }
    expected_sink_options = client_options | {"topic": "payments", "kafka.acks": "all"}
    assert expected_sink_options.items() <= topic.sink_options().items()


def test_kafka_topic_schema_matches_parquet_topic_schema(spark):
    columns = "key binary, value binary, topic string, partition int, offset long"
    kafka_df = spark.createDataFrame(
        [], f"{columns}, timestamp timestamp, timestampType int"
    )
    with patch.object(DataFrameReader, "load", return_value=kafka_df):
        assert (
            KafkaTopic("payments", "broker.example:9092").read(spark).schema
            == schemas.MESSAGE_SCHEMA
        )
