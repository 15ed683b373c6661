"""Test that outbox restarts read the topic only from the ledger offsets and preserve page order."""

from __future__ import annotations

import json
from collections import defaultdict
from types import SimpleNamespace
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrameReader

from accountwire.jobs.outbox import Outbox
from accountwire.jobs.publish import FeedOptions, run_feed
from accountwire.settings import Environment
from accountwire.sinks import topics
from accountwire.sinks.topics import MESSAGE_SCHEMA, FolderLog, KafkaTopic
from accountwire.sources.tables import mounted_database
from tests.brokers import FlakyBroker, Stopped
from tests.support import bag, create_df, session_settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_page_message(key: str, page_number: int) -> tuple[str, str]:
    header = {
        "eventIdentifier": f"{key}{page_number}",
        "pageNumber": page_number,
        "pageCount": 12,
    }
    event = {"eventHeader": header, "keys": [], "payload": {}}
    return key, json.dumps(event, separators=(",", ":"))


def group_pages_by_key(messages: list[dict]) -> dict[str, list[int]]:
    pages = defaultdict(list)
    for message in messages:
        if message["key"] and message["value"]:
            pages[message["key"]].append(
                json.loads(message["value"])["eventHeader"]["pageNumber"]
            )
    return pages


def test_restarts_skip_topic_history_and_preserve_page_order(spark, tmp_path):
    history = [{"key": "gone", "value": None}] * 100
    rows = [
        make_page_message(key, page_number)
        for page_number in range(12, 0, -1)
        for key in "abc"
    ] + [("gone", None)]
    broker = FlakyBroker(110, list(history))
    outbox = Outbox(spark, str(tmp_path), "run", slices=1)
    with session_settings(spark, NO_COALESCE_CONF):
        for stop_after in (110, 125):
            broker.stop_after = stop_after
            with pytest.raises(Stopped):
                outbox.publish(
                    lambda: create_df(spark, rows, MESSAGE_SCHEMA).repartition(5),
                    broker,
                )
        assert outbox.publish(pytest.fail, broker) == 1

    assert broker.fetched == [*range(100, 110), *range(100, 125)]
    assert len(broker.received) == 100 + len(rows)
    assert group_pages_by_key(broker.received) == dict.fromkeys(
        "abc", list(range(1, 13))
    )
    assert bag(outbox.receipts(broker)) == dict.fromkeys(rows, 1)


def test_paginated_run_without_outbox_preserves_page_order(spark, awkward_dir):
    broker = FlakyBroker()
    with mounted_database(spark, awkward_dir) as database:
        environment = Environment("test", broker, database)
        run_feed(spark, environment, "2025-06-30", FeedOptions(page_size=2))
    pages = group_pages_by_key(broker.received).values()
    assert max(map(len, pages)) > 10 and all(
        page_numbers == sorted(page_numbers) for page_numbers in pages
    )


def test_folder_log_assigns_sequential_offsets_and_reads_from_offsets(spark, tmp_path):
    log = FolderLog(str(tmp_path), partitions=3)
    log.send(create_df(spark, [("a", "1"), ("a", "2")], MESSAGE_SCHEMA), "batch")
    end_offsets = log.end_offsets(spark)
    log.send(
        create_df(spark, [("a", None), *((None, "3"),) * 6], MESSAGE_SCHEMA), "batch"
    )
    assert list(end_offsets.values()) == [2]
    assert bag(log.read(spark, end_offsets), "key", "value") == {
        ("a", None): 1,
        (None, "3"): 6,
    }
    single_key_df = log.read(spark).filter("key = 'a'")
    assert set(bag(single_key_df, "msg_offset", "value")) == {
        (0, "1"),
        (1, "2"),
        (2, None),
    }


def test_kafka_topic_fetches_end_offsets_and_reads_from_saved_offsets(
    spark, monkeypatch
):
    class FakeTopicPartition(NamedTuple):
        topic: str
        number: int

        def partition(self):
            return self.number

    calls = {}
    consumer = SimpleNamespace(
        partitionsFor=lambda name: [
            FakeTopicPartition(name, number) for number in range(3)
        ],
        endOffsets=lambda partitions: {
            partition: 10 * partition.number for partition in partitions
        },
        close=lambda: calls.update(closed=True),
    )
    consumer_package = SimpleNamespace(
        KafkaConsumer=lambda client_config: calls.update(client_config) or consumer
    )
    kafka = SimpleNamespace(
        clients=SimpleNamespace(consumer=consumer_package),
        common=SimpleNamespace(TopicPartition=FakeTopicPartition),
    )
    schema = "key binary, value binary, partition int, offset long, timestamp timestamp"
    monkeypatch.setattr(topics, "_kafka_classes", lambda spark: kafka)
    monkeypatch.setattr(
        DataFrameReader,
        "options",
        lambda self, **options: calls.update(options) or self,
    )
    monkeypatch.setattr(
        DataFrameReader, "load", lambda self: create_df(spark, [], schema)
    )

    topic = KafkaTopic("contracts", {"bootstrap.servers": "broker.invalid:9092"})
    assert topic.end_offsets(spark) == {0: 0, 1: 10, 2: 20}
    assert calls["closed"] and calls["bootstrap.servers"] == "broker.invalid:9092"
    topic.read(spark, since={0: 0, 1: 7})
    assert json.loads(calls["startingOffsets"]) == {
        "contracts": {"0": 0, "1": 7, "2": -2}
    }
