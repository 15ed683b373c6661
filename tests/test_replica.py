"""Test that a replica built from change events only holds contract versions the producer had."""

from __future__ import annotations

import json

import pytest

from accountwire.jobs.deltas import DeltaFeed
from accountwire.operators.envelope import decode_messages
from accountwire.plans.contracts import build_contract_messages
from accountwire.sinks.topics import FolderTopic
from accountwire.streaming.replica import ContractReplica
from tests.support import (
    parse_timestamp,
    bag,
    extract,
    create_df,
    records,
    get_shuffle_stats,
    shuffles_of_writes,
)

MESSAGE_SCHEMA = "msg_key string, msg_value string"


def make_relation(party_id: str | None, relation_type: str = "F-S") -> dict:
    start = parse_timestamp("2020-01-31T09:00:00.123Z")
    values = {
        "party_id": party_id,
        "relation_type": relation_type,
        "relation_start_date": start,
    }
    return {"account_id": "1", **values}


# Snapshots of one synthetic account that is updated, deleted and reinserted with less data.
STATES = [
    (
        [
            {
                "account_id": "1",
                "legal_title_1": "A",
                "legal_title_2": "B",
                "tax_id": "T",
            }
        ],
        [
            make_relation("7"),
            make_relation("7", "F-N"),
            make_relation("8"),
            make_relation(None),
        ],
        [{"party_id": "7", "city": "There"}, {"party_id": "7"}],
    ),
    (
        [{"account_id": "1", "legal_title_2": "C", "tax_id": "T", "country": ""}],
        [make_relation("7"), make_relation("8"), make_relation(None, "F-N")],
        [{"party_id": "7", "city": "Here"}, {"party_id": "8"}],
    ),
    ([], [make_relation("7")], []),
    ([{"account_id": "1"}], [make_relation("8")], []),
]


@pytest.fixture(scope="module")
def states(spark):
    return [extract(spark, *tables) for tables in STATES]


@pytest.fixture(scope="module")
def feed(spark, states, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("deltas")
    feed = DeltaFeed(
        spark, str(base_dir / "feed"), FolderTopic(str(base_dir / "topic")), page_size=2
    )
    feed.publish_states(states[:2])
    feed.publish_states(states)
    return feed


def test_states_are_published_once_and_in_order(spark, feed, states):
    payloads = [
        json.loads(row["value"])["payload"] for row in records(feed.topic.read(spark))
    ]
    changes = sorted(
        (p["stateNumber"], p["changeNumber"], p["operation"]) for p in payloads
    )
    expected = [(1, 1, "INSERT")] * 3 + [(2, 2, "UPDATE")] * 3 + [(3, 3, "DELETE")] * 2
    assert changes == [*expected, (4, 4, "INSERT")]
    with pytest.raises(ValueError, match="State 5 comes next"):
        feed.publish(*states[:2], state_no=6)


def test_changes_apply_exactly_once_in_order_after_all_pages_arrive(
    spark, feed, states, tmp_path
):
    messages = records(feed.topic.read(spark))
    first, second, third, fourth = (
        [row["value"] for row in messages if row["batch"] == f"state-{n}"]
        for n in range(1, 5)
    )

    def deliver(*values: str | None) -> list[tuple]:
        incoming_df = create_df(
            spark, [("1", value) for value in values], MESSAGE_SCHEMA
        ).coalesce(1)
        incoming_df.write.mode("append").parquet(str(tmp_path / "inbox"))
        stream_df = spark.readStream.schema(MESSAGE_SCHEMA).parquet(
            str(tmp_path / "inbox")
        )
        return list(
            bag(ContractReplica(spark, str(tmp_path), buckets=2).catch_up(stream_df))
        )

    def get_expected_contract(state_no: int) -> list[tuple]:
        [(payload,)] = bag(
            decode_messages(build_contract_messages(states[state_no - 1])), "payload"
        )
        return [("1", payload, state_no, state_no)]

    # Truncated pages and messages that are not change events are ignored.
    assert deliver(
        *fourth, *second[1:], second[0][:-9], *first, *first, None, "{}"
    ) == get_expected_contract(1)
    assert deliver(second[0], first[0], *fourth) == get_expected_contract(2)

    # Simulate a crash after only some of a micro-batch's tables are written, forcing a replay.
    (tmp_path / "elements" / "merges" / "_version=1" / "_SUCCESS").unlink()
    for name in ("1", ".1.crc"):
        (tmp_path / "checkpoint" / "commits" / name).unlink()
    assert deliver(*third, *second) == get_expected_contract(4)
    replica = ContractReplica(spark, str(tmp_path), buckets=2)
    assert replica.waiting.read().isEmpty() and replica.elements.read().count() == 1


def test_ready_messages_are_shuffled_once_without_raw_payloads(spark, feed, tmp_path):
    incoming_df = feed.topic.read(spark).selectExpr("key msg_key", "value msg_value")
    incoming_df.union(incoming_df).write.parquet(str(tmp_path / "inbox"))
    stream_df = spark.readStream.schema(MESSAGE_SCHEMA).parquet(str(tmp_path / "inbox"))
    with shuffles_of_writes() as shuffles:
        result_df = ContractReplica(spark, str(tmp_path), buckets=2).catch_up(stream_df)
    assert not any(
        row_count for columns, row_count in shuffles if columns & {"value", "payload"}
    )
    assert sum("city" in columns for columns, _ in shuffles) == 1
    assert len(get_shuffle_stats(result_df)) == 2
    assert bag(result_df, "applied_count", "last_state") == {(4, 4): 1}
