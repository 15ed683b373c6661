"""Tests for topic parsing, validation and reconciliation. The malformed messages are synthetic."""

from __future__ import annotations

import json
from datetime import date, timedelta

from pyspark.sql import functions as F

from accountwire import layout
from accountwire.functions.json_text import parse_json_object
from accountwire.jobs.datasets import validate_topic
from accountwire.jobs.publish import reconcile_topic
from accountwire.plans import contracts, regression
from accountwire.schemas import STRING, TOPIC_MESSAGES_SCHEMA, build_schema
from accountwire.sinks.topics import FolderTopic
from accountwire.sources.tables import read_extract, read_table
from tests import awkward
from tests.brokers import FlakyBroker
from tests.support import parse_timestamp, bag, extract, create_df, records

NOON = parse_timestamp("2025-03-03T12:00:00Z")


def make_topic_log(spark, *messages):
    """Build a DataFrame of ``(key, value)`` messages one day apart, serializing dicts as JSON."""
    rows = [
        (
            offset,
            0,
            NOON + timedelta(days=offset),
            key,
            json.dumps(value) if isinstance(value, dict) else value,
        )
        for offset, (key, value) in enumerate(messages)
    ]
    return create_df(spark, rows, TOPIC_MESSAGES_SCHEMA)


def make_valid_event(key="1", event_id="id", **account_fields):
    return awkward.make_event(
        key, awkward.payload({"account_id": key, **account_fields}, [], []), event_id
    )


def to_topic_records(messages_df):
    """Convert published messages to topic records with placeholder metadata."""
    return messages_df.selectExpr(
        "key AS msg_key",
        "value AS msg_value",
        "0 AS msg_partition",
        "0L AS msg_offset",
        "now() AS msg_time",
    )


def test_leaf_paths_include_fields_nested_in_arrays():
    city_path = "payload.partyRelations[].partyAddress.newValue.addressCity"
    assert city_path in set(layout.iter_leaf_paths())


def test_parse_json_object_accepts_only_a_single_complete_object(spark):
    valid_inputs = [
        "{}",
        ' {"a": [1, {"b": null}]}\r\n',
        '{"a": "}]"}',
        '{"a": 1, "a": 2}',
        '{"_seal": "x"}',
    ]
    invalid_inputs = [
        "",
        "7",
        "null",
        "[{}]",
        '{"a": 1',
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{},0]",
        "{'a': 1}",
    ]
    invalid_inputs += [
        '{"a": 1,}',
        '{"a": NaN}',
        '{"a": "raw\ttab"}',
        '{"b": "raw\ttab"}',
        '{"b": [01]}',
        None,
    ]
    invalid_inputs += ['{}],"items":[{},{}', "{}]} x", '{"b": "\\x"}', '"{}"']
    input_df = create_df(
        spark, [(text,) for text in valid_inputs + invalid_inputs], "text string"
    )
    valid_df = input_df.filter(
        parse_json_object(F.col("text"), build_schema(a=STRING)).isNotNull()
    )
    assert {row.text for row in valid_df.collect()} == set(valid_inputs)


def test_validate_topic_assigns_statuses_and_quarantines_invalid_messages(
    spark, tmp_path
):
    def make_event_with_header(**overrides):
        event = make_valid_event()
        event["eventHeader"].update(overrides)
        return event

    cases = [
        ("1", make_valid_event(), "valid"),
        ("1", make_event_with_header(minorSchemaVersion=7, unknown="field"), "valid"),
        ("1", None, "tombstone"),
        ("1", json.dumps(make_valid_event())[:-1], "not_json"),
        (
            "1",
            make_event_with_header(eventIdentifier=None, majorSchemaVersion=2),
            "bad_header",
        ),
        (
            "1",
            make_event_with_header(eventDateTime="2025-03-03T24:30:00+0000"),
            "bad_header",
        ),
        ("1", make_event_with_header(majorSchemaVersion="1"), "bad_version"),
        ("1", {**make_valid_event(), "payload": {}}, "no_contract_id"),
        ("1 ", make_valid_event(), "key_mismatch"),
        (None, make_valid_event(), "key_mismatch"),
    ]
    messages_df = make_topic_log(spark, *(case[:2] for case in cases))
    statuses_df = validate_topic(messages_df, str(tmp_path))
    assert sorted(bag(statuses_df, "msg_offset", "status")) == [
        (offset, case[2]) for offset, case in enumerate(cases)
    ]
    validate_topic(make_topic_log(spark, ("1", make_valid_event())), str(tmp_path))
    quarantined_df = spark.read.parquet(str(tmp_path))
    assert bag(quarantined_df, *messages_df.columns) == bag(
        messages_df.filter("msg_offset > 2")
    )


def test_reconcile_topic_is_idempotent(spark, tmp_path, awkward_dir):
    tables = read_extract(spark, awkward_dir)
    retained_df = read_table(spark, awkward_dir, "topic_messages")
    destination = FolderTopic(str(tmp_path))
    outdated_df = reconcile_topic(tables, retained_df, destination)
    assert set(bag(outdated_df, "status")) >= {
        ("unpublished",),
        ("different",),
        ("obsolete",),
    }

    published_df = to_topic_records(destination.read(spark))
    assert bag(published_df, "msg_key") == bag(outdated_df, "account_id")
    assert reconcile_topic(
        tables, retained_df.unionByName(published_df), destination
    ).isEmpty()


def test_comparison_ignores_order_and_utc_offsets_but_detects_duplicates(spark):
    account = {
        "account_id": "1",
        "account_start_date": parse_timestamp("2020-01-01T00:00:00.000900Z"),
    }
    relation_a, relation_b = (
        {"account_id": "1", "party_id": party_id} for party_id in "ab"
    )
    published_df = make_topic_log(
        spark,
        (
            "1",
            awkward.make_event(
                "1", awkward.payload(account, [relation_b, relation_a], [], 5.5), "id"
            ),
        ),
    )

    def run_comparison(*relations, **overrides):
        tables = extract(spark, [{**account, **overrides}], relations)
        return list(
            bag(
                regression.compare_with_published(tables, published_df),
                "status",
                "differing_fields",
            )
        )

    assert run_comparison(relation_a, relation_b) == [("same", None)]
    assert run_comparison(relation_a, relation_b, relation_b, tax_id="") == [
        ("different", "taxIdentifier,partyRelations")
    ]


def make_event_with_duplicate_keys(event_id: str, extra_json: str = "") -> str:
    """Return event JSON with duplicate eventIdentifier, contractCountry and newValue keys."""
    event_json = json.dumps(
        make_valid_event(event_id=event_id, source_sys="COR", country="Mexico")
    )
    return (
        event_json.replace(
            '"eventIdentifier"', '"eventIdentifier": "first", "eventIdentifier"'
        )
        .replace(
            '"contractCountry"',
            f'"contractCountry": {{"old": 1}}{extra_json}, "contractCountry"',
        )
        .replace('"newValue": "COR"', '"newValue": "first", "newValue": "COR"')
    )


def test_reconcile_topic_tombstones_orphan_key_with_malformed_latest_message(spark):
    retained_df = make_topic_log(
        spark,
        ("stray", make_valid_event("stray")),
        ("stray", "{broken"),
        ("gone", None),
    )
    broker = FlakyBroker()
    assert bag(reconcile_topic(extract(spark), retained_df, broker), "status") == {
        ("unreadable",): 1
    }
    assert broker.received == [{"key": "stray", "value": None}]
    assert regression.compare_with_published(extract(spark), retained_df).isEmpty()
