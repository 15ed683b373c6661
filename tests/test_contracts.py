"""Tests for the contract event wire format. All names, tax ids and addresses are synthetic."""

from __future__ import annotations

import re
import uuid
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from accountwire.layout import CONTRACT_ENVELOPE
from accountwire.operators.envelope import decode_messages
from accountwire.plans import contracts
from accountwire.queries import publishing
from accountwire.sources.tables import read_extract
from tests.support import (
    parse_timestamp,
    bag,
    events,
    extract,
    get_final_plan,
    records,
    run_sql,
    session_settings,
)

ACCOUNT = {
    "active_ind": 1,
    "account_id": "0000000001",
    "source_sys": "COR",
    "account_start_date": parse_timestamp("2020-01-31T09:00:00.123999-05:00"),
    "legal_title_1": 'Ann "A" Example',
    "legal_title_2": "Renée\t𠮷",
    "tax_id_type": "EIN",
    "tax_id": "TEST00000000000001",
    "branch_code": "BRANCH01",
    "country": "Canada",
}
HOLDER = (None, "0000000001", "1", "F-N", parse_timestamp("2020-02-01T00:00:00Z"))
ADDRESS = (
    None,
    "1",
    "1 Sample Way",
    None,
    "Testville",
    "00501",
    "Mexico",
    date(2019, 12, 31),
)
EMPTY_CELL = {"operation": "INSERT"}


def build_payloads(spark, accounts, relations=(), addresses=()):
    messages_df = contracts.build_contract_messages(
        extract(spark, accounts, relations, addresses)
    )
    return [event["payload"] for event in events(messages_df)]


def test_encoded_message_matches_exact_json(spark):
    envelope = replace(CONTRACT_ENVELOPE, zone="+05:30")
    events_df = contracts.build_contract_events(
        extract(spark, [ACCOUNT], [HOLDER], [ADDRESS]),
        envelope,
        event_id=F.lit("the-id"),
        event_time=F.lit(parse_timestamp("2025-06-30T02:00:00Z")),
    )
    expected_json = (
        '{"eventHeader":{"eventIdentifier":"the-id","eventType":"Contract","majorSchemaVersion":1,'
        '"minorSchemaVersion":0,"eventDateTime":"2025-06-30T07:30:00+0530"},'
        '"keys":[{"keyField":"contractIdentifier","keyValue":"0000000001"}],'
        '"payload":{"contractIdentifier":{"operation":"INSERT","newValue":"0000000001"},'
        '"sourceSystemIdentifier":{"operation":"INSERT","newValue":"COR"},'
        '"contractStartDateTime":{"operation":"INSERT","newValue":"2020-01-31T19:30:00.123+05:30"},'
        '"contractTitle":{"operation":"INSERT","newValue":['
        '{"contractTitleLineType":"lgl_ttl_ln_1","contractTitleLine":"Ann \\"A\\" Example"},'
        '{"contractTitleLineType":"lgl_ttl_ln_2","contractTitleLine":"Renée\\t𠮷"}]},'
        '"taxIdentifier":{"operation":"INSERT","newValue":'
        '{"taxIdType":"EIN","taxId":"TEST00000000000001"}},'
        '"contractBranchCode":{"operation":"INSERT","newValue":"BRANCH01"},'
        '"contractCountry":{"operation":"INSERT","newValue":"Canada"},'
        '"partyRelations":[{"partyIdentifier":{"operation":"INSERT","newValue":"1"},'
        '"partyRelationshipType":{"operation":"INSERT","newValue":"F-N"},'
        '"partyRelationStartDateTime":{"operation":"INSERT",'
        '"newValue":"2020-02-01T05:30:00.000+05:30"},'
        '"partyAddress":{"operation":"INSERT","newValue":{"addressLine1":"1 Sample Way",'
        '"addressCity":"Testville","addressPostalCode":"00501","addressCountry":"Mexico",'
        '"addressStartDate":"2019-12-31"}}}]}}'
    )
    assert records(envelope.encode(events_df)) == [
        {"key": "0000000001", "value": expected_json}
    ]


def test_all_null_account_keeps_payload_fields_and_joins_no_relations(spark):
    assert build_payloads(spark, [{}], [{"party_id": "1"}]) == [
        {
            "contractIdentifier": EMPTY_CELL,
            "sourceSystemIdentifier": EMPTY_CELL,
            "contractStartDateTime": EMPTY_CELL,
            "contractTitle": {**EMPTY_CELL, "newValue": []},
            "taxIdentifier": {**EMPTY_CELL, "newValue": {}},
            "contractBranchCode": EMPTY_CELL,
            "contractCountry": EMPTY_CELL,
        }
    ]


def test_title_line_type_matches_source_column_and_empty_title_is_preserved(spark):
    [payload] = build_payloads(spark, [{"legal_title_2": ""}])
    assert payload["contractTitle"]["newValue"] == [
        {"contractTitleLineType": "lgl_ttl_ln_2", "contractTitleLine": ""}
    ]


def test_missing_address_differs_from_all_null_address(spark):
    relations = [{"account_id": "a", "party_id": party} for party in ("2", None, "1")]
    [payload] = build_payloads(
        spark, [{"account_id": "a"}], relations, [{"party_id": "2"}, {"city": "x"}]
    )
    assert [
        (relation["partyIdentifier"].get("newValue"), relation.get("partyAddress"))
        for relation in payload["partyRelations"]
    ] == [(None, None), ("1", None), ("2", {**EMPTY_CELL, "newValue": {}})]


def test_duplicate_join_keys_fan_out_and_orphans_are_dropped(spark):
    orphans = [
        {"account_id": "0000000001 ", "party_id": "1"},
        {"account_id": "1", "party_id": "9"},
    ]
    first, second = build_payloads(
        spark,
        [ACCOUNT] * 2,
        [HOLDER] * 2 + orphans,
        [ADDRESS] * 3 + [{"party_id": "8"}],
    )
    assert first == second
    assert len(first["partyRelations"]) == 6


def test_default_headers_have_unique_ids_and_same_event_time(spark, sample_dir):
    decoded_rows = records(
        decode_messages(publishing.contract_events(spark, sample_dir))
    )
    active_count = len(run_sql(sample_dir, "FROM accounts WHERE active_ind = 1"))
    assert (
        len({uuid.UUID(row["event_id"]) for row in decoded_rows})
        == len(decoded_rows)
        == active_count
    )
    [event_time] = {row["event_time"] for row in decoded_rows}
    assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\+0000", event_time)


def test_output_is_independent_of_input_partitioning(spark, awkward_dir):
    tables = read_extract(spark, awkward_dir)
    repartitioned = tables.map(lambda df: df.repartition(7))
    first_df, second_df = (
        decode_messages(contracts.build_contract_messages(source))
        for source in (tables, repartitioned)
    )
    assert bag(first_df, "key", "payload") == bag(second_df, "key", "payload")


def test_documents_round_trip_through_format_without_null_type(spark, tmp_path):
    documents_df = contracts.build_contract_documents(
        extract(spark, [ACCOUNT], [HOLDER], [ADDRESS])
    )
    documents_df.write.orc(str(tmp_path / "orc"))
    assert records(spark.read.orc(str(tmp_path / "orc"))) == records(documents_df)


def test_masking_requires_secret(spark):
    with pytest.raises(ValueError, match="secret"):
        contracts.mask_extract(extract(spark), "")


def test_plan_shuffles_only_flat_rows_and_has_no_python_udfs(spark, sample_dir):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_final_plan(publishing.contract_events(spark, sample_dir))
    # One shuffle each for accounts, relations and addresses, plus one for the joined relations.
    assert plan.count("Exchange hashpartitioning") == 4
    assert "EqualTo(active_ind,1)" in plan
    assert not re.search("Python|Arrow|Broadcast", plan)
    assert plan.count("FileScan parquet") == 3


def test_building_feed_triggers_no_spark_jobs(spark, sample_dir):
    spark.sparkContext.setJobGroup("building", "Building a plan")
    try:
        publishing.contract_events(spark, sample_dir)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert spark.sparkContext.statusTracker().getJobIdsForGroup("building") == []


def test_account_with_over_a_million_relations_produces_one_row(spark):
    tables = extract(spark, [ACCOUNT], [HOLDER])
    relations_df = (
        spark.range(1_000_001)
        .crossJoin(tables.relations)
        .withColumn("party_id", F.hex("id"))
    )
    documents_df = contracts.build_contract_documents(
        tables._replace(relations=relations_df.drop("id"))
    )
    assert "page_no" not in documents_df.columns
    assert bag(documents_df.select("account_id", F.size("partyRelations"))) == {
        ("0000000001", 1_000_001): 1
    }


def test_masking_secret_is_not_exposed_in_query_plans(spark):
    masked = contracts.mask_extract(extract(spark, [ACCOUNT]), "made-up-secret")
    messages_df = contracts.build_contract_messages(masked)
    assert "sha2" in get_final_plan(messages_df)
    assert "made-up-secret" not in messages_df._jdf.queryExecution().toString()
