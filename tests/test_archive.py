"""Tests for archive migration and erasure. All messages, valid or malformed, are synthetic."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from accountwire.jobs.datasets import erase_from_archive, migrate_archive
from accountwire.plans import archive, contracts
from accountwire.schemas import TOPIC_MESSAGES_SCHEMA
from accountwire.sources.tables import read_extract, read_table
from tests import awkward
from tests.support import (
    NO_BROADCASTS,
    parse_timestamp,
    bag,
    extract,
    create_df,
    records,
    session_settings,
    get_shuffle_stats,
    read_table_rows,
)
from tests.test_topic import to_topic_records, make_topic_log, make_valid_event


def to_compact_json(event: dict) -> str:
    return json.dumps(event, separators=(",", ":"), ensure_ascii=False)


def collect_by_offset(df, *columns: str) -> list[tuple]:
    return [row[1:] for row in sorted(bag(df, "msg_offset", *columns))]


def test_migrates_v2_event_to_v1_schema(spark, tmp_path):
    account = {"account_id": "1", "country": "Mexico", "legal_title_2": "Bo Sample"}
    account["account_start_date"] = parse_timestamp("2020-01-31T09:00:00.123Z")
    relations = [{"account_id": "1", "party_id": party} for party in ("a", "b", "b")]
    addresses = [{"party_id": "a", "city": "Testville"}]
    expected = awkward.make_event(
        "1", awkward.payload(account, relations, addresses), "id"
    )
    payload = awkward.payload(account, relations[::-1], addresses, hours=5.5)
    payload["contractJurisdiction"], payload["extra"] = (
        payload.pop("contractCountry"),
        1,
    )
    v2_event = awkward.make_event("other", payload, "id", "2025-03-03T07:30:00+0530")
    v2_event["eventHeader"] |= {"majorSchemaVersion": 2, "minorSchemaVersion": 3}
    v3_event = make_valid_event()
    v3_event["eventHeader"]["majorSchemaVersion"] = 3

    messages_df = make_topic_log(
        spark,
        ("1", v2_event),
        ("1", None),
        ("1", v3_event),
        ("1", "{"),
        ("1", make_valid_event(None)),
    )
    output_dirs = [str(tmp_path / name) for name in ("archive", "quarantine")]
    assert collect_by_offset(
        migrate_archive(messages_df, *output_dirs), "status", "msg_value"
    ) == [
        ("migrated", to_compact_json(expected)),
        ("tombstone", None),
        *[("rejected", None)] * 3,
    ]
    archived_df, quarantined_df = map(spark.read.parquet, output_dirs)
    assert archived_df.columns == messages_df.columns
    assert collect_by_offset(archived_df, "msg_value") == [
        (to_compact_json(expected),),
        (None,),
    ]
    assert bag(quarantined_df, *messages_df.columns) == bag(
        messages_df.filter("msg_offset > 1")
    )


def test_migration_is_noop_for_current_feed_events(spark, awkward_dir):
    messages_df = to_topic_records(
        contracts.build_contract_messages(read_extract(spark, awkward_dir))
    )
    rows = records(archive.migrate_messages(messages_df.filter("msg_key IS NOT NULL")))
    assert rows and all(row["new_value"] == row["msg_value"] for row in rows)


def test_erasure_preserves_order_literal_formatting_and_unknown_fields(spark, tmp_path):
    def build_event_json(account_id: str, holder_fields: str, *parties: str) -> str:
        elements = ",".join(
            f'{{"partyIdentifier":{{"newValue":{party}}}}}' for party in parties
        )
        relations = f',"partyRelations":[{elements}]' if parties else ""
        fields = f'"contractIdentifier":{{"newValue":"{account_id}"}}{holder_fields}{relations}'
        return f'{{"z":[1.50,1e3,null,"\\u001F\\n é"],"payload":{{{fields},"a":true}}}}'

    holder_fields = ',"taxIdentifier":{"newValue":{"taxId":"TEST1"}},"contractTitle":{"newValue":[]}'
    cases = [
        (
            build_event_json("1", holder_fields, '"gone"', '"p"', '"gone"', "7"),
            build_event_json("1", holder_fields, '"p"', "7"),
            2,
        ),
        (
            build_event_json("1", holder_fields, '"gone"'),
            build_event_json("1", holder_fields),
            1,
        ),
        (
            build_event_json("closed", holder_fields, '"p"'),
            build_event_json("closed", "", '"p"'),
            0,
        ),
    ]
    unchanged = [
        f" {build_event_json('1', holder_fields, '"p"')} ",
        build_event_json("closed", ""),
        '{"payload": 7}',
        None,
    ]
    messages_df = make_topic_log(
        spark, *(("1", text) for text in [*(c[0] for c in cases), *unchanged, "{"])
    )
    tables = extract(spark, [{"account_id": "1"}], [{"party_id": "p"}])
    erased_df = erase_from_archive(messages_df, tables, str(tmp_path / "archive"))
    assert collect_by_offset(erased_df, "action", "msg_value", "removed_elements") == [
        *(("erased", text, removed_count) for _, text, removed_count in cases),
        *(("kept", text, 0) for text in unchanged),
        ("dropped", None, 0),
    ]
    archived_df = spark.read.parquet(str(tmp_path / "archive"))
    assert bag(archived_df) == bag(
        erased_df.filter("action != 'dropped'"), *messages_df.columns
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_erasure_removes_all_former_parties_and_is_idempotent(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    current_extract = read_extract(spark, data_dir)
    messages_df = read_table(spark, data_dir, "topic_messages")
    current_party_ids = {
        row["party_id"] for row in read_table_rows(data_dir, "parties")
    }

    def count_former_parties(msg_value: str | None) -> int:
        payload = json.loads(msg_value or "{}").get("payload")
        elements = (
            payload.get("partyRelations", []) if isinstance(payload, dict) else []
        )
        id_fields = (
            element.get("partyIdentifier", {})
            for element in elements
            if type(element) is dict
        )
        return sum(
            field.get("newValue") not in {*current_party_ids, None}
            for field in id_fields
        )

    original_rows = {
        (row["msg_partition"], row["msg_offset"]): row for row in records(messages_df)
    }
    erased_rows = records(
        erase_from_archive(messages_df, current_extract, str(tmp_path / "archive"))
    )
    assert len(erased_rows) == len(original_rows)
    for row in (row for row in erased_rows if row["action"] != "dropped"):
        original_value = original_rows[row["msg_partition"], row["msg_offset"]][
            "msg_value"
        ]
        assert (row["removed_elements"], count_former_parties(row["msg_value"])) == (
            count_former_parties(original_value),
            0,
        )
    archived_df = spark.read.parquet(str(tmp_path / "archive"))
    rerun_df = archive.erase_former_customers(
        archived_df, current_extract.accounts, current_extract.relations
    )
    assert bag(rerun_df, "action") == Counter({("kept",): archived_df.count()})


def test_erasure_shuffles_messages_once_and_handles_unpaired_surrogates(spark):
    # The second id deliberately contains an unpaired surrogate, which parsers decode differently.
    elements = [
        {"partyIdentifier": {"newValue": party}} for party in ("kept", "a\ud800", 7)
    ]
    message = {"msg_offset": 0, "msg_partition": 0}
    message["msg_value"] = json.dumps({"payload": {"partyRelations": elements}})
    accounts_df, relations_df, _ = extract(spark, relations=[{"party_id": "kept"}])
    with session_settings(spark, NO_BROADCASTS):
        messages_df = create_df(spark, [message], TOPIC_MESSAGES_SCHEMA)
        erased_df = archive.erase_former_customers(
            messages_df, accounts_df, relations_df
        )
        assert (
            sum("msg_value" in columns for columns, _ in get_shuffle_stats(erased_df))
            == 1
        )
    [row] = records(erased_df)
    assert json.loads(row["msg_value"]) == {
        "payload": {"partyRelations": elements[::2]}
    }
