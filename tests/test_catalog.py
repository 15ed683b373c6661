"""Tests that catalog tables are overwritten by load date and avoid large daily job shuffles."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from accountwire.jobs.datasets import load_into_catalog
from accountwire.jobs.publish import run_feed
from accountwire.operators.envelope import decode_messages
from accountwire.plans.contracts import BucketLayout, build_contract_messages
from accountwire.schemas import STRING, build_schema
from accountwire.settings import Environment
from accountwire.sinks.catalog import ExtractTables
from accountwire.sinks.files import write_csv
from accountwire.sources.csv_files import MalformedRecordsError, read_csv
from accountwire.sources.tables import read_catalog_extract, scratch_database
from tests.brokers import FlakyBroker
from tests.support import (
    NO_BROADCASTS,
    bag,
    extract,
    get_final_plan,
    create_df,
    session_settings,
    get_shuffle_stats,
)

FIRST = date(2025, 6, 9)
SECOND = date(2025, 6, 16)


def make_skewed_rows(load_date: date | None, row_count: int) -> list[dict]:
    """Build skewed rows: a third share a party, a third share an account, a third have no account."""
    return [
        {
            "load_date": load_date,
            "account_id": [f"a{n}", "pooled", None][n % 3],
            "party_id": ["trustee", f"p{n}", None][n // 3 % 3],
            "city": f"c{n % 2}",
        }
        for n in range(row_count)
    ]


@pytest.fixture(scope="module")
def history(spark):
    rows = (
        make_skewed_rows(FIRST, 27)
        + make_skewed_rows(SECOND, 3)
        + make_skewed_rows(None, 3)
    )
    return extract(spark, rows, rows, rows)


@pytest.fixture(scope="module")
def database(spark, history):
    with scratch_database(spark) as db_name:
        ExtractTables(spark, db_name).create(buckets=4)
        assert ExtractTables(spark, db_name).load(history) == [FIRST, SECOND, None]
        yield db_name


def collect_payloads(messages_df):
    return bag(decode_messages(messages_df), "key", "payload")


def test_feed_prunes_partitions_and_shuffles_only_joined_relations(
    spark, database, monkeypatch
):
    sent = []
    monkeypatch.setattr(
        FlakyBroker, "send", lambda self, messages, batch: sent.append(messages)
    )
    with session_settings(spark, NO_BROADCASTS):
        run_feed(
            spark,
            Environment("test", FlakyBroker(), database),
            FIRST,
            only_load_date=True,
        )
        [(columns, _)], plan = get_shuffle_stats(sent[0]), get_final_plan(sent[0])
    assert {
        "account_id",
        "relation_type",
        "address",
    } <= columns and "tax_id" not in columns
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert len(scans) == 3 and all("Bucketed: true" in scan for scan in scans)
    assert all(str(FIRST) in scan.partition("PartitionFilters")[2] for scan in scans)


def test_bucketed_join_shuffles_only_hot_key_rows(spark, database, history):
    tables = read_catalog_extract(spark, database, in_buckets=True).on_date(FIRST)
    bucket_layout = BucketLayout.of(tables, {"accounts": 4, "parties": 4}, hot_rows=5)
    assert set(bucket_layout.by_account.hot) == {"pooled", None}
    assert set(bucket_layout.by_party.hot) == {"trustee", None}
    with session_settings(spark, NO_BROADCASTS):
        messages_df = build_contract_messages(tables, placement=bucket_layout)
        assert [
            count
            for columns, count in get_shuffle_stats(messages_df)
            if "tax_id" in columns
        ] == [18]
    assert collect_payloads(messages_df) == collect_payloads(
        build_contract_messages(history.on_date(FIRST))
    )


def test_relation_files_are_sorted_by_party_id(spark, database):
    for file_uri in read_catalog_extract(spark, database).relations.inputFiles():
        ids = (
            pq.ParquetFile(urlparse(file_uri).path)
            .read(["party_id"])[0]
            .drop_null()
            .to_pylist()
        )
        assert ids == sorted(ids)


def test_load_overwrites_date_partitions_in_all_tables_or_none(spark):
    def read_catalog_state():
        accounts_df, _, addresses_df = read_catalog_extract(spark, db_name)
        return set(bag(addresses_df, "load_date", "city")), set(
            bag(accounts_df, "load_date")
        )

    rows = [
        {"load_date": load_date, "city": "old"} for load_date in (FIRST, SECOND, None)
    ]
    new_extract = extract(spark, addresses=[{**row, "city": "new"} for row in rows[1:]])
    with scratch_database(spark) as db_name:
        tables = ExtractTables(spark, db_name)
        tables.create(buckets=1)
        tables.load(extract(spark, rows, rows, rows))
        initial_state = read_catalog_state()
        with pytest.raises(PySparkException, match="stop"):
            failing_df = new_extract.addresses.withColumn(
                "city", F.raise_error("stop").cast(STRING)
            )
            tables.load(new_extract._replace(addresses=failing_df))
        assert read_catalog_state() == initial_state and tables.superseded() == []

        assert tables.load(new_extract) == [SECOND, None]
        expected_cities = {(FIRST, "old"), (SECOND, "new"), (None, "new")}
        assert read_catalog_state() == (expected_cities, {(FIRST,)})
        superseded_dirs = [Path(urlparse(uri).path) for uri in tables.superseded()]
        assert len(superseded_dirs) == 6 and all(
            list(path.glob("*.parquet")) for path in superseded_dirs
        )


def test_multiline_csv_round_trips_edge_case_strings(spark, tmp_path):
    texts = [
        "a\nb",
        "a\rb",
        "a\r\nb",
        "\n",
        "\r",
        " x ",
        "NULL",
        "007",
        "#c",
        "\ufeffa",
        "\uffff",
    ]
    texts += ['"', '""', "\\", '\\"', "a\\\n", '",\n"', "\\\\"]
    texts += ["\x00", "\t", "😀\u2028\x85", None]
    schema = build_schema(first=STRING, second=STRING)
    df = create_df(
        spark, [(first, second) for first in texts for second in texts], schema
    )
    write_csv(df, str(tmp_path), single_file=True, multi_line=True)
    assert bag(read_csv(spark, str(tmp_path), schema, multi_line=True)) == bag(df)


def test_malformed_record_on_any_date_fails_load_before_table_creation(spark, tmp_path):
    csv_by_feed = {
        "accounts": "",
        "parties": ',a,"two\nlines",,\nbad date,a,p,,\n',
        "party_address": '2025-06-09,"too\nfew"\n,,,,,,,,too many',
    }
    for feed, text in csv_by_feed.items():
        (tmp_path / feed).mkdir()
        (tmp_path / feed / "part.csv").write_text(f"header\n{text}")
    with scratch_database(spark) as db_name:
        with pytest.raises(
            MalformedRecordsError, match="1 in parties, 2 in party_address"
        ):
            load_into_catalog(
                spark, Environment("test", None, db_name), str(tmp_path), [SECOND]
            )
        assert spark.sql(f"SHOW TABLES IN {db_name}").isEmpty()
