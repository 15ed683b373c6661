"""Batch job outputs and failure recovery."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from accountwire.jobs import datasets, publish
from accountwire.jobs.backfill import backfill, event_archive
from accountwire.jobs.deliveries import (
    QUARANTINE_TABLE,
    AccountTable,
    LandingZone,
    publish_deliveries,
)
from accountwire.jobs.outbox import Outbox
from accountwire.jobs.refresh import IncrementalFeed
from accountwire.operators.envelope import decode_messages
from accountwire.operators.fragments import reassemble_fragments
from accountwire.plans.contracts import build_contract_messages
from accountwire.queries.files_sql import MERGED_ACCOUNTS_SQL
from accountwire.queries.publishing_sql import (
    CONTRACT_PAYLOADS_SQL,
    HISTORICAL_PAYLOADS_SQL,
    REFRESHED_PAYLOADS_SQL,
    SIZE_ROUTES_SQL,
)
from accountwire.schemas import (
    ACCOUNT_ATTRIBUTES,
    LANDING_LINES_SCHEMA,
    RELATIONS_SCHEMA,
)
from accountwire.settings import Environment
from accountwire.sinks.topics import FolderTopic
from accountwire.sources.records import header_line
from accountwire.sources.tables import (
    mounted_database,
    read_extract,
    read_history,
    read_table,
)
from tests.awkward import EXTRACT_DATES
from tests.brokers import FlakyBroker, Stopped
from tests.support import assert_matches_sql, bag, extract, create_df, records, run_sql


@pytest.mark.parametrize(
    "load_date", [None, "", "2025-02-30", "20250630", "30/06/2025"]
)
def test_run_feed_rejects_missing_or_invalid_load_date(load_date):
    with pytest.raises(ValueError, match="load date"):
        publish.run_feed(
            None, Environment("test", FlakyBroker(), database="any"), load_date
        )


def test_run_feed_uses_environment_settings_and_preserves_source_files(
    spark, awkward_dir, tmp_path
):
    topic = FolderTopic(str(tmp_path))
    with mounted_database(spark, awkward_dir) as database:
        environment = Environment(
            "test", topic, database, zone="Asia/Kolkata", event_type="Other"
        )
        run_id = publish.run_feed(spark, environment, "2025-06-30").run_id
    assert not spark.catalog.databaseExists(database)
    published = records(decode_messages(topic.read(spark)))
    assert len(published) == read_table(spark, awkward_dir, "accounts").count()
    assert {
        (row["batch"], row["event_type"], row["event_time"][-5:]) for row in published
    } == {(f"2025-06-30-{run_id}", "Other", "+0530")}


@pytest.mark.parametrize("stop_after", [1, 90, "all"])
def test_outbox_resumes_after_crash_without_loss_or_duplicates(
    spark, awkward_dir, tmp_path, stop_after
):
    tables = read_extract(spark, awkward_dir)
    broker = FlakyBroker(tables.accounts.count() if stop_after == "all" else stop_after)
    with pytest.raises(Stopped):
        Outbox(spark, str(tmp_path), "run", slices=3).publish(
            lambda: build_contract_messages(tables), broker
        )

    restarted = Outbox(spark, str(tmp_path), "run", slices=5)
    assert restarted.publish(pytest.fail, broker) > 0
    assert restarted.publish(pytest.fail, broker) == 0
    published = decode_messages(broker.read(spark))
    assert_matches_sql(published, awkward_dir, CONTRACT_PAYLOADS_SQL)
    assert bag(published, "key", "value") == bag(
        spark.read.parquet(f"{tmp_path}/run/events"), "key", "value"
    )
    assert set(bag(published, "event_id").values()) == {1}


def test_slice_with_missing_sent_marker_is_not_duplicated(spark, awkward_dir, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    outbox = Outbox(spark, str(tmp_path), "run", slices=3)
    tables = read_extract(spark, awkward_dir)
    assert (
        outbox.publish(lambda: build_contract_messages(tables), topic, max_slices=1)
        == 1
    )
    assert 0 < topic.read(spark).count() < tables.accounts.count()
    (tmp_path / "run" / "ledger" / "0.sent").unlink()
    assert outbox.publish(pytest.fail, topic) == 3
    assert_matches_sql(
        decode_messages(topic.read(spark)), awkward_dir, CONTRACT_PAYLOADS_SQL
    )


def test_backfill_writes_only_missing_or_requested_partitions(
    spark, awkward_dir, tmp_path
):
    history = read_history(spark, awkward_dir)
    archive = event_archive(spark, str(tmp_path))
    first_date, incomplete_date, rerun_date, last_date = EXTRACT_DATES
    assert last_date not in backfill(
        history.map(lambda table: table.filter(F.col("load_date") < last_date)), archive
    )
    unchanged_rows = bag(archive.read([first_date]))
    replaced_rows = bag(archive.read([rerun_date]))
    (tmp_path / f"load_date={incomplete_date}" / "_SUCCESS").unlink()

    assert backfill(history, archive, redo=[rerun_date]) == [
        incomplete_date,
        rerun_date,
        last_date,
    ]
    assert backfill(history, archive) == []
    assert bag(archive.read([first_date])) == unchanged_rows
    assert not bag(archive.read([rerun_date])) & replaced_rows
    assert_matches_sql(
        decode_messages(archive.read()).select("load_date", "msg_key", "payload"),
        awkward_dir,
        HISTORICAL_PAYLOADS_SQL,
    )


@pytest.mark.parametrize("size", [10**9, 2000])
def test_every_event_is_routed_once_without_truncation(
    spark, awkward_dir, tmp_path, size
):
    topic = FolderTopic(str(tmp_path / "topic"))
    oversize_dir = str(tmp_path / "oversize")
    routes = publish.publish_within_limit(
        read_extract(spark, awkward_dir), topic, oversize_dir, 8192, fragment_bytes=size
    )
    assert_matches_sql(
        routes.withColumnRenamed("key", "msg_key"), awkward_dir, SIZE_ROUTES_SQL
    )

    fragments = spark.read.parquet(oversize_dir)
    published, oversize = (
        bag(decode_messages(df.select("key", "value")), "key", "payload")
        for df in (
            topic.read(spark),
            reassemble_fragments(fragments, ["key", "event_id"]),
        )
    )
    assert oversize and max(len(payload.encode()) for _, payload in published) <= 8192
    assert published + oversize == bag(run_sql(awkward_dir, CONTRACT_PAYLOADS_SQL))
    assert (fragments.count() == oversize.total()) == (size == 10**9)


def test_event_too_large_error_identifies_account_before_publishing(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(publish, "LARGEST_EVENT_BYTES", 20_000)
    broker = FlakyBroker()
    with mounted_database(spark, awkward_dir) as database:
        environment = Environment("test", broker, database)
        with pytest.raises(
            publish.EventTooLarge, match=r"(?s)account .* bytes.*--page-size"
        ):
            publish.run_feed(spark, environment, "2025-06-30")
        assert broker.received == []
        publish.run_feed(
            spark, environment, "2025-06-30", publish.FeedOptions(page_size=5)
        )
    assert broker.received


def test_incremental_refresh_resumes_after_publish_failure(
    spark, awkward_dir, tmp_path
):
    broker = FlakyBroker(stop_after=3)
    lines = read_table(spark, awkward_dir, "landing_lines")

    def run_refresh():
        feed = IncrementalFeed(spark, str(tmp_path), broker)
        feed.initialize(read_extract(spark, awkward_dir))
        return feed.apply_deliveries(lines)

    with pytest.raises(Stopped):
        run_refresh()
    assert [bool(delivery.failure) for delivery in run_refresh()] == [
        False,
        True,
        True,
        False,
    ]
    assert run_refresh() == []
    expected_sql = f"SELECT msg_key, payload FROM ({REFRESHED_PAYLOADS_SQL})"
    assert_matches_sql(decode_messages(broker.read(spark)), awkward_dir, expected_sql)


def test_oversize_events_from_previous_runs_are_preserved(spark, tmp_path):
    for account_id in ("first", "second"):
        tables = extract(spark, [{"account_id": account_id}])
        publish.publish_within_limit(tables, FlakyBroker(), str(tmp_path), limit=10)
    assert bag(spark.read.parquet(str(tmp_path)), "key") == {
        ("first",): 1,
        ("second",): 1,
    }


def test_deleted_contract_emits_tombstone(spark):
    old = extract(
        spark, [{"account_id": "gone"}, {"account_id": "same", "active_ind": 1}]
    )
    new = extract(spark, [{"account_id": "same", "active_ind": 0}] * 2)
    broker = FlakyBroker()
    assert bag(publish.publish_changes(old, new, broker)) == {
        ("gone", None, "DELETE"): 1
    }
    assert broker.received == [{"key": "gone", "value": None}]


def test_only_deliveries_with_malformed_records_fail(spark, awkward_dir, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    runs = publish_deliveries(read_table(spark, awkward_dir, "landing_lines"), topic)
    assert [(run.delivery_date.day, run.run_id is not None) for run in runs] == [
        (1, True),
        (2, False),
        (3, False),
        (4, True),
    ]
    assert runs[2].failure == "Malformed records: 1 in parties."
    assert {
        day.day for day, in bag(topic.read(spark).select(publish.batch_load_date()))
    } == {1, 4}


def test_reloading_a_delivery_overwrites_its_rows(spark, tmp_path):
    def make_delivery(day, *texts):
        lines = enumerate([header_line(RELATIONS_SCHEMA), *texts], 1)
        return [
            (date(2025, 7, day), "parties", "a.csv", line_no, text)
            for line_no, text in lines
        ]

    landing_zone = LandingZone(spark, str(tmp_path))
    landing_zone.load(
        create_df(
            spark,
            make_delivery(1, ",,old,,", "broken")
            + make_delivery(2, ",,other,,", "bad"),
            LANDING_LINES_SCHEMA,
        )
    )
    landing_zone.load(
        create_df(spark, make_delivery(1, ",,new,,"), LANDING_LINES_SCHEMA)
    )
    assert bag(landing_zone.read("parties"), "party_id") == {("new",): 1, ("other",): 1}
    assert bag(
        landing_zone.read(QUARANTINE_TABLE), "line_no", "line_text", "status"
    ) == {(3, "bad", "field_count"): 1}


def test_merge_handles_late_and_duplicate_deliveries(spark, awkward_dir, tmp_path):
    lines = read_table(spark, awkward_dir, "landing_lines")
    table = AccountTable(spark, str(tmp_path))
    for days in ([3, 4], [1, 2, 4]):
        table.initialize(read_table(spark, awkward_dir, "accounts"))
        table.merge_deliveries(lines.filter(F.day("delivery_date").isin(days)))
    merged = table.read().select(
        "account_id", "load_date", *ACCOUNT_ATTRIBUTES, "origin"
    )
    assert_matches_sql(merged, awkward_dir, MERGED_ACCOUNTS_SQL)


def test_linked_subset_preserves_account_payloads(spark, sample_dir, tmp_path):
    datasets.write_linked_subset(read_extract(spark, sample_dir), str(tmp_path))
    subset_payloads = bag(
        decode_messages(build_contract_messages(read_extract(spark, str(tmp_path)))),
        "key",
        "payload",
    )
    all_payloads = bag(run_sql(sample_dir, CONTRACT_PAYLOADS_SQL))
    assert 0.03 < subset_payloads.total() / all_payloads.total() < 0.1
    assert not subset_payloads - all_payloads
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        datasets.write_linked_subset(read_extract(spark, str(tmp_path)), str(tmp_path))
