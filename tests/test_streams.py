"""Tests that streaming jobs match batch results across shuffled micro-batches and crashes."""

from __future__ import annotations

import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from accountwire.operators.envelope import decode_messages
from accountwire.queries import publishing_sql, streams_sql
from accountwire.sinks.tables import (
    TARGET_ROWS_PER_BUCKET,
    DEFAULT_NUM_BUCKETS,
    BatchTable,
    compute_num_buckets,
)
from accountwire.sinks.topics import FolderTopic
from accountwire.sources.tables import read_extract, stream_table
from accountwire.streaming.extracts import (
    AccountChangeLog,
    ContractPublisher,
    LandingIngest,
    RelationAddressMatcher,
)
from accountwire.streaming.topic import HourlyVolume, LatestContracts, UniqueEvents
from tests.brokers import FlakyBroker
from tests.support import SCHEMAS, create_arrow_table, assert_matches_sql, bag, extract

NUM_BATCHES = 3


def delete_last_commit(root: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
    commits_dir = root / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        path.unlink(missing_ok=True)


def replay_with_restarts(
    spark, tmp_path, data_dir, table_names, job_factory, combine=lambda source: source
):
    """Replay tables in shuffled batches, with a new job for each and simulated crashes."""
    input_dir = tmp_path / "in[box]"
    root = tmp_path / "job"
    for batch_id in range(NUM_BATCHES):
        for name in table_names:
            table = pq.read_table(f"{data_dir}/{name}.parquet")
            shuffled_indices = random.Random(name).sample(range(len(table)), len(table))
            (input_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
            with open(
                input_dir / f"{name}.parquet" / f"{batch_id}.parquet", "wb"
            ) as file:
                pq.write_table(
                    table.take(shuffled_indices[batch_id::NUM_BATCHES]), file
                )
        source_df = combine(
            *(stream_table(spark, str(input_dir), name) for name in table_names)
        )
        job_factory(spark, str(root)).catch_up(source_df)
        if batch_id != 0:
            delete_last_commit(root)
    return job_factory(spark, str(root)).catch_up(source_df)


@pytest.mark.parametrize(
    "job, table, statement",
    [
        (LatestContracts, "topic_messages", streams_sql.LATEST_CONTRACTS_SQL),
        (HourlyVolume, "topic_messages", streams_sql.HOURLY_VOLUME_SQL),
        (UniqueEvents, "topic_messages", streams_sql.UNIQUE_EVENTS_SQL),
        (AccountChangeLog, "account_history", streams_sql.ACCOUNT_CHANGE_LOG_SQL),
    ],
    ids=["latest contracts", "hourly volume", "unique events", "change log"],
)
def test_stream_matches_batch_result_despite_reordering_and_crashes(
    spark, tmp_path, awkward_dir, job, table, statement
):
    assert_matches_sql(
        replay_with_restarts(spark, tmp_path, awkward_dir, [table], job),
        awkward_dir,
        statement,
    )


def test_restart_preserves_initial_bucket_count(spark, tmp_path, awkward_dir):
    bucket_counts = iter([5])

    def create_job(spark, root):
        return AccountChangeLog(spark, root, next(bucket_counts, None))

    change_log_df = replay_with_restarts(
        spark, tmp_path, awkward_dir, ["account_history"], create_job
    )
    assert_matches_sql(change_log_df, awkward_dir, streams_sql.ACCOUNT_CHANGE_LOG_SQL)
    source_df = stream_table(spark, awkward_dir, "account_history")
    with pytest.raises(ValueError, match="5 buckets, not 7"):
        AccountChangeLog(spark, str(tmp_path / "job"), buckets=7).start(source_df)


def test_bucket_count_scales_with_row_count():
    assert [
        compute_num_buckets(num_rows)
        for num_rows in (0, 1, 500 * TARGET_ROWS_PER_BUCKET + 1)
    ] == [DEFAULT_NUM_BUCKETS, DEFAULT_NUM_BUCKETS, 501]


def test_landing_records_are_ingested_exactly_once(spark, tmp_path, awkward_dir):
    totals_df = replay_with_restarts(
        spark, tmp_path, awkward_dir, ["landing_lines"], LandingIngest
    )
    assert_matches_sql(totals_df, awkward_dir, streams_sql.DELIVERY_TOTALS_SQL)
    job = LandingIngest(spark, str(tmp_path / "job"))
    key_columns = [
        "delivery_date",
        "file_name",
        "line_no",
    ]
    assert set(bag(job.tables["accounts"].read(), *key_columns).values()) == {1}
    lines_df = spark.read.parquet(f"{awkward_dir}/landing_lines.parquet")
    assert not bag(job.quarantine.read(), *lines_df.columns) - bag(lines_df)


def test_relations_join_addresses_regardless_of_arrival_order(
    spark, tmp_path, awkward_dir
):
    table_names = ["party_history", "address_history"]
    matched_df = replay_with_restarts(
        spark,
        tmp_path,
        awkward_dir,
        table_names,
        RelationAddressMatcher,
        RelationAddressMatcher.source,
    )
    assert_matches_sql(matched_df, awkward_dir, streams_sql.MATCHED_RELATIONS_SQL)


def make_publisher_factory(data_dir, topic):
    def create_job(spark, root):
        _, relations_df, addresses_df = read_extract(spark, data_dir)
        return ContractPublisher(spark, root, relations_df, addresses_df, topic)

    return create_job


def test_account_rows_are_published_exactly_once_to_folder_topic(
    spark, tmp_path, awkward_dir
):
    job_factory = make_publisher_factory(
        awkward_dir, FolderTopic(str(tmp_path / "topic"))
    )
    published_df = decode_messages(
        replay_with_restarts(spark, tmp_path, awkward_dir, ["accounts"], job_factory)
    )
    assert_matches_sql(published_df, awkward_dir, publishing_sql.CONTRACT_PAYLOADS_SQL)
    assert set(bag(published_df, "event_id").values()) == {1}


def test_events_are_delivered_exactly_once_after_mid_batch_broker_failure(
    spark, tmp_path, awkward_dir
):
    job_factory = make_publisher_factory(awkward_dir, FlakyBroker(stop_after=50))
    source_df = stream_table(spark, awkward_dir, "accounts")
    with pytest.raises(StreamingQueryException, match="Stopped"):
        job_factory(spark, str(tmp_path)).catch_up(source_df)
    published_df = decode_messages(
        job_factory(spark, str(tmp_path)).catch_up(source_df)
    )
    assert_matches_sql(published_df, awkward_dir, publishing_sql.CONTRACT_PAYLOADS_SQL)


def append_and_read_stream(spark, input_dir: Path, table_name: str, rows: list):
    """Append rows to a table as a new Parquet file and return the table as a stream."""
    table_dir = input_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file = table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(create_arrow_table(rows, SCHEMAS[table_name]), file)
    return stream_table(spark, str(input_dir), table_name)


@pytest.fixture
def first_batch_rows_read(monkeypatch):
    """Record the row count of each partitioned table read that includes the first batch."""
    row_counts, original_read = [], BatchTable.read

    def read_and_count(table, batches=None, parts=None):
        df = original_read(table, batches, parts)
        if table.part is not None and 0 in batches:
            row_counts.append(df.count())
        return df

    monkeypatch.setattr(BatchTable, "read", read_and_count)
    return row_counts


LOAD_DATE = date(2025, 6, 9)
MANY_RELATIONS = [
    {"load_date": LOAD_DATE, "account_id": str(n), "party_id": str(n)}
    for n in range(800)
]


def test_matcher_removes_matched_relation_from_pending_state_and_prunes_reads(
    spark, tmp_path, first_batch_rows_read
):
    job = RelationAddressMatcher(spark, str(tmp_path / "job"))
    for relations, addresses in ((MANY_RELATIONS, []), ([], MANY_RELATIONS[:1])):
        first_batch_rows_read.clear()
        source_dfs = (
            append_and_read_stream(spark, tmp_path, "party_history", relations),
            append_and_read_stream(spark, tmp_path, "address_history", addresses),
        )
        job.start(job.source(*source_dfs), availableNow=True).awaitTermination()
    assert 0 < max(first_batch_rows_read) < 100
    assert bag(job.matches.read(), "party_id") == {("0",): 1}
    assert set(bag(job.waiting.read(), "party_id")) == {
        (str(n),) for n in range(1, 800)
    }


@pytest.mark.parametrize("table", ["account_history", "accounts", "landing_lines"])
def test_small_batch_reads_only_affected_state_partitions(
    spark, tmp_path, first_batch_rows_read, table
):
    root, rows = str(tmp_path / "job"), MANY_RELATIONS
    if table == "account_history":
        job = AccountChangeLog(spark, root)
    elif table == "accounts":
        _, relations_df, addresses_df = extract(
            spark, [], MANY_RELATIONS, MANY_RELATIONS
        )
        job = ContractPublisher(
            spark, root, relations_df, addresses_df, FolderTopic(f"{root}/topic")
        )
    else:
        job = LandingIngest(spark, root)
        rows = [(LOAD_DATE, "parties", "a.csv", n + 2, f",,{n},,") for n in range(800)]
    for batch_rows in (rows, rows[:1]):
        first_batch_rows_read.clear()
        job.start(
            append_and_read_stream(spark, tmp_path, table, batch_rows),
            availableNow=True,
        ).awaitTermination()
    assert 0 < max(first_batch_rows_read) < 150


def test_deduplication_uses_no_python_udfs(spark, tmp_path, awkward_dir):
    source_df = stream_table(spark, awkward_dir, "topic_messages")
    query = UniqueEvents(spark, str(tmp_path)).start(source_df, availableNow=True)
    query.awaitTermination()
    plan = query._jsq.explainInternal(False)
    assert (
        "StreamingDeduplicate" in plan and "Arrow" not in plan and "Python" not in plan
    )
