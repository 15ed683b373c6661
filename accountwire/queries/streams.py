"""Queries that run each streaming job until it has processed all available input files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accountwire.operators.envelope import decode_messages
from accountwire.queries.publishing import create_scratch_topic
from accountwire.sinks.tables import compute_num_buckets
from accountwire.sources.tables import read_extract, read_table, stream_table
from accountwire.storage import scratch_folder
from accountwire.streaming.base import BucketedJob, StreamJob
from accountwire.streaming.extracts import (
    AccountChangeLog,
    ContractPublisher,
    LandingIngest,
    RelationAddressMatcher,
)
from accountwire.streaming.topic import HourlyVolume, LatestContracts, UniqueEvents


def _run_stream_job(
    job: type[StreamJob], spark: SparkSession, source: DataFrame
) -> DataFrame:
    return job(spark, scratch_folder(spark, "stream")).catch_up(source)


def _create_bucketed_job(
    job: type[BucketedJob], spark: SparkSession, data_dir: str, table: str
) -> BucketedJob:
    """Create a job whose bucket count is based on the row count of ``table``."""
    num_buckets = compute_num_buckets(read_table(spark, data_dir, table).count())
    return job(spark, scratch_folder(spark, "stream"), num_buckets)


def stream_publish_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each account's event as its row arrives."""
    _, relations, addresses = read_extract(spark, data_dir)
    root = scratch_folder(spark, "stream")
    job = ContractPublisher(
        spark, root, relations, addresses, create_scratch_topic(spark)
    )
    published = job.catch_up(stream_table(spark, data_dir, "accounts"))
    return decode_messages(published).select("msg_key", "event_id", "payload")


def stream_landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest incoming CSV lines into typed tables and return totals per delivery and feed."""
    job = _create_bucketed_job(LandingIngest, spark, data_dir, "landing_lines")
    return job.catch_up(stream_table(spark, data_dir, "landing_lines"))


def stream_latest_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest state of each contract from the topic."""
    return _run_stream_job(
        LatestContracts, spark, stream_table(spark, data_dir, "topic_messages")
    )


def stream_deduplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events so that each is emitted once, even if the topic redelivers it."""
    return _run_stream_job(
        UniqueEvents, spark, stream_table(spark, data_dir, "topic_messages")
    )


def stream_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate event counts, bytes and late deliveries by hour and source system."""
    return _run_stream_job(
        HourlyVolume, spark, stream_table(spark, data_dir, "topic_messages")
    )


def stream_account_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an account change log from a stream of full extracts."""
    job = _create_bucketed_job(AccountChangeLog, spark, data_dir, "account_history")
    return job.catch_up(stream_table(spark, data_dir, "account_history"))


def stream_relations_with_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the relation stream with the address stream."""
    streams = (
        stream_table(spark, data_dir, name)
        for name in ("party_history", "address_history")
    )
    job = _create_bucketed_job(RelationAddressMatcher, spark, data_dir, "party_history")
    return job.catch_up(RelationAddressMatcher.source(*streams))
