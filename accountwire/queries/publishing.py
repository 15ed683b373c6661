"""Queries that publish the contract feed and its variants to a file-backed stand-in topic."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountwire import layout
from accountwire.functions.json_text import to_json_text
from accountwire.jobs import backfill, datasets, deliveries, publish
from accountwire.jobs.outbox import Outbox
from accountwire.jobs.publish import FeedOptions, new_run_id
from accountwire.jobs.refresh import IncrementalFeed
from accountwire.operators.envelope import decode_messages
from accountwire.operators.numbering import number_rows
from accountwire.plans import changes, contracts, deltas, other_entities, quality
from accountwire.settings import Environment
from accountwire.sinks.catalog import ExtractTables
from accountwire.sinks.tables import store
from accountwire.sinks.topics import FolderLog, FolderTopic
from accountwire.sources.tables import (
    mounted_database,
    read_extract,
    read_history,
    read_table,
    scratch_database,
)
from accountwire.storage import scratch_folder

CURRENT_LOAD_DATE = date(2025, 6, 30)
PREVIOUS_LOAD_DATE = date(2025, 6, 23)
PAST_LOAD_DATE = date(2025, 6, 16)


def create_scratch_topic(spark: SparkSession) -> FolderTopic:
    """Create an empty topic in a scratch directory."""
    return FolderTopic(scratch_folder(spark, "topic"))


def _publish_and_read_back(messages: DataFrame) -> DataFrame:
    spark = messages.sparkSession
    topic = create_scratch_topic(spark)
    topic.send(messages, new_run_id())
    return decode_messages(topic.read(spark))


def _run_from_catalog(
    spark: SparkSession, data_dir: str, load_date: date, history: bool
) -> DataFrame:
    with mounted_database(spark, data_dir, history) as database:
        settings = {
            "database": database,
            "topic": {"folder": scratch_folder(spark, "topic")},
        }
        environment = Environment.from_settings("scratch", settings)
        publish.run_feed(spark, environment, load_date, only_load_date=history)
    return decode_messages(environment.topic.read(spark))


def contract_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one topic message (``key`` and JSON ``value``) per active account row."""
    return contracts.build_contract_messages(
        read_extract(spark, data_dir).active_only()
    )


def publish_contracts_from_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job on catalog tables and return one event per account row, with its header."""
    return _run_from_catalog(spark, data_dir, CURRENT_LOAD_DATE, history=False).select(
        "msg_key",
        "event_id",
        "event_type",
        "major_version",
        "minor_version",
        "event_time",
        "event_keys",
        "payload",
    )


def publish_contracts_for_load_date(
    spark: SparkSession, data_dir: str, load_date: date = PAST_LOAD_DATE
) -> DataFrame:
    """Run the daily job for one of the extracts in the history tables."""
    published_df = _run_from_catalog(spark, data_dir, load_date, history=True)
    return published_df.select("msg_key", "event_id", "payload")


def publish_contracts_from_buckets(
    spark: SparkSession, data_dir: str, load_date: date = PAST_LOAD_DATE
) -> DataFrame:
    """Load historical extracts into bucketed catalog tables and run the daily job for one date."""
    with scratch_database(spark) as database:
        environment = Environment("scratch", create_scratch_topic(spark), database)
        tables = ExtractTables(spark, database)
        tables.create(environment.buckets)
        tables.load(read_history(spark, data_dir))
        publish.run_feed(spark, environment, load_date, only_load_date=True)
    return decode_messages(environment.topic.read(spark)).select("msg_key", "payload")


def publish_contracts_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job on each delivery's CSV files. A malformed record fails that entire run."""
    topic = create_scratch_topic(spark)
    deliveries.publish_deliveries(read_table(spark, data_dir, "landing_lines"), topic)
    return decode_messages(topic.read(spark)).select(
        publish.batch_load_date().alias("delivery_date"),
        "msg_key",
        "event_id",
        "payload",
    )


def publish_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job on each delivery and return the counts from its single file scan."""
    lines = read_table(spark, data_dir, "landing_lines")
    return spark.createDataFrame(
        [
            (run.delivery_date, feed, *counts, run.events)
            for run in deliveries.publish_deliveries(lines, create_scratch_topic(spark))
            for feed, counts in run.feeds.items()
        ],
        "delivery_date date, feed string, record_count long, malformed_count long, run_events long",
    )


def publish_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the daily job halfway, resume it, then rerun it after completion."""
    topic = create_scratch_topic(spark)
    outbox_dir = scratch_folder(spark, "outbox")
    run_id = new_run_id()

    def build_messages() -> DataFrame:
        return contracts.build_contract_messages(read_extract(spark, data_dir))

    for max_slices in (2, None, None):
        Outbox(spark, outbox_dir, run_id, slices=4).publish(
            build_messages, topic, max_slices
        )
    return decode_messages(topic.read(spark)).select("msg_key", "event_id", "payload")


def publish_deduplicated_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one event per active account, with deduplicated parties at their latest address."""
    options = FeedOptions(deduplicate=True, active_only=True)
    return _publish_and_read_back(
        options.messages(read_extract(spark, data_dir))
    ).select("msg_key", "payload")


def publish_masked_contracts(
    spark: SparkSession, data_dir: str, secret: str = "test-secret"
) -> DataFrame:
    """Publish the feed for a test environment, with names, tax IDs and street addresses masked.

    The default secret is a public placeholder for test runs; real data needs a private one.
    """
    options = FeedOptions(mask_secret=secret)
    return _publish_and_read_back(
        options.messages(read_extract(spark, data_dir))
    ).select("msg_key", "payload")


def publish_paged_contracts(
    spark: SparkSession, data_dir: str, page_size: int = 20
) -> DataFrame:
    """Publish each account as paginated messages of at most ``page_size`` elements."""
    messages = FeedOptions(page_size=page_size).messages(read_extract(spark, data_dir))
    return _publish_and_read_back(messages).select(
        "msg_key", "page_no", "page_count", "payload"
    )


def publish_pages_in_order(
    spark: SparkSession, data_dir: str, page_size: int = 20
) -> DataFrame:
    """Append the paginated feed to a topic copy, restarting once, and return the arrival order.

    ``arrival_no`` numbers this run's messages per key in offset order. Messages with a null key
    have no ordering guarantee and are numbered by page.
    """
    topic = FolderLog(scratch_folder(spark, "topic"))
    topic.restore(read_table(spark, data_dir, "topic_messages"))
    outbox = Outbox(spark, scratch_folder(spark, "outbox"), new_run_id(), slices=2)
    options = FeedOptions(page_size=page_size)
    for max_slices in (1, None):
        outbox.publish(
            lambda: options.messages(read_extract(spark, data_dir)), topic, max_slices
        )
    sort_key = F.when(F.isnull("key"), F.col("page_no")).otherwise(F.col("msg_offset"))
    published_df = decode_messages(outbox.receipts(topic)).select(
        F.struct("key").alias("group"), sort_key.alias("place"), "page_no", "page_count"
    )
    return number_rows(published_df, ["group"], ["place"]).selectExpr(
        "group.key AS msg_key", "position + 1 AS arrival_no", "page_no", "page_count"
    )


def publish_with_size_limit(
    spark: SparkSession, data_dir: str, limit: int = 8192
) -> DataFrame:
    """Publish events within ``limit`` bytes, quarantine the rest and return each event's route."""
    extract = read_extract(spark, data_dir)
    oversize_dir = scratch_folder(spark, "oversize")
    routes = publish.publish_within_limit(
        extract, create_scratch_topic(spark), oversize_dir, limit
    )
    return routes.withColumnRenamed("key", "msg_key")


def publish_changed_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish full events or tombstones for contracts changed since the previous extract."""
    old_extract = changes.previous_extract(read_history(spark, data_dir))
    published_df = publish.publish_changes(
        old_extract, read_extract(spark, data_dir), create_scratch_topic(spark)
    )
    return decode_messages(published_df).select("msg_key", "change_kind", "payload")


def publish_changes_from_buckets(
    spark: SparkSession,
    data_dir: str,
    old_date: date = PAST_LOAD_DATE,
    new_date: date = PREVIOUS_LOAD_DATE,
) -> DataFrame:
    """Load two historical extracts into bucketed tables, diff them and publish the changes."""
    with scratch_database(spark) as database:
        environment = Environment("scratch", create_scratch_topic(spark), database)
        tables = ExtractTables(spark, database)
        tables.create(environment.buckets)
        tables.load(read_history(spark, data_dir), [old_date, new_date])
        old_extract, new_extract, placement = publish.read_extract_pair(
            spark, environment, old_date, new_date
        )
        published_df = publish.publish_changes(
            old_extract, new_extract, environment.topic, placement=placement
        )
    return decode_messages(published_df).select("msg_key", "change_kind", "payload")


def refresh_contracts_from_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each valid delivery into the stored tables and publish the changed contracts."""
    feed = IncrementalFeed(
        spark, scratch_folder(spark, "feed"), create_scratch_topic(spark)
    )
    feed.initialize(read_extract(spark, data_dir))
    feed.apply_deliveries(read_table(spark, data_dir, "landing_lines"))
    published_df = decode_messages(feed.sent.read())
    return published_df.select("delivery_date", "msg_key", "change_kind", "payload")


def republish_outdated_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish contracts missing or incorrect in the topic, and tombstones for orphaned keys."""
    topic = create_scratch_topic(spark)
    retained_df = read_table(spark, data_dir, "topic_messages")
    outdated_df = publish.reconcile_topic(
        read_extract(spark, data_dir), retained_df, topic
    )
    published_df = decode_messages(topic.read(spark)).select("msg_key", "payload")
    reasons_df = outdated_df.selectExpr("account_id AS msg_key", "status AS reason")
    return published_df.join(reasons_df, "msg_key").select(
        "msg_key", "reason", "payload"
    )


def reconcile_published_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feed and reconcile the published messages against the input's control totals."""
    extract = read_extract(spark, data_dir)
    topic = create_scratch_topic(spark)
    topic.send(contracts.build_contract_messages(extract), new_run_id())
    return quality.reconcile_totals(extract, topic.read(spark))


def publish_nested_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish only the fields changed since the previous extract, with their old values."""
    old_extract = changes.previous_extract(read_history(spark, data_dir))
    return _publish_and_read_back(
        deltas.build_delta_messages(old_extract, read_extract(spark, data_dir))
    ).select(
        "msg_key",
        F.get_json_object("payload", "$.operation").alias("operation"),
        "page_no",
        "page_count",
        "payload",
    )


def publish_party_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each party with its nested accounts, in pages of 100."""
    accounts, relations, _ = read_extract(spark, data_dir)
    published_df = _publish_and_read_back(
        other_entities.party_messages(accounts, relations)
    )
    entries = F.regexp_extract(
        "payload", rf'(?s),"{other_entities.PARTY_LIST}":(.*)\}}\z', 1
    )
    return published_df.select(
        "msg_key", "page_no", "page_count", entries.alias("entries")
    )


def publish_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each order with its line items and suppliers, in the contract feed's event format."""
    tables = (
        read_table(spark, data_dir, name) for name in ("orders", "lineitem", "supplier")
    )
    return _publish_and_read_back(other_entities.order_messages(*tables)).select(
        "msg_key", "payload"
    )


def backfill_contract_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the event archive from the historical extracts, each load date independently."""
    archive = backfill.event_archive(spark, scratch_folder(spark, "archive"))
    backfill.backfill(read_history(spark, data_dir), archive)
    return decode_messages(archive.read()).select("load_date", "msg_key", "payload")


def active_contract_bodies(
    spark: SparkSession, data_dir: str, zone: str = "+05:30"
) -> DataFrame:
    """Write active accounts' events as JSON Lines without headers, with timestamps in ``zone``."""
    output_dir = scratch_folder(spark, "bodies")
    datasets.write_event_bodies(
        read_extract(spark, data_dir).active_only(), output_dir, zone
    )
    keys = F.from_json("value", "keys array<struct<keyValue string>>")["keys"]
    return spark.read.text(output_dir).select(
        keys[0]["keyValue"].alias("account_id"), F.col("value").alias("body")
    )


def contract_documents_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the contracts as a nested, typed table and return selected columns as JSON."""
    documents = contracts.build_contract_documents(read_extract(spark, data_dir))
    return store(documents, scratch_folder(spark, "documents")).select(
        "account_id",
        to_json_text("contractTitle").alias("title_cell"),
        to_json_text("taxIdentifier").alias("tax_cell"),
        to_json_text(layout.RELATION_LIST).alias("party_relations"),
        F.array_size(layout.RELATION_LIST).alias("element_count"),
    )
