"""Queries that validate, load, upsert, export and sample the feed files."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accountwire.functions.json_text import to_json_text
from accountwire.jobs import datasets
from accountwire.jobs.deliveries import QUARANTINE_TABLE, AccountTable, LandingZone
from accountwire.operators.joins import union_all
from accountwire.plans import landing
from accountwire.queries.publishing import create_scratch_topic
from accountwire.schemas import ACCOUNT_ATTRIBUTES, FEED_SCHEMAS
from accountwire.settings import Environment, load_environment
from accountwire.sinks.files import write_csv_extract
from accountwire.sources.csv_files import read_csv_extract
from accountwire.sources.tables import (
    read_catalog_extract,
    read_extract,
    read_history,
    read_table,
    scratch_database,
)
from accountwire.storage import scratch_folder, scratch_scope

EXAMPLE_SETTINGS = str(Path(__file__).parents[2] / "conf" / "environments.toml")


def _feed_and_record(feed: str) -> list[Column]:
    record_json = to_json_text(F.struct(*FEED_SCHEMAS[feed].names))
    return [F.lit(feed).alias("feed"), record_json.alias("record_json")]


def csv_strict_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each delivered file passes strict validation, and its first malformed line."""
    return landing.validate_files_strictly(read_table(spark, data_dir, "landing_lines"))


def csv_load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deliveries into typed tables and a quarantine table, and return each record's status."""
    landing_zone = LandingZone(spark, scratch_folder(spark, "landing"))
    landing_zone.load(read_table(spark, data_dir, "landing_lines"))
    status = F.lit(landing.LOADED).alias("status")
    loaded_dfs = [
        landing_zone.read(feed).select(
            "delivery_date", "file_name", "line_no", status, *_feed_and_record(feed)
        )
        for feed in FEED_SCHEMAS
    ]
    return union_all([*loaded_dfs, landing_zone.read(QUARANTINE_TABLE)]).select(
        *landing.LINE_KEY, "status", "bad_column", "record_json"
    )


def csv_load_other_time_forms(
    spark: SparkSession,
    data_dir: str,
    config: str = EXAMPLE_SETTINGS,
    environment: str = "lenient",
) -> DataFrame:
    """Load deliveries with the time formats in ``csv_forms`` and flag records that need them."""
    time_formats = load_environment(config, environment).csv_forms
    landing_zone = LandingZone(
        spark, scratch_folder(spark, "landing"), time_formats, check_headers=False
    )
    landing_zone.load(read_table(spark, data_dir, "landing_lines"))
    status = F.when(F.col("other_form"), "other_form").otherwise("strict")
    loaded_dfs = [
        landing_zone.read(feed).withColumns({"feed": F.lit(feed), "status": status})
        for feed in FEED_SCHEMAS
    ]
    malformed_df = landing_zone.read(QUARANTINE_TABLE).withColumn(
        "status", F.lit("malformed")
    )
    start_time = F.coalesce("account_start_date", "relation_start_date").alias(
        "start_time"
    )
    return union_all([*loaded_dfs, malformed_df]).select(
        *landing.LINE_KEY, "status", "load_date", start_time, "address_start_date"
    )


def upsert_landed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a table with the current accounts, upsert delivered records and return the result."""
    table = AccountTable(spark, scratch_folder(spark, "accounts"))
    table.initialize(read_table(spark, data_dir, "accounts"))
    table.merge_deliveries(read_table(spark, data_dir, "landing_lines"))
    return table.read().select("account_id", "load_date", *ACCOUNT_ATTRIBUTES, "origin")


def export_snapshot_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the extract to CSV directories and read the records back with strict parsing."""
    export_dir = scratch_folder(spark, "export")
    write_csv_extract(read_extract(spark, data_dir), export_dir)
    exported = read_csv_extract(spark, export_dir)
    return union_all(
        table.select(_feed_and_record(feed)) for feed, table in exported.feeds()
    )


def transfer_extracts_to_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history into the catalog via CSV, reload the latest extract and return all rows."""
    history = read_history(spark, data_dir)
    with scratch_scope(spark) as materialize, scratch_database(spark) as database:
        export_dir = scratch_folder(spark, "export")
        target = Environment("target", create_scratch_topic(spark), database)
        write_csv_extract(history, export_dir, multi_line=True)
        if load_dates := list(
            filter(None, datasets.load_into_catalog(spark, target, export_dir))
        ):
            datasets.load_into_catalog(spark, target, export_dir, load_dates[-1:])
        tables = read_catalog_extract(spark, database).feeds()
        records_df = union_all(
            table.select("load_date", *_feed_and_record(feed)) for feed, table in tables
        )
        return materialize(records_df.select("feed", "load_date", "record_json"))


def linked_test_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a 1-in-16 account sample with all its relations and addresses; return the row keys."""
    subset = datasets.write_linked_subset(
        read_extract(spark, data_dir), scratch_folder(spark, "subset")
    )
    records_df = union_all(
        table.withColumn("feed", F.lit(feed)) for feed, table in subset.feeds()
    )
    return records_df.select("feed", "load_date", "account_id", "party_id")
