"""Jobs that write datasets: catalog tables, test subsets, quarantine tables and archives."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountwire.functions.json_text import to_json_text
from accountwire.jobs.publish import new_run_id
from accountwire.operators.joins import skew_join
from accountwire.plans import archive, topic
from accountwire.plans.contracts import build_contract_events
from accountwire.plans.lookalike import LookalikeGenerator, DatasetShape
from accountwire.plans.synthetic import FeedGenerator
from accountwire.schemas import FEED_SCHEMAS, TOPIC_MESSAGES_SCHEMA, Extract
from accountwire.settings import Environment, SettingsError
from accountwire.sinks.catalog import ExtractTables
from accountwire.sinks.files import write_csv_extract, write_json_lines
from accountwire.sinks.tables import quarantine_rows, store
from accountwire.sources.csv_files import load_csv_extract
from accountwire.sources.events import with_parsed_events
from accountwire.sources.tables import read_table, table_path
from accountwire.storage import materialize


def load_into_catalog(
    spark: SparkSession,
    environment: Environment,
    input_dir: str,
    load_dates: Sequence[date] | None = None,
) -> list[date | None]:
    """Load folders of multiline CSV into the environment's catalog tables.

    Overwrites the extracts for ``load_dates`` (by default all in the files) and returns their dates.
    A malformed record on any date fails the load before a table is created or changed.
    """
    if not environment.database:
        raise SettingsError(
            f"Environment {environment.name} names no database to load."
        )
    extract = load_csv_extract(spark, input_dir, environment.csv_forms, multi_line=True)
    tables = ExtractTables(spark, environment.database)
    tables.create(environment.buckets)
    return tables.load(extract, load_dates)


def write_event_bodies(extract: Extract, path: str, time_zone: str) -> None:
    """Write each event's keys and payload as JSON Lines, with timestamps in ``time_zone``.

    The header's id and timestamp change on every run, so it is omitted to keep outputs diffable.
    """
    events_df = build_contract_events(extract)
    bodies_df = events_df.select(
        to_json_text(F.struct("keys", "payload"), time_zone).alias("body")
    )
    write_json_lines(bodies_df, "body", path)


def write_linked_subset(
    extract: Extract, data_dir: str, digest_prefix: str = "0"
) -> Extract:
    """Write a deterministic sample of accounts with all their relations and addresses.

    An account is in the sample if the hexadecimal MD5 digest of its id starts with the prefix, so
    each digit of the prefix makes the sample sixteen times smaller. Returns the written tables.
    They must not already exist in ``data_dir``, so that a sample can never overwrite real data.
    """

    def write_and_reload(feed: str, df: DataFrame) -> DataFrame:
        df.select(FEED_SCHEMAS[feed].names).write.parquet(table_path(data_dir, feed))
        return read_table(df.sparkSession, data_dir, feed)

    def semi_join(df: DataFrame, parent_df: DataFrame, join_key: str) -> DataFrame:
        return skew_join(df, parent_df.select(join_key).distinct(), [join_key], "semi")

    is_sampled = F.md5("account_id").startswith(digest_prefix)
    accounts_df = write_and_reload("accounts", extract.accounts.filter(is_sampled))
    candidates_df = extract.relations.filter(is_sampled)
    relations_df = write_and_reload(
        "parties", semi_join(candidates_df, accounts_df, "account_id")
    )
    addresses_df = write_and_reload(
        "party_address", semi_join(extract.addresses, relations_df, "party_id")
    )
    return Extract(accounts_df, relations_df, addresses_df)


def write_synthetic_extract(
    source: Extract,
    output_dir: str,
    scale_factor: float,
    load_date: date,
    seed: int = 0,
) -> None:
    """Overwrite the CSV folders in ``output_dir`` with synthetic feeds as skewed as ``source``."""
    generator = FeedGenerator(source.accounts.sparkSession, 0, load_date, seed)
    write_csv_extract(
        LookalikeGenerator(DatasetShape.of(source), scale_factor, generator).extract(),
        output_dir,
    )


def write_parsed_archive(messages_df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with the messages and their parsed events, and return it.

    Every topic monitor accepts it in place of the raw messages and reads only the fields it needs.
    """
    return store(with_parsed_events(messages_df), path)


def validate_topic(messages_df: DataFrame, quarantine_dir: str) -> DataFrame:
    """Quarantine messages that violate the event schema, with their raw value and the reason.

    Returns the partition, offset and ``status`` of every message.
    """
    is_invalid = ~F.col("status").isin(topic.VALID, topic.TOMBSTONE)
    status_df = topic.with_status(messages_df)
    result_df = materialize(
        status_df.withColumn("msg_value", F.when(is_invalid, F.col("msg_value")))
    )
    quarantine_rows(result_df.filter(is_invalid), quarantine_dir, new_run_id())
    return result_df.select("msg_partition", "msg_offset", "status")


def migrate_archive(
    messages_df: DataFrame, archive_dir: str, quarantine_dir: str
) -> DataFrame:
    """Migrate events to the current schema and write them, with tombstones, to a new archive.

    Rejected messages are quarantined with their raw value. Returns every message with its
    ``status`` and its new value. ``archive_dir`` must not exist.
    """
    is_rejected = F.col("status") == archive.REJECTED
    output_value = F.when(is_rejected, F.col("msg_value")).otherwise(F.col("new_value"))
    result_df = materialize(
        archive.migrate_messages(messages_df)
        .withColumn("msg_value", output_value)
        .drop("new_value")
    )
    result_df.filter(~is_rejected).select(TOPIC_MESSAGES_SCHEMA.names).write.parquet(
        archive_dir
    )
    quarantine_rows(result_df.filter(is_rejected), quarantine_dir, new_run_id())
    return result_df.withColumn("msg_value", F.when(~is_rejected, F.col("msg_value")))


def erase_from_archive(
    messages_df: DataFrame, extract: Extract, archive_dir: str
) -> DataFrame:
    """Write a new archive without the personal data of customers no longer in the extract.

    Returns every message with the ``action`` applied to it. ``archive_dir`` must not exist. Erased
    values are never written by this job; the caller is responsible for retiring the old archive.
    """
    redacted_df = archive.erase_former_customers(
        messages_df, extract.accounts, extract.relations
    )
    result_df = materialize(redacted_df)
    retained_df = result_df.filter(F.col("action") != archive.DROPPED)
    retained_df.select(TOPIC_MESSAGES_SCHEMA.names).write.parquet(archive_dir)
    return result_df
