"""Change detection and history queries for accounts, relations and addresses across extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accountwire.plans import changes, history
from accountwire.sinks.tables import store
from accountwire.sources.tables import read_extract, read_table
from accountwire.storage import scratch_folder


def _previous(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return changes.last_extract(read_table(spark, data_dir, name))


def account_change_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new value of each account field changed since the previous extract."""
    previous_df = _previous(spark, data_dir, "account_history")
    return changes.account_field_changes(
        previous_df, read_table(spark, data_dir, "accounts")
    )


def relation_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the relations inserted, updated or deleted since the previous extract."""
    previous_df = _previous(spark, data_dir, "party_history")
    return changes.relation_changes(previous_df, read_table(spark, data_dir, "parties"))


def address_change_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts to republish because a related party's addresses changed."""
    previous_df = _previous(spark, data_dir, "address_history")
    return changes.address_change_fanout(previous_df, read_extract(spark, data_dir))


def account_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store account versions with validity dates (SCD Type 2) from the historical extracts."""
    versions = history.account_versions(read_table(spark, data_dir, "account_history"))
    return store(versions, scratch_folder(spark, "versions"))


def extract_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count added, removed and (de)activated accounts per extract to detect partial loads."""
    return history.extract_churn(read_table(spark, data_dir, "account_history"))


def address_at_relation_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each relation to its party's address as of the relation's start date."""
    names = ("parties", "party_address", "address_history")
    return history.address_at_relation_start(
        *(read_table(spark, data_dir, name) for name in names)
    )
