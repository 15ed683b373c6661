"""Data quality checks to run on an extract before it is published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accountwire.plans import quality
from accountwire.sources.tables import read_extract, read_table


def active_account_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and active account rows."""
    return quality.active_count(read_table(spark, data_dir, "accounts"))


def extract_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each input column: null, blank and distinct counts, and maximum string length."""
    return quality.profile_columns(read_extract(spark, data_dir))


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys that would fan out events or elements, and flag conflicting rows."""
    return quality.find_duplicate_keys(read_extract(spark, data_dir))


def unmatched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that the feed's joins would drop or leave incomplete."""
    return quality.find_unmatched_rows(read_extract(spark, data_dir))


def publish_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the control totals per source system that a full run's output must match."""
    return quality.control_totals(read_extract(spark, data_dir))


def account_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account rows with an invalid code or format, or a branch country mismatch."""
    return quality.account_rule_violations(read_table(spark, data_dir, "accounts"))


def primary_holder_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active accounts that do not have exactly one primary (first-named) holder."""
    accounts, relations, _ = read_extract(spark, data_dir)
    return quality.find_holder_violations(accounts, relations)


def largest_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 accounts by event element count, as they are closest to a size limit."""
    return quality.largest_contracts(read_extract(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account and party IDs that cause data skew in the relation history."""
    return quality.find_hot_keys(read_table(spark, data_dir, "party_history"))
