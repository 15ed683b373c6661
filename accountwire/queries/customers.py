"""Address cleansing and customer entity resolution queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accountwire.plans import customers, models
from accountwire.sources.tables import read_extract, read_history, read_table


def standardize_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize and deduplicate each party's addresses."""
    return customers.standardized_addresses(
        read_table(spark, data_dir, "party_address")
    )


def impute_address_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the most likely address country where it is missing, misspelled or held out."""
    return models.impute_country(read_table(spark, data_dir, "party_address"))


def shared_tax_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tax IDs whose accounts are held under more than one party ID."""
    accounts, relations, _ = read_extract(spark, data_dir)
    return customers.find_shared_tax_ids(accounts, relations)


def similar_account_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fuzzy-matched pairs of account titles that may be typos or duplicates."""
    return customers.find_similar_titles(read_table(spark, data_dir, "accounts"))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one customer ID to holders linked by tax ID, or by both title and postal code."""
    return customers.build_identity_clusters(read_extract(spark, data_dir))


def _load_and_resolve_customers(
    spark: SparkSession, data_dir: str
) -> customers.ResolvedCustomers:
    account_history, _, address_history = read_history(spark, data_dir)
    return customers.resolve_customers(
        read_extract(spark, data_dir), account_history, address_history
    )


def party_master_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one master record per customer, using fuzzy matching to link parties."""
    return _load_and_resolve_customers(spark, data_dir).records


def party_customer_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each party ID to the ``customer_id`` of its master record."""
    return _load_and_resolve_customers(spark, data_dir).crosswalk
