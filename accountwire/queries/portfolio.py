"""Reports on accounts, parties and the account-party graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accountwire.plans import models, networks, portfolio
from accountwire.sources.tables import read_extract, read_history


def portfolio_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts and distinct parties per branch, per country and overall."""
    accounts, relations, _ = read_extract(spark, data_dir)
    return portfolio.portfolio_rollup(accounts, relations)


def party_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each party's accounts across source systems."""
    accounts, relations, _ = read_extract(spark, data_dir)
    return portfolio.party_holdings(accounts, relations)


def cross_border_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active accounts with a party whose latest address is in another country."""
    return portfolio.cross_border_contracts(read_extract(spark, data_dir))


def approx_parties_per_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each branch's distinct party count, per extract and across all extracts."""
    accounts, relations, _ = read_history(spark, data_dir)
    return portfolio.parties_per_branch(accounts, relations)


def linked_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of accounts linked by shared parties."""
    accounts, relations, _ = read_extract(spark, data_dir)
    return networks.linked_account_groups(accounts, relations)


def exposure_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shared-party hops from each account to the nearest account without a tax ID."""
    accounts, relations, _ = read_extract(spark, data_dir)
    return networks.exposure_distance(accounts, relations)


def predict_inactive_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict inactivity probability for accounts whose flag is missing, invalid or held out."""
    accounts, relations, _ = read_extract(spark, data_dir)
    return models.predict_inactive(accounts, relations)
