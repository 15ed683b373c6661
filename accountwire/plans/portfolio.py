"""Portfolio reports on account holdings by party, branch and country."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountwire.operators.joins import skew_join, union_all
from accountwire.operators.latest import drop_null_keys
from accountwire.plans.contracts import (
    RELATION_KEY,
    current_accounts,
    current_addresses,
)
from accountwire.schemas import COUNTRIES, FIRST_NAMED, Extract

# 2^14 registers give a standard error of about 0.8%.
_HLL_PRECISION = 14


def _concat_distinct(col_name: str) -> Column:
    return F.array_join(F.sort_array(F.collect_set(col_name)), ",")


def _account_party_pairs(relations: DataFrame) -> DataFrame:
    return drop_null_keys(relations, RELATION_KEY).select(RELATION_KEY)


def portfolio_rollup(accounts: DataFrame, relations: DataFrame) -> DataFrame:
    """Return account and exact distinct party counts per branch, per country and overall."""
    rollup_cols = ["country", "branch_code"]
    latest_accounts = current_accounts(accounts, "active_ind", *rollup_cols)
    branch_parties = skew_join(
        _account_party_pairs(relations), latest_accounts, ["account_id"]
    ).select(*rollup_cols, "party_id")
    per_party = (
        union_all([latest_accounts, branch_parties])
        .groupBy(*rollup_cols, "party_id")
        .agg(
            F.expr("count(account_id) AS account_count"),
            F.expr("count_if(active_ind = 1) AS active_count"),
        )
    )
    count_cols = ["account_count", "active_count", "party_count"]
    level = (
        F.when(F.grouping("country") == 1, "total")
        .when(F.grouping("branch_code") == 1, "country")
        .otherwise("branch")
    )
    rollup_counts = per_party.rollup(rollup_cols).agg(
        level.alias("rollup_level"),
        F.sum("account_count").alias("account_count"),
        F.sum("active_count").alias("active_count"),
        F.count_distinct("party_id").alias("party_count"),
    )
    # A rollup over empty input has no grand total row, so add a placeholder.
    placeholder_total = accounts.sparkSession.range(1).select(
        F.lit("total").alias("rollup_level")
    )
    totals = union_all([rollup_counts, placeholder_total]).groupBy(
        "rollup_level", *rollup_cols
    )
    return totals.agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols)
    )


def party_holdings(accounts: DataFrame, relations: DataFrame) -> DataFrame:
    """Summarize each party's known accounts: counts, source systems and earliest relation start."""
    holdings = (
        drop_null_keys(relations, RELATION_KEY)
        .groupBy(RELATION_KEY)
        .agg(
            F.bool_or(F.col("relation_type") == FIRST_NAMED).alias("first_named"),
            F.min("relation_start_date").alias("since"),
        )
    )
    latest_accounts = current_accounts(accounts, "active_ind", "source_sys")
    return (
        skew_join(holdings, latest_accounts, ["account_id"])
        .groupBy("party_id")
        .agg(
            F.expr("count(*) AS account_count"),
            F.expr("count_if(active_ind = 1) AS active_count"),
            F.expr("count_if(first_named) AS first_named_count"),
            _concat_distinct("source_sys").alias("source_systems"),
            F.min("since").alias("party_since"),
        )
    )


def cross_border_contracts(extract: Extract) -> DataFrame:
    """Return active accounts with parties whose latest address is in another known country."""
    accounts = current_accounts(extract.accounts, "active_ind", "country").filter(
        (F.col("active_ind") == 1) & F.col("country").isin(COUNTRIES)
    )
    addresses = current_addresses(extract.addresses, "country_of_address").filter(
        F.col("country_of_address").isin(COUNTRIES)
    )
    party_countries = skew_join(
        _account_party_pairs(extract.relations), addresses, ["party_id"]
    )
    cross_border = skew_join(party_countries, accounts, ["account_id"]).filter(
        "country != country_of_address"
    )
    return (
        cross_border.distinct()
        .groupBy("account_id", "country")
        .agg(
            F.count("*").alias("parties_abroad"),
            _concat_distinct("country_of_address").alias("foreign_countries"),
        )
    )


def parties_per_branch(accounts: DataFrame, relations: DataFrame) -> DataFrame:
    """Estimate each branch's distinct party count, per extract and overall (period ``all``).

    Each extract gets a HyperLogLog sketch, and ``all`` is their union, so rows are read only once.
    """
    join_keys = ["account_id", "load_date"]
    branches = drop_null_keys(accounts, [*join_keys, "branch_code"])
    branch_parties = skew_join(
        drop_null_keys(relations, [*join_keys, "party_id"]),
        branches.select(*join_keys, "branch_code").distinct(),
        join_keys,
    )
    # Hash the ids because HLL sketches ignore empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("party_id"), _HLL_PRECISION)
    daily_sketches = branch_parties.groupBy("branch_code", "load_date").agg(
        sketch.alias("sketch")
    )
    period = F.explode(F.array(F.col("load_date").cast("string"), F.lit("all"))).alias(
        "period"
    )
    return (
        daily_sketches.select("branch_code", period, "sketch")
        .groupBy("branch_code", "period")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("party_estimate"))
    )
