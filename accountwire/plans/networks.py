"""Graph analysis of accounts linked by shared parties."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountwire.operators.components import connected_components
from accountwire.operators.distances import find_nearest_sources
from accountwire.operators.joins import skew_join
from accountwire.operators.latest import drop_null_keys
from accountwire.plans.contracts import RELATION_KEY
from accountwire.storage import materialize


def _filter_to_known_accounts(
    relations: DataFrame, account_ids: DataFrame
) -> DataFrame:
    pairs = drop_null_keys(relations, RELATION_KEY).select(RELATION_KEY)
    return skew_join(pairs, account_ids.select("account_id"), ["account_id"], "semi")


def linked_account_groups(accounts: DataFrame, relations: DataFrame) -> DataFrame:
    """Return each account's connected component in the account-party graph, with its size."""
    account_ids = (
        drop_null_keys(accounts, ["account_id"]).select("account_id").distinct()
    )
    # Prefixes prevent account and party id collisions; self-loops retain accounts without parties.
    edges = _filter_to_known_accounts(relations, account_ids).selectExpr(
        "'a' || account_id AS src", "'p' || party_id AS dst"
    )
    self_loops = account_ids.selectExpr(
        "'a' || account_id AS src", "'a' || account_id AS dst"
    )
    nodes = connected_components(edges.unionByName(self_loops)).selectExpr(
        "component", "if(node LIKE 'a%', substr(node, 2), NULL) AS account_id"
    )
    groups = nodes.groupBy("component").agg(
        F.expr("min(account_id) AS group_id"),
        F.expr("count(account_id) AS group_accounts"),
        F.expr("count_if(account_id IS NULL) AS group_parties"),
    )
    account_nodes = nodes.filter(F.isnotnull("account_id"))
    return skew_join(account_nodes, groups, ["component"]).drop("component")


def exposure_distance(accounts: DataFrame, relations: DataFrame) -> DataFrame:
    """Return each account's distance in shared-party hops to the nearest one without a tax id."""
    account_flags = materialize(
        drop_null_keys(accounts, ["account_id"])
        .groupBy("account_id")
        .agg(F.expr("count_if(tax_id != '') = 0 AS flagged"))
    )
    memberships = _filter_to_known_accounts(relations, account_flags).selectExpr(
        "account_id node", "party_id link"
    )
    nearest = find_nearest_sources(
        memberships, account_flags.filter("flagged").selectExpr("account_id node")
    )
    distances = nearest.selectExpr(
        "node AS account_id", "hops", "source AS nearest_flagged"
    )
    return account_flags.select("account_id").join(distances, "account_id", "left")
