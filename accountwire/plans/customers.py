"""Entity resolution: map party ids, including duplicate registrations, to unique customers."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accountwire.functions.text import (
    ascii_lower,
    normalize_code,
    match_key,
    null_if_empty,
    collapse_whitespace,
    normalize_text,
    typo_blocking_keys,
    typo_keys,
)
from accountwire.operators.bloom import KeySet
from accountwire.operators.components import connected_components
from accountwire.operators.joins import skew_join, union_all
from accountwire.operators.latest import drop_null_keys
from accountwire.operators.similarity import find_similar_pairs
from accountwire.plans.contracts import RELATION_KEY
from accountwire.schemas import ADDRESS_ATTRIBUTES, FIRST_NAMED, TAX_ID_PATTERN, Extract
from accountwire.storage import materialize

# Known country spelling variants, in normalized form.
COUNTRY_ALIASES = {"USA": "UNITED STATES", "MÉXICO": "MEXICO"}

# Placeholders for missing values, which must never be used to match two parties.
PLACEHOLDER_VALUES = ["NULL", "NA", "NONE", "UNKNOWN", "00000"]


def clean_tax_id() -> Column:
    """Return the uppercased tax id without spaces or hyphens, or null if its format is invalid."""
    normalized = normalize_code("tax_id")
    return F.when(normalized.rlike(TAX_ID_PATTERN), normalized)


def _get_primary_holders(relations: DataFrame) -> DataFrame:
    primary_holders = relations.filter(F.col("relation_type") == FIRST_NAMED)
    return drop_null_keys(primary_holders, RELATION_KEY).select(RELATION_KEY).distinct()


def standardized_addresses(addresses: DataFrame) -> DataFrame:
    """Normalize each party's addresses and deduplicate those that differ only in spelling."""
    fields = [name for name in ADDRESS_ATTRIBUTES if name != "address_start_date"]
    cleaned = (
        drop_null_keys(addresses, ["party_id"])
        .withColumns({name: normalize_text(name) for name in fields})
        .withColumn("postal_code", F.replace("postal_code", F.lit(" ")))
        .replace(COUNTRY_ALIASES, subset=["country_of_address"])
    )
    return cleaned.groupBy("party_id", *fields).agg(
        F.min("address_start_date").alias("address_start_date"),
        F.count("*").alias("source_rows"),
    )


def find_shared_tax_ids(accounts: DataFrame, relations: DataFrame) -> DataFrame:
    """Find tax ids that appear on multiple accounts and have multiple primary holders."""
    account_tax_ids = (
        accounts.select("account_id", clean_tax_id().alias("tax_id"))
        .dropna()
        .distinct()
    )
    holder_tax_ids = skew_join(
        _get_primary_holders(relations), account_tax_ids, ["account_id"]
    ).select("tax_id", "party_id")
    counts = (
        union_all([account_tax_ids, holder_tax_ids.distinct()])
        .groupBy("tax_id")
        .agg(
            F.count("account_id").alias("account_count"),
            F.count("party_id").alias("holder_count"),
            F.min("party_id").alias("first_party_id"),
        )
    )
    return counts.filter("account_count > 1 AND holder_count > 1")


def find_similar_titles(accounts: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Find near-duplicate ``legal_title_1`` pairs, ignoring ASCII case and extra spaces."""
    titles = accounts.select(
        collapse_whitespace(ascii_lower("legal_title_1"), " +").alias("text")
    )
    return find_similar_pairs(titles, threshold).toDF(
        "title_a", "title_b", "similarity"
    )


def _cluster_by_match_keys(match_keys: DataFrame) -> DataFrame:
    """Cluster parties that share a match key (``clue``), directly or transitively.

    Each match key is its own graph node, which avoids pairwise edges between the parties that
    share it. A party with a null match key is still assigned a cluster.
    """
    edges = match_keys.selectExpr(
        "'p' || party_id src", "coalesce('c' || clue, 'p' || party_id) dst"
    )
    parties = connected_components(edges).filter("node LIKE 'p%'")
    parties = parties.selectExpr("component", "substr(node, 2) AS party_id")
    clusters = parties.groupBy("component").agg(
        F.min("party_id").alias("customer_id"), F.count("*").alias("cluster_size")
    )
    return skew_join(parties, clusters, ["component"]).drop("component")


def build_identity_clusters(extract: Extract) -> DataFrame:
    """Assign one customer id to holders who share a tax id, or both a title and a postal code."""
    account_attrs = drop_null_keys(extract.accounts, ["account_id"]).select(
        "account_id",
        clean_tax_id().alias("tax_id"),
        null_if_empty(normalize_code("legal_title_1")).alias("title"),
    )
    holder_attrs = skew_join(
        _get_primary_holders(extract.relations),
        account_attrs.distinct(),
        ["account_id"],
    )
    holder_attrs = materialize(holder_attrs.drop("account_id").distinct())
    postal_codes = extract.addresses.select(
        "party_id", null_if_empty(normalize_code("postal_code")).alias("code")
    )
    titles_with_codes = skew_join(
        holder_attrs.filter("title IS NOT NULL"),
        postal_codes.dropna().distinct(),
        ["party_id"],
    )
    # Normalized values have no spaces, so a space is a safe delimiter between title and postal
    # code, and the composite key cannot collide with a tax id.
    return _cluster_by_match_keys(
        union_all(
            [
                holder_attrs.selectExpr("party_id", "tax_id AS clue"),
                titles_with_codes.selectExpr(
                    "party_id", "title || ' ' || code AS clue"
                ),
            ]
        )
    )


class ResolvedCustomers(NamedTuple):
    """One master record per customer, and a crosswalk from party id to customer id."""

    records: DataFrame
    crosswalk: DataFrame


def _normalize_match_value(column: str) -> Column:
    key = match_key(column)
    return F.when(~key.isin(PLACEHOLDER_VALUES), key)


def _count_holder_values(extract: Extract, past_accounts: DataFrame) -> DataFrame:
    """Count the account rows that support each party's names and tax ids (``field``, ``value``).

    Accounts with multiple primary holders are excluded, as their values could describe any of them.
    """
    holders = _get_primary_holders(extract.relations).groupBy("account_id")
    holders = holders.agg(
        F.min("party_id").alias("party_id"), F.count("*").alias("holders")
    )
    accounts = union_all([extract.accounts, past_accounts]).select(
        "account_id", "load_date", "legal_title_1", "tax_id"
    )
    single_holder_accounts = skew_join(
        accounts, holders.filter("holders = 1"), ["account_id"]
    )
    counts = single_holder_accounts.groupBy("party_id", "legal_title_1", "tax_id").agg(
        F.count("*").alias("votes"), F.max("load_date").alias("last_seen")
    )
    normalized = counts.withColumns(
        {"name_key": _normalize_match_value("legal_title_1"), "tax_id": clean_tax_id()}
    )
    unpivot_expr = """inline(array(
        struct('name' AS field, name_key AS value_key, legal_title_1 AS value),
        struct('tax_id' AS field, tax_id AS value_key, tax_id AS value)))"""
    return normalized.selectExpr("party_id", "votes", "last_seen", unpivot_expr).filter(
        "value_key IS NOT NULL"
    )


def _select_consensus_values(votes: DataFrame, group_key: str) -> DataFrame:
    """Select the most frequent name and tax id per ``group_key``, in their most common spelling."""
    vote_aggs = [F.sum("votes").alias("votes"), F.max("last_seen").alias("last_seen")]
    spellings = votes.groupBy(group_key, "field", "value_key", "value").agg(*vote_aggs)
    values = spellings.groupBy(group_key, "field", "value_key").agg(
        *vote_aggs,
        F.max(F.struct("votes", "last_seen", "value"))["value"].alias("value"),
    )

    def select_top_value(field: str) -> Column:
        sort_key = F.struct("votes", "last_seen", "value_key", "value")
        return F.max(F.when(F.col("field") == field, sort_key))

    return values.groupBy(group_key).agg(
        select_top_value("name")["value_key"].alias("name_key"),
        select_top_value("name")["value"].alias("name"),
        select_top_value("tax_id")["value"].alias("tax_id"),
    )


def _build_match_texts(profiles: DataFrame, addresses: DataFrame) -> DataFrame:
    """Build an ``exact`` match hash and an optional fuzzy match ``text`` per party and rule."""
    address_keys = addresses.select(
        "party_id", "address_line_1", "postal_code"
    ).distinct()
    address_keys = address_keys.select(
        "party_id",
        _normalize_match_value("address_line_1").alias("street"),
        _normalize_match_value("postal_code").alias("code"),
    )
    profile_addresses = skew_join(
        address_keys.distinct(), profiles.filter("name_key IS NOT NULL"), ["party_id"]
    )

    def build_fuzzy_inputs(
        is_strong: bool, fuzzy_col: str, exact_col: str
    ) -> DataFrame:
        df = (
            profile_addresses.select("party_id", fuzzy_col, exact_col)
            .dropna()
            .distinct()
        )
        scope_cols = [
            F.lit(is_strong).alias("is_strong"),
            F.xxhash64(exact_col).alias("exact"),
        ]
        return df.select("party_id", *scope_cols, F.col(fuzzy_col).alias("text"))

    tax_id_inputs = profiles.filter("tax_id IS NOT NULL").selectExpr(
        "party_id", "true is_strong", "xxhash64(tax_id) exact", "'' text"
    )
    return union_all(
        [
            tax_id_inputs,
            build_fuzzy_inputs(True, "street", "name_key"),
            build_fuzzy_inputs(False, "name_key", "code"),
        ]
    )


def _filter_typo_candidates(texts: DataFrame) -> DataFrame:
    """Filter distinct texts to fuzzy match candidates using blocking keys.

    Keeps every text that is one typo from another with the same ``is_strong`` and ``exact``, plus
    some false positives. Blocking is cheaper than matching directly: a text has three typo keys
    per character but only a few blocking keys, and most texts share none.
    """
    blocks = texts.withColumn("block", F.explode(typo_blocking_keys(F.col("text"))))
    blocks = blocks.withColumn("block", F.xxhash64("is_strong", "exact", "block"))
    # Repartition first: blocking keys rarely repeat, so map-side aggregation would waste memory.
    counts = blocks.select("block").repartition("block").groupBy("block").count()
    shared_blocks = KeySet.of(
        materialize(counts.filter("count > 1").drop("count")), ["block"]
    )
    return shared_blocks.thin(blocks).drop("block").distinct()


def _find_typo_matches(texts: DataFrame) -> DataFrame:
    """Match parties that share a typo key, labelling each match with its minimum party id.

    Expects distinct texts with one party each. Texts that share a key differ in one position, so
    there are no hot keys. The keys can therefore be exploded directly into a single shuffle, and
    each task sorts only its own partition.
    """
    keys = texts.select(
        "party_id", "is_strong", "exact", F.inline(typo_keys(F.col("text")))
    )
    keys = keys.withColumn("key", F.xxhash64("exact", "key"))
    key_window = Window.partitionBy("is_strong", "key")
    candidates = keys.select(
        "party_id",
        "is_strong",
        F.min("party_id").over(key_window).alias("clue"),
        F.max("party_id").over(key_window).alias("last"),
        F.bool_or("is_anchor").over(key_window).alias("is_anchored"),
    )
    return candidates.filter("is_anchored AND clue != last").select(
        "party_id", "clue", "is_strong"
    )


def _find_shared_matches(texts: DataFrame) -> DataFrame:
    """Find exact and fuzzy matches of two or more parties, labelled with their minimum party id.

    Parties with identical text are linked to the one with the minimum id, which then represents
    the group in the search for texts that are one typo apart.
    """
    match_cols = ["is_strong", "exact", "text"]
    id_bounds = F.min("party_id").alias("clue"), F.max("party_id").alias("last")
    groups = materialize(texts.groupBy(match_cols).agg(*id_bounds))
    exact_matches = skew_join(texts, groups.filter("clue != last"), match_cols)
    distinct_texts = groups.filter("text != ''").withColumnRenamed("clue", "party_id")
    fuzzy_matches = _find_typo_matches(
        _filter_typo_candidates(distinct_texts.drop("last"))
    )
    return exact_matches.select(fuzzy_matches.columns).union(fuzzy_matches).distinct()


def _assign_customer_ids(matches: DataFrame, profiles: DataFrame) -> DataFrame:
    """Assign a ``customer_id`` to every matched party.

    If weak matches would merge two strong clusters that each have a tax id, all weak matches in
    that group are discarded, because a party linking the two could belong to either.
    """
    strong_clusters = _cluster_by_match_keys(matches.filter("is_strong")).selectExpr(
        "party_id", "customer_id AS sure_id"
    )
    candidate_clusters = _cluster_by_match_keys(matches).join(
        strong_clusters, "party_id", "left"
    )
    candidate_clusters = candidate_clusters.withColumn(
        "sure_id", F.coalesce("sure_id", "party_id")
    )
    with_tax_id = candidate_clusters.join(
        profiles.filter("tax_id IS NOT NULL"), "party_id", "semi"
    )
    conflict_flags = with_tax_id.groupBy("customer_id").agg(
        F.expr("min(sure_id) != max(sure_id) AS disputed")
    )
    return skew_join(
        candidate_clusters, conflict_flags, ["customer_id"], "left"
    ).selectExpr("party_id", "if(disputed, sure_id, customer_id) AS customer_id")


def _build_master_records(
    crosswalk: DataFrame, votes: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Select each customer's most frequent name and tax id, and latest address with a street."""

    def with_customer_id(df: DataFrame) -> DataFrame:
        return skew_join(df, crosswalk, ["party_id"])

    has_street = F.coalesce(collapse_whitespace("address_line_1") != "", F.lit(False))
    address = F.struct(*ADDRESS_ATTRIBUTES).alias("address")
    best_address = F.max(
        F.struct(has_street, "load_date", "address_start_date", address)
    )["address"]
    customer_addresses = (
        with_customer_id(addresses)
        .groupBy("customer_id")
        .agg(best_address.alias("address"))
    )
    name = collapse_whitespace("name").alias("name")
    return (
        crosswalk.groupBy("customer_id")
        .agg(F.count("*").alias("party_count"))
        .join(
            _select_consensus_values(with_customer_id(votes), "customer_id"),
            "customer_id",
            "left",
        )
        .join(customer_addresses, "customer_id", "left")
        .select("customer_id", "party_count", name, "tax_id", "address.*")
    )


def resolve_customers(
    extract: Extract, past_accounts: DataFrame, past_addresses: DataFrame
) -> ResolvedCustomers:
    """Resolve the parties in the extract's relations into customers.

    A party's name and tax id are the most frequent values on its own accounts across all extracts,
    so one bad row neither renames a party nor merges two customers. Ignoring case, accents and
    punctuation, two parties are the same customer if they have

    * the same tax id, or
    * the same name and street addresses at most one typo apart, or
    * the same current or past postal code and names at most one typo apart, provided that this
      does not merge parties with different valid tax ids, directly or transitively.

    An address alone is never a match, because household members share one. A customer's master
    record has the most frequent name and tax id across its parties, and their most recent address
    with a street.
    """
    votes = materialize(_count_holder_values(extract, past_accounts))
    profiles = materialize(_select_consensus_values(votes, "party_id"))
    addresses = drop_null_keys(
        union_all([extract.addresses, past_addresses]), ["party_id"]
    )
    matches = materialize(
        _find_shared_matches(materialize(_build_match_texts(profiles, addresses)))
    )
    matched_parties = _assign_customer_ids(matches, profiles)
    all_parties = (
        drop_null_keys(extract.relations, ["party_id"]).select("party_id").distinct()
    )
    customer_id = F.coalesce("customer_id", "party_id").alias("customer_id")
    crosswalk = materialize(
        all_parties.join(matched_parties, "party_id", "left").select(
            "party_id", customer_id
        )
    )
    return ResolvedCustomers(
        _build_master_records(crosswalk, votes, addresses), crosswalk
    )
