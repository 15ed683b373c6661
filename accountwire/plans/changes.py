"""Change detection between two extracts, from individual fields up to whole contracts."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountwire.functions.cells import DELETE, UPDATE, change_operation
from accountwire.functions.columns import build_struct
from accountwire.functions.times import truncate_to_millis, format_timestamp
from accountwire.layout import CONTRACT_ENVELOPE, contract_payload
from accountwire.operators.bloom import KeySet
from accountwire.operators.envelope import Envelope
from accountwire.operators.joins import skew_join, union_all
from accountwire.operators.latest import (
    compare_digests,
    compare_rows,
    find_changed_keys,
    align_snapshots,
)
from accountwire.plans.contracts import (
    RELATION_KEY,
    BucketLayout,
    build_contract_documents,
    prune_to_accounts,
)
from accountwire.schemas import ACCOUNT_ATTRIBUTES, ACCOUNTS_SCHEMA, TIMESTAMP, Extract
from accountwire.storage import materialize

PUBLISHED_ATTRIBUTES = [name for name in ACCOUNT_ATTRIBUTES if name != "active_ind"]
RELATION_ATTRIBUTES = ["relation_type", "relation_start_date"]

_MICROS_TIMESTAMP_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def last_load_date(history: DataFrame) -> date | None:
    """Return a history table's latest load date. As a literal, it enables partition pruning."""
    return history.agg(F.max("load_date")).first()[0]


def last_extract(history: DataFrame) -> DataFrame:
    """Return the rows of a history table's latest extract."""
    return history.filter(F.col("load_date") == F.lit(last_load_date(history)))


def previous_extract(history: Extract) -> Extract:
    """Return all three tables as of the latest accounts load date."""
    return history.on_date(last_load_date(history.accounts))


def _operation() -> Column:
    return change_operation(F.col("old"), F.col("new"))


def account_field_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return one row per account and changed field, with the operation and both values as strings.

    Inserted and deleted accounts report all of their fields, including null ones.
    """

    def format_value(side: str, name: str) -> Column:
        value = F.col(f"{side}.{name}")
        if ACCOUNTS_SCHEMA[name].dataType == TIMESTAMP:
            return format_timestamp(value, _MICROS_TIMESTAMP_PATTERN)
        return value.cast("string")

    def build_field_diff(name: str) -> Column:
        old_value = format_value("old", name)
        new_value = format_value("new", name)
        return build_struct(
            {"field_name": F.lit(name), "old_value": old_value, "new_value": new_value}
        )

    pairs = align_snapshots(old, new, ["account_id"], ACCOUNT_ATTRIBUTES)
    changed = pairs.withColumn("operation", _operation()).filter(
        F.isnotnull("operation")
    )
    fields = changed.select(
        "account_id",
        "operation",
        F.inline(F.array(*map(build_field_diff, ACCOUNT_ATTRIBUTES))),
    )
    is_changed = ~F.col("old_value").eqNullSafe(F.col("new_value"))
    return fields.filter((F.col("operation") != UPDATE) | is_changed).select(
        "account_id", "field_name", "operation", "old_value", "new_value"
    )


def relation_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return one row per account and party whose relation was inserted, updated or deleted."""
    pairs = align_snapshots(old, new, RELATION_KEY, RELATION_ATTRIBUTES)
    changed = pairs.withColumn("operation", _operation()).filter(
        F.isnotnull("operation")
    )
    return changed.selectExpr(
        *RELATION_KEY,
        "operation",
        "old.relation_type AS old_type",
        "new.relation_type AS new_type",
        "old.relation_start_date AS old_start",
        "new.relation_start_date AS new_start",
    )


def _find_parties_with_address_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    return find_changed_keys(
        old.drop("load_date"), new.drop("load_date"), ["party_id"]
    ).distinct()


def address_change_fanout(old_addresses: DataFrame, new: Extract) -> DataFrame:
    """Return the accounts with a party whose address set changed, and the count of such parties."""
    changed_parties = _find_parties_with_address_changes(old_addresses, new.addresses)
    affected = skew_join(
        new.relations.select(RELATION_KEY), changed_parties, ["party_id"], "semi"
    )
    party_counts = affected.groupBy("account_id").agg(
        F.count_distinct("party_id").alias("changed_parties"),
        F.min("party_id").alias("first_party_id"),
    )
    return party_counts.join(
        new.accounts.select("account_id").distinct(), "account_id", "semi"
    )


def published_account_pairs(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each account's ``old`` and ``new`` published attributes, at event precision."""

    def truncate_start_date(side: str) -> Column:
        start_date = truncate_to_millis(f"{side}.account_start_date")
        return F.col(side).withField("account_start_date", start_date)

    pairs = align_snapshots(old, new, ["account_id"], PUBLISHED_ATTRIBUTES)
    return pairs.withColumns(
        {side: truncate_start_date(side) for side in ("old", "new")}
    )


def published_relations(relations: DataFrame) -> DataFrame:
    """Return relations with only their published columns, at event precision."""
    start_date = truncate_to_millis("relation_start_date")
    return relations.drop("load_date").withColumn("relation_start_date", start_date)


def prune_to_differences(old: Extract, new: Extract) -> tuple[Extract, Extract]:
    """Prune both extracts to a small superset of the source rows of changed cells and elements.

    An account-party pair either keeps all of its relations and addresses on both sides or loses all
    of its relations, so comparing the pruned extracts finds the same changes. Excluded rows are
    shuffled only as hashes.
    """

    def compare_feed(feed: str, key: str) -> DataFrame:
        snapshots = (getattr(extract, feed).drop("load_date") for extract in (old, new))
        return compare_digests(*snapshots, key)

    def union_snapshots(feed: str) -> DataFrame:
        old_df, new_df = (getattr(extract, feed) for extract in (old, new))
        old_df = old_df.withColumn("_is_new", F.lit(False))
        return old_df.unionByName(new_df.withColumn("_is_new", F.lit(True)))

    # Duplicate account rows are resolved by load date, so those accounts are always compared.
    account_diffs = compare_feed("accounts", "account_id").filter(
        "differs OR old_rows > 1 OR new_rows > 1"
    )
    account_diffs = materialize(
        account_diffs.selectExpr("account_id", "least(old_rows, new_rows) = 0 whole")
    )
    address_change_keys, relation_change_keys = (
        KeySet.of(
            materialize(compare_feed(feed, key).filter("differs").select(key)), [key]
        )
        for feed, key in (("addresses", "party_id"), ("relations", "account_id"))
    )
    # Few relations in a long list change. Hash each account-party pair, as the party may be null.
    pair_hash = F.xxhash64(*RELATION_KEY).alias("_pair")
    relation_snapshots = (
        published_relations(relation_change_keys.thin(extract.relations))
        for extract in (old, new)
    )
    changed_pairs = materialize(
        compare_rows(*relation_snapshots, ["account_id"])
        .filter("one_sided")
        .select(pair_hash)
    )
    key_sets = (
        KeySet.of(account_diffs.filter("whole"), ["account_id"]),
        KeySet.of(changed_pairs, ["_pair"]),
        address_change_keys,
    )
    relations = union_all(
        keys.thin(union_snapshots("relations").select("*", pair_hash))
        for keys in key_sets
    )
    relations = materialize(relations.drop("_pair"))
    affected_ids = KeySet.of(union_all([account_diffs, relations]), ["account_id"])
    addresses = materialize(
        KeySet.of(relations, ["party_id"]).thin(union_snapshots("addresses"))
    )
    pruned = Extract(
        affected_ids.thin(union_snapshots("accounts")), relations, addresses
    )
    return (
        pruned.map(lambda df: df.filter("NOT _is_new").drop("_is_new")),
        pruned.map(lambda df: df.filter("_is_new").drop("_is_new")),
    )


def _find_accounts_with_list_changes(
    join: Callable[..., DataFrame],
    old_relations: DataFrame,
    new_relations: DataFrame,
    old_addresses: DataFrame,
    new_addresses: DataFrame,
) -> DataFrame:
    """Return the account id of each relation added, removed or affected by an address change."""
    relations = compare_rows(
        published_relations(old_relations),
        published_relations(new_relations),
        ["account_id"],
    )
    changed_parties = _find_parties_with_address_changes(
        old_addresses, new_addresses
    ).withColumn("moved", F.lit(True))
    affected = join(relations, changed_parties, ["party_id"], "left").filter(
        "one_sided OR moved"
    )
    return affected.select("account_id")


def find_changed_pairs(
    old: Extract, new: Extract, placement: BucketLayout | None = None
) -> DataFrame:
    """Return account id, ``change_kind``, old and new for inserted, updated or deleted payloads.

    A payload changes if and only if the account's cells, its set of relations or the address set of
    one of its parties changes. These are compared as flat rows, so unchanged accounts are never
    nested. If both extracts are stored in the same bucketed tables, pass their ``placement`` to
    compare them within buckets. Only hot-key rows and affected account ids are then shuffled.
    """
    party_tables = old.relations, new.relations, old.addresses, new.addresses
    if placement is None:
        affected_ids = _find_accounts_with_list_changes(
            skew_join, *party_tables
        ).distinct()
        return _classify_changes(old.accounts, new.accounts, affected_ids)
    affected_ids = placement.by_party.per_key(
        _find_accounts_with_list_changes, party_tables, "party_id"
    )
    # Match the bucket count; otherwise Spark might shuffle the accounts instead of the ids.
    affected_ids = materialize(affected_ids.distinct()).repartition(
        placement.by_account.count, "account_id"
    )
    return placement.by_account.per_key(
        lambda _, *accounts: _classify_changes(*accounts, affected_ids),
        [old.accounts, new.accounts],
        "account_id",
    )


def _classify_changes(
    old: DataFrame, new: DataFrame, affected_ids: DataFrame
) -> DataFrame:
    affected_ids = affected_ids.withColumn("_touched", F.lit(True))
    pairs = published_account_pairs(old, new).join(affected_ids, "account_id", "left")
    change_kind = F.coalesce(_operation(), F.when(F.col("_touched"), UPDATE))
    return pairs.select(
        "account_id", change_kind.alias("change_kind"), "old", "new"
    ).filter(F.isnotnull("change_kind"))


def find_changed_contracts(
    old: Extract, new: Extract, placement: BucketLayout | None = None
) -> DataFrame:
    """Return the id, ``change_kind`` and flattened new attributes of :func:`find_changed_pairs`."""
    return find_changed_pairs(old, new, placement).select(
        "account_id", "change_kind", "new.*"
    )


def prune_to_changed_contracts(changes: DataFrame, new: Extract) -> Extract:
    """Return an extract with ``changes`` as its accounts, pruned to the rows their events need.

    ``changes`` is the materialized result of :func:`find_changed_contracts`.
    """
    upserts = changes.filter(F.col("change_kind") != DELETE)
    return prune_to_accounts(new._replace(accounts=upserts))._replace(accounts=changes)


def build_change_messages(
    extract: Extract, envelope: Envelope = CONTRACT_ENVELOPE
) -> DataFrame:
    """Build full events and tombstones, each with its ``change_kind``.

    Expects an extract from :func:`prune_to_changed_contracts`. Elements are deduplicated within
    each event, so duplicate input rows do not affect the output.
    """
    is_upsert = F.col("change_kind") != DELETE
    extra_columns = ["change_kind"]
    extract = extract._replace(relations=published_relations(extract.relations))
    documents = build_contract_documents(extract, distinct=True, keep=extra_columns)
    events = envelope.wrap(
        documents, "account_id", contract_payload(), keep=extra_columns
    )
    return envelope.encode(events, *extra_columns).withColumn(
        "value", F.when(is_upsert, F.col("value"))
    )
