"""Build the contract feed: each account row with its parties and their addresses nested inside."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountwire import layout
from accountwire.functions.cells import insert_cells
from accountwire.functions.columns import redacted_literal, alias_columns
from accountwire.functions.json_text import to_json_text
from accountwire.functions.text import keyed_digest, mask_all_but_last
from accountwire.functions.times import UTC, truncate_to_millis
from accountwire.layout import CONTRACT_ENVELOPE
from accountwire.operators.bloom import KeySet
from accountwire.operators.buckets import HOT_KEY_ROWS, BucketSpec
from accountwire.operators.envelope import Envelope
from accountwire.operators.fragments import FRAGMENT_BYTES, build_document_fragments
from accountwire.operators.joins import skew_join, union_all
from accountwire.operators.latest import latest_per_key, drop_null_keys
from accountwire.operators.nesting import Lookup, NestingSpec, PagingSpec
from accountwire.schemas import STRING, Extract
from accountwire.storage import materialize

RELATION_KEY = ["account_id", "party_id"]


class BucketLayout(NamedTuple):
    """An extract's bucket specs: one for accounts and one shared by relations and addresses."""

    by_account: BucketSpec | None = None
    by_party: BucketSpec | None = None

    @classmethod
    def of(
        cls,
        extract: Extract,
        bucket_counts: Mapping[str, int],
        hot_rows: int = HOT_KEY_ROWS,
    ) -> BucketLayout:
        """Build the layout from each feed's bucket count. Hot keys are detected eagerly."""
        return cls(
            BucketSpec.of(
                extract.accounts, "account_id", bucket_counts["accounts"], hot_rows
            ),
            BucketSpec.of(
                extract.relations, "party_id", bucket_counts["parties"], hot_rows
            ),
        )

    @classmethod
    def of_both(
        cls,
        old: Extract,
        new: Extract,
        bucket_counts: Mapping[str, int],
        hot_rows: int = HOT_KEY_ROWS,
    ) -> BucketLayout:
        """Build the layout for comparing two extracts. Address rows also count towards hot keys."""
        accounts = union_all([old.accounts, new.accounts])
        parties = union_all(
            [old.relations, new.relations, old.addresses, new.addresses]
        )
        return cls(
            BucketSpec.of(accounts, "account_id", bucket_counts["accounts"], hot_rows),
            BucketSpec.of(parties, "party_id", bucket_counts["parties"], hot_rows),
        )


def current_accounts(accounts: DataFrame, *keep: str) -> DataFrame:
    """Return each account's latest row by load date, with all columns or the id and ``keep``."""
    valid_rows = drop_null_keys(accounts, ["account_id"])
    return latest_per_key(
        valid_rows, ["account_id"], by=["load_date"], keep=keep or None
    )


def current_relations(relations: DataFrame) -> DataFrame:
    """Return the latest row by load date for each account and party."""
    return latest_per_key(
        drop_null_keys(relations, RELATION_KEY), RELATION_KEY, by=["load_date"]
    )


def current_addresses(addresses: DataFrame, *keep: str) -> DataFrame:
    """Return each party's latest address by start date, with all columns or the id and ``keep``."""
    valid_rows = drop_null_keys(addresses, ["party_id"])
    return latest_per_key(
        valid_rows, ["party_id"], by=["address_start_date"], keep=keep or None
    )


def deduplicate_extract(extract: Extract) -> Extract:
    """Deduplicate each table on its business key, keeping only each party's latest address."""
    return Extract(
        current_accounts(extract.accounts),
        current_relations(extract.relations),
        current_addresses(extract.addresses),
    )


def mask_extract(extract: Extract, secret: str) -> Extract:
    """Pseudonymise names, mask tax ids, and null out street addresses and postal codes."""
    if not secret:
        raise ValueError(
            "Masking needs a secret; without one, names can be guessed from digests."
        )
    key = redacted_literal(extract.accounts.sparkSession, secret)
    titles = {name: keyed_digest(name, key) for name in layout.TITLE_LINES.values()}
    nulled_columns = dict.fromkeys(
        ["address_line_1", "address_line_2", "postal_code"], F.lit(None).cast(STRING)
    )
    return extract._replace(
        accounts=extract.accounts.withColumns(
            {**titles, "tax_id": mask_all_but_last("tax_id", 4)}
        ),
        addresses=extract.addresses.withColumns(nulled_columns),
    )


def prune_to_accounts(extract: Extract) -> Extract:
    """Prune relations and addresses to those of the extract's accounts.

    Relations are filtered exactly and materialized; a few unrelated addresses may remain. Each
    large table is scanned once and Bloom-filtered before any shuffle, so shuffle size scales with
    the number of accounts. The accounts are read several times and should be materialized.
    """
    relations = materialize(
        KeySet.of(extract.accounts, ["account_id"]).matching(extract.relations)
    )
    addresses = KeySet.of(relations, ["party_id"]).thin(extract.addresses)
    return Extract(extract.accounts, relations, addresses)


def account_cells() -> list[Column]:
    """Return the six change cells of an account row."""
    return alias_columns(insert_cells(layout.account_values()))


def address_lookup(
    addresses: DataFrame, bucket_spec: BucketSpec | None = None
) -> Lookup:
    """Build a lookup with one ``address`` value per row, to join to relations on party id."""
    lookup_df = addresses.select("party_id", layout.address_value().alias("address"))
    return Lookup(lookup_df, "party_id", bucket_spec)


def relation_nesting(
    distinct: bool = False, bucket_spec: BucketSpec | None = None
) -> NestingSpec:
    """Return the spec for nesting joined relation and address rows into an account's list."""
    return NestingSpec(
        "account_id",
        layout.RELATION_LIST,
        layout.relation_element(),
        distinct,
        bucket_spec,
    )


def build_contract_documents(
    extract: Extract,
    page_size: int | None = None,
    distinct: bool = False,
    keep: Sequence[str] = (),
    placement: BucketLayout = BucketLayout(),
) -> DataFrame:
    """Build a document per account row: its id, six cells, full relation list and ``keep`` columns.

    The list has one element per relation and address of the relation's party, deduplicated if
    ``distinct`` is set. A long list is split across rows only if ``page_size`` is given; each page
    has all of the account's cells plus ``page_no`` and ``page_count``.
    """
    nesting = relation_nesting(distinct, placement.by_account)
    if page_size is not None:
        nesting = PagingSpec(nesting, page_size)
        keep = [*keep, "page_no", "page_count"]
    addresses = address_lookup(extract.addresses, placement.by_party)
    nested = nesting.attach(
        extract.accounts, extract.relations.drop("load_date"), addresses
    )
    return nested.select("account_id", *account_cells(), layout.RELATION_LIST, *keep)


def build_contract_events(
    extract: Extract,
    envelope: Envelope = CONTRACT_ENVELOPE,
    page_size: int | None = None,
    event_id: Column | None = None,
    event_time: Column | None = None,
    placement: BucketLayout = BucketLayout(),
) -> DataFrame:
    """Wrap each contract document in an event with ``eventHeader``, ``keys`` and ``payload``."""
    documents = build_contract_documents(extract, page_size, placement=placement)
    return envelope.wrap(
        documents, "account_id", layout.contract_payload(), event_id, event_time
    )


def build_contract_messages(
    extract: Extract,
    envelope: Envelope = CONTRACT_ENVELOPE,
    page_size: int | None = None,
    placement: BucketLayout = BucketLayout(),
) -> DataFrame:
    """Serialize each contract event to a JSON ``value`` with the account id as its ``key``."""
    return envelope.encode(
        build_contract_events(extract, envelope, page_size, placement=placement)
    )


def build_event_fragments(
    extract: Extract,
    envelope: Envelope = CONTRACT_ENVELOPE,
    fragment_bytes: int = FRAGMENT_BYTES,
    event_id: Column | None = None,
    event_time: Column | None = None,
) -> DataFrame:
    """Build the messages of :func:`build_contract_messages` in fragments, to support any size.

    Each message has one or more rows with its ``key``, ``event_id`` and ``total_bytes``, and a
    ``value`` holding the text that starts at ``byte_offset``. Ids and ordering are fixed by eagerly
    materializing them in scratch tables.
    """
    null_list = F.lit(None).cast(STRING).alias(layout.RELATION_LIST)
    documents = extract.accounts.select("*", *account_cells(), null_list)
    events = envelope.wrap(
        documents, "account_id", layout.contract_payload(), event_id, event_time
    )
    base_messages = envelope.encode(
        events, F.col("eventHeader.eventIdentifier").alias("event_id")
    )
    base_messages = materialize(base_messages.withColumnRenamed("key", "account_id"))
    elements = address_lookup(extract.addresses).enrich(
        extract.relations, has_hot_key=True
    )
    return build_document_fragments(
        base_messages, elements, relation_nesting(), 2, fragment_bytes, envelope.zone
    ).selectExpr("account_id AS key", "event_id", "byte_offset", "total_bytes", "value")


def with_deterministic_ids(accounts: DataFrame) -> DataFrame:
    """Add an ``event_id`` that is stable across runs.

    The id is a UUID derived from a hash of the account row and its ordinal among duplicate rows.
    """
    accounts = accounts.withColumn(
        "account_start_date", truncate_to_millis("account_start_date")
    )
    rows = accounts.groupBy(accounts.columns).count()
    rows = rows.withColumn("copy", F.explode(F.sequence(F.lit(1), "count")))
    digest = F.md5(F.concat(to_json_text(F.struct(*accounts.columns)), "copy"))
    event_id = F.regexp_replace(digest, "(.{8})(.{4}).(.{3}).(.{3})", "$1-$2-3$3-8$4-")
    return rows.withColumn("event_id", event_id)


def build_deterministic_events(extract: Extract, event_time: Column) -> DataFrame:
    """Like :func:`build_contract_events`, but with ids from :func:`with_deterministic_ids`."""
    accounts = with_deterministic_ids(extract.accounts)
    documents = build_contract_documents(
        extract._replace(accounts=accounts), keep=["event_id"]
    )
    payload = layout.contract_payload()
    return CONTRACT_ENVELOPE.wrap(
        documents, "account_id", payload, F.col("event_id"), event_time
    )


def compute_event_sizes(extract: Extract, time_zone: str = UTC) -> DataFrame:
    """Add the ``element_count`` and ``payload_bytes`` of each account row's event.

    Elements are sized individually and summed, so no list is built, regardless of its length.
    """

    def compute_json_size(value: Column) -> Column:
        return F.octet_length(to_json_text(value, time_zone)).cast("long")

    relations = drop_null_keys(extract.relations, ["account_id"])
    elements = address_lookup(extract.addresses).enrich(relations, has_hot_key=True)
    # Every element is followed by a comma or by the closing bracket.
    list_bytes = F.sum(compute_json_size(layout.relation_element()) + 1) + len(
        f',"{layout.RELATION_LIST}":['
    )
    list_sizes = elements.groupBy("account_id").agg(
        F.count("*").alias("element_count"), list_bytes.alias("list_bytes")
    )
    joined = skew_join(extract.accounts, list_sizes, ["account_id"], "left")
    joined = joined.fillna(0, ["element_count", "list_bytes"])
    base_payload = F.struct(
        *alias_columns(insert_cells({layout.CONTRACT_ID: "account_id"})),
        *account_cells(),
    )
    return joined.withColumn(
        "payload_bytes", compute_json_size(base_payload) + F.col("list_bytes")
    ).drop("list_bytes")
