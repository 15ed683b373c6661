"""Compare an extract's expected payloads with the published ones and build corrections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountwire import layout
from accountwire.functions.columns import build_struct
from accountwire.functions.times import truncate_to_millis, parse_timestamp
from accountwire.layout import CONTRACT_ENVELOPE
from accountwire.operators.envelope import Envelope
from accountwire.operators.joins import skew_join, union_all
from accountwire.operators.latest import latest_per_key, drop_null_keys
from accountwire.plans.contracts import (
    address_lookup,
    build_contract_messages,
    current_accounts,
    prune_to_accounts,
)
from accountwire.plans.topic import ARRIVAL
from accountwire.schemas import Extract
from accountwire.sources.events import (
    new_value,
    parse_messages,
    relation_columns,
    relation_list,
)
from accountwire.storage import materialize

SAME = "same"
OBSOLETE = "obsolete"
UNREADABLE = "unreadable"

_CELLS = [layout.CONTRACT_ID, *layout.ACCOUNT_FIELDS]
_START_TIME_FIELD = "contractStartDateTime"


def _comparable_element(
    party_id: Column, relation_type: Column, start_time: Column, address: Column
) -> Column:
    return build_struct(
        {
            "party": party_id,
            "kind": relation_type,
            "start": truncate_to_millis(start_time),
            "address": address,
        }
    )


def _published_element(element: Column) -> Column:
    columns = relation_columns(element)
    address = build_struct(
        {field: columns[name] for field, name in layout.ADDRESS_FIELDS.items()}
    )
    has_address = element[layout.ADDRESS_CELL]["newValue"].isNotNull()
    return _comparable_element(
        *(columns[name] for name in layout.RELATION_FIELDS.values()),
        F.when(has_address, address),
    )


def _parse_published_payloads(messages: DataFrame) -> DataFrame:
    keyed_messages = drop_null_keys(messages, ["msg_key"])
    latest_messages = latest_per_key(
        keyed_messages, ["msg_key"], by=ARRIVAL, keep=["msg_value"]
    )
    events = parse_messages(latest_messages.filter(F.isnotnull("msg_value")))
    values = {field: new_value(field) for field in _CELLS}
    values[_START_TIME_FIELD] = truncate_to_millis(
        parse_timestamp(values[_START_TIME_FIELD])
    )
    return events.select(
        F.col("msg_key").alias("account_id"),
        F.when(F.col("is_event"), build_struct(values)).alias("published"),
        F.transform(relation_list(), _published_element).alias("elements"),
    )


def _build_expected_values(accounts: DataFrame) -> DataFrame:
    values = {layout.CONTRACT_ID: "account_id", **layout.account_values()}
    values[_START_TIME_FIELD] = truncate_to_millis(values[_START_TIME_FIELD])
    return current_accounts(accounts).select(
        "account_id", build_struct(values).alias("fresh")
    )


def _find_accounts_with_element_mismatches(
    extract: Extract, published: DataFrame
) -> DataFrame:
    """Find mismatches by summing signed counts (+1 expected, -1 published), building no lists."""
    relations = skew_join(
        extract.relations, published.select("account_id"), ["account_id"], "semi"
    )
    joined = skew_join(
        relations, address_lookup(extract.addresses).rows, ["party_id"], "left"
    )
    element = _comparable_element(
        *map(F.col, [*layout.RELATION_FIELDS.values(), "address"])
    )
    signed_elements = union_all(
        [
            joined.select(
                "account_id", element.alias("element"), F.lit(1).alias("sign")
            ),
            published.selectExpr(
                "account_id", "explode(elements) AS element", "-1 AS sign"
            ),
        ]
    )
    net_counts = signed_elements.groupBy("account_id", "element").agg(
        F.sum("sign").alias("balance")
    )
    return net_counts.filter("balance != 0").select("account_id").distinct()


def _compare_payloads(extract: Extract, messages: DataFrame) -> DataFrame:
    published = materialize(_parse_published_payloads(messages))
    relation_mismatches = _find_accounts_with_element_mismatches(
        extract, published
    ).withColumn("relinked", F.lit(True))
    joined = _build_expected_values(extract.accounts).join(
        published, "account_id", "full"
    )
    field_mismatches = [
        F.when(~F.col(f"fresh.{field}").eqNullSafe(F.col(f"published.{field}")), field)
        for field in _CELLS
    ]
    differing_fields = F.concat_ws(
        ",", *field_mismatches, F.when(F.col("relinked"), layout.RELATION_LIST)
    )
    status = (
        F.when(F.isnull("published") & F.isnull("fresh"), UNREADABLE)
        .when(F.isnull("published"), "unpublished")
        .when(F.isnull("fresh"), OBSOLETE)
        .when(F.col("fields") == "", SAME)
        .otherwise("different")
    )
    comparison = joined.join(relation_mismatches, "account_id", "left").withColumn(
        "fields", differing_fields
    )
    return comparison.withColumn("status", status).selectExpr(
        "account_id",
        "status",
        "if(status = 'different', fields, NULL) AS differing_fields",
    )


def compare_with_published(extract: Extract, messages: DataFrame) -> DataFrame:
    """Return the payload comparison status and differing fields for each account on either side.

    Only new values are compared. Timestamps are compared as instants and relation order is ignored.
    A key whose latest message is not a valid event is treated as unpublished.
    """
    return _compare_payloads(extract, messages).filter(F.col("status") != UNREADABLE)


def find_outdated_keys(extract: Extract, messages: DataFrame) -> DataFrame:
    """Return the keys to correct: payload mismatches, and unreadable messages with no account."""
    return _compare_payloads(extract, messages).filter(F.col("status") != SAME)


def build_correction_messages(
    extract: Extract, outdated: DataFrame, envelope: Envelope = CONTRACT_ENVELOPE
) -> DataFrame:
    """Build correction messages for the keys returned by :func:`find_outdated_keys`.

    Each account gets a full event from its current row. A key with no account gets a tombstone.
    """
    accounts = materialize(
        current_accounts(extract.accounts).join(outdated, "account_id", "semi")
    )
    events = build_contract_messages(
        prune_to_accounts(extract._replace(accounts=accounts)), envelope
    )
    orphaned_keys = outdated.filter(F.col("status").isin(OBSOLETE, UNREADABLE))
    return union_all([events, orphaned_keys.selectExpr("account_id AS key")])
