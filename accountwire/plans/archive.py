"""Rewrite a topic archive to migrate it to the current layout or erase former customers."""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from accountwire import layout
from accountwire.functions.cells import insert_cell, insert_cells
from accountwire.functions.columns import alias_columns, build_struct
from accountwire.functions.json_text import to_json_text
from accountwire.functions.times import truncate_to_millis
from accountwire.layout import CONTRACT_ENVELOPE
from accountwire.operators.joins import skew_join
from accountwire.schemas import TOPIC_MESSAGES_SCHEMA, build_schema
from accountwire.sources.events import (
    account_columns,
    new_value,
    parse_messages,
    prune_payload_schema,
    relation_columns,
    relation_list,
)

POSITION_COLUMNS = ["msg_partition", "msg_offset"]
REJECTED = "rejected"
DROPPED = "dropped"

# The schema version 2 name for contractCountry, and the cells that identify the account holder.
JURISDICTION = "contractJurisdiction"
HOLDER_CELLS = ["contractTitle", "taxIdentifier"]

_PARTY_ID_FIELD = "partyIdentifier"

# Sentinel indexes used alongside relation list indexes: the account holder and a non-event message.
_HOLDER, _NO_EVENT = -1, -2


def _rebuild_element(element: Column) -> Column:
    columns = relation_columns(element)
    columns["relation_start_date"] = truncate_to_millis(columns["relation_start_date"])
    cells = insert_cells(
        {field: columns[name] for field, name in layout.RELATION_FIELDS.items()}
    )
    address = build_struct(
        {field: columns[name] for field, name in layout.ADDRESS_FIELDS.items()}
    )
    address_cell = F.when(columns["has_address"], insert_cell(address))
    return build_struct({**cells, layout.ADDRESS_CELL: address_cell})


def migrate_messages(messages: DataFrame) -> DataFrame:
    """Migrate version 1 and 2 events to the current layout, adding ``status`` and ``new_value``.

    A message without a parseable id, time or contract id is ``rejected`` and its new value is null.
    """
    country_type = layout.PAYLOAD_SCHEMA["contractCountry"].dataType
    payload_schema = prune_payload_schema(
        *layout.ACCOUNT_FIELDS, layout.RELATION_LIST
    ).add(JURISDICTION, country_type)
    account = account_columns()
    is_v2 = F.col("major_version") == 2
    account["country"] = F.when(is_v2, new_value(JURISDICTION)).otherwise(
        account["country"]
    )
    elements = F.sort_array(F.transform(relation_list(), _rebuild_element))
    flattened = parse_messages(messages, payload_schema).select(
        *messages.columns,
        *("major_version", "event_id", "event_time"),
        new_value(layout.CONTRACT_ID).alias("account_id"),
        *alias_columns(account),
        F.when(F.array_size(relation_list()) > 0, elements).alias(layout.RELATION_LIST),
    )
    event = {
        "eventHeader": CONTRACT_ENVELOPE.header(F.col("event_id"), F.col("event_time")),
        "keys": CONTRACT_ENVELOPE.keys("account_id"),
        "payload": layout.contract_payload(),
    }
    is_valid = F.expr(
        "major_version IN (1, 2) AND event_id IS NOT NULL "
        "AND event_time IS NOT NULL AND account_id IS NOT NULL"
    )
    status = F.when(F.isnull("msg_value"), "tombstone").when(is_valid, "migrated")
    return flattened.withColumns(insert_cells(layout.account_values())).select(
        *messages.columns,
        status.otherwise(REJECTED).alias("status"),
        F.when(is_valid, to_json_text(build_struct(event))).alias("new_value"),
    )


def _make_erasure_udf() -> Callable[[Column, Column, Column], Column]:
    """Build a UDF that edits JSON trees to preserve unknown fields, order and number formatting."""
    list_field = layout.RELATION_LIST
    party_id_field = _PARTY_ID_FIELD
    holder_cells = HOLDER_CELLS

    # Defined locally so it is pickled by value and executors need not import this package.
    class RawNumber(str):
        """A JSON number kept as its original text."""

    escapes = {
        code: f"\\u{code:04X}" for code in (*range(0x20), *range(0xD800, 0xE000))
    }
    escapes |= {ord(char): json.dumps(char)[1:-1] for char in '"\\\b\t\n\f\r'}
    needs_escape = re.compile(r'["\\\x00-\x1f\ud800-\udfff]')

    def serialize(value: object) -> str:
        if isinstance(value, dict):
            members = [
                f"{serialize(k)}:{serialize(v)}"
                for k, v in value.items()
                if v is not None
            ]
            return f"{{{','.join(members)}}}"
        if isinstance(value, list):
            return f"[{','.join([serialize(item) for item in value])}]"
        if type(value) is str:
            return (
                f'"{value.translate(escapes) if needs_escape.search(value) else value}"'
            )
        return value if isinstance(value, RawNumber) else json.dumps(value)

    def has_party_id(element: object) -> bool:
        cell = element.get(party_id_field) if isinstance(element, dict) else None
        return isinstance(cell, dict) and type(cell.get("newValue")) is str

    def erase(text: str, indexes: set[int], is_former_account: bool) -> dict:
        event = json.loads(text, parse_int=RawNumber, parse_float=RawNumber)
        payload, removed_count = event["payload"], 0
        if indexes:
            indexed = enumerate(payload[list_field])
            retained = [
                item
                for index, item in indexed
                if not (index in indexes and has_party_id(item))
            ]
            removed_count = len(payload[list_field]) - len(retained)
            payload[list_field] = retained or None
        removed_cells = [
            payload.pop(name, None) for name in holder_cells if is_former_account
        ]
        changed = removed_count or any(cell is not None for cell in removed_cells)
        return {
            "removed": removed_count,
            "value": serialize(event) if changed else None,
        }

    def erase_batch(
        texts: pa.Array, index_lists: pa.Array, former_account_flags: pa.Array
    ) -> pa.Array:
        sys.setrecursionlimit(max(sys.getrecursionlimit(), 5000))
        rows = zip(
            texts.to_pylist(), index_lists.to_pylist(), former_account_flags.to_pylist()
        )
        edits = [
            text and erase(text, set(indexes), is_former_account)
            for text, indexes, is_former_account in rows
        ]
        return pa.array(edits, pa.struct({"removed": pa.int32(), "value": pa.string()}))

    return F.arrow_udf(erase_batch, "removed int, value string")


def erase_former_customers(
    messages: DataFrame, accounts: DataFrame, relations: DataFrame
) -> DataFrame:
    """Erase former customers' data from messages, adding ``action`` and ``removed_elements``.

    Elements of parties that no longer have a relation are removed, as are the titles and tax id of
    contracts with no matching account. Non-event messages cannot be checked, so they are marked
    ``dropped`` and their value is set to null. Ids are extracted in a single parse, and unmatched
    ones are joined back as indexes into their message. Messages are therefore shuffled once, and
    only those with an unmatched id are sent to the Python UDF.
    """
    element_type = layout.PAYLOAD_SCHEMA[layout.RELATION_LIST].dataType.elementType
    id_list_type = ArrayType(
        build_schema(**{_PARTY_ID_FIELD: element_type[_PARTY_ID_FIELD].dataType})
    )
    parsed = parse_messages(
        messages, prune_payload_schema().add(layout.RELATION_LIST, id_list_type)
    )
    party_ids = F.coalesce(relation_list()[_PARTY_ID_FIELD]["newValue"], F.array())
    ids = F.concat(F.array(F.lit(None), new_value(layout.CONTRACT_ID)), party_ids)
    id_refs = parsed.select("*", F.posexplode(ids).alias("index", "id"))
    index = F.col("index") + _NO_EVENT
    needs_check = F.when(index == _NO_EVENT, F.expr("NOT (is_event OR is_tombstone)"))
    needs_check = needs_check.when(index == _HOLDER, F.isnotnull("payload")).otherwise(
        F.isnotnull("id")
    )
    id_refs = id_refs.filter(needs_check).select(
        *POSITION_COLUMNS, "id", index.alias("place"), (index >= 0).alias("is_party")
    )
    known_ids = accounts.selectExpr("account_id AS id", "false AS is_party")
    known_ids = known_ids.union(relations.selectExpr("party_id", "true")).distinct()
    unmatched = skew_join(id_refs, known_ids, ["id", "is_party"], "anti").groupBy(
        POSITION_COLUMNS
    )
    joined = messages.join(
        unmatched.agg(F.collect_set("place").alias("places")), POSITION_COLUMNS, "left"
    )

    indexes = F.coalesce("places", F.array())
    is_dropped, is_former_account = (
        F.array_contains(indexes, sentinel) for sentinel in (_NO_EVENT, _HOLDER)
    )
    value_to_edit = F.when((F.size(indexes) > 0) & ~is_dropped, F.col("msg_value"))
    edit = _make_erasure_udf()(
        value_to_edit, F.array_remove(indexes, _HOLDER), is_former_account
    )
    action = (
        F.when(is_dropped, DROPPED)
        .when(F.isnotnull("edit.value"), "erased")
        .otherwise("kept")
    )
    output_columns = {
        "action": action,
        "removed_elements": F.coalesce("edit.removed", F.lit(0)),
        "msg_value": F.when(~is_dropped, F.coalesce("edit.value", "msg_value")),
    }
    edited = joined.withColumn("edit", edit).withColumns(output_columns)
    return edited.select(*TOPIC_MESSAGES_SCHEMA.names, "action", "removed_elements")
