"""Parse published contract events into typed columns.

A topic can contain arbitrary messages, so each field is parsed independently: a missing or malformed
field becomes null without affecting the others, unknown fields are ignored, and duplicate JSON keys
resolve to the last value.

When many monitors read the same archive, parse it once with :func:`with_parsed_events`. The readers
in this module then extract declared fields from the stored variants without scanning the raw text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from accountwire import layout
from accountwire.functions.columns import with_pushdown_barrier, alias_columns
from accountwire.functions.json_text import (
    variant_to_int,
    allow_duplicate_json_keys,
    parse_json_object,
    cast_variants_to_schema,
)
from accountwire.functions.times import parse_date, parse_timestamp
from accountwire.schemas import INT, build_schema

PARSED_EVENT_COLUMN = "msg_event"
MESSAGE_KIND_COLUMN = "msg_kind"

# Spark reads an entire variant to access one field, so each event section is a separate variant.
_VARIANT_EVENT_SCHEMA = build_schema(
    eventHeader=VariantType(),
    keys=VariantType(),
    payload=build_schema(**dict.fromkeys(layout.PAYLOAD_SCHEMA.names, VariantType())),
)


def prune_payload_schema(*fields: str, count_relations: bool = False) -> StructType:
    """Return the declared payload schema pruned to the contract id and ``fields``.

    The parser skips all other fields, which makes it several times faster. ``count_relations`` adds
    the relation list with a placeholder element schema, which is enough for :func:`element_count`.
    """
    pruned_schema = StructType(
        [layout.PAYLOAD_SCHEMA[field] for field in (layout.CONTRACT_ID, *fields)]
    )
    if count_relations:
        pruned_schema.add(layout.RELATION_LIST, ArrayType(build_schema(_unread=INT)))
    return pruned_schema


def _prune_to_new_values(data_type: DataType) -> DataType:
    """Prune each cell to ``newValue`` for faster parsing; no reader needs its operation or old value."""
    if isinstance(data_type, ArrayType):
        return ArrayType(_prune_to_new_values(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    if "newValue" in data_type.names:
        return StructType([data_type["newValue"]])
    return build_schema(
        **{field.name: _prune_to_new_values(field.dataType) for field in data_type}
    )


def _build_event_schema(payload_schema: DataType) -> StructType:
    # Read versions as variants: an int type would coerce quoted or fractional values, not reject them.
    header_types = {
        field.name: VariantType() if field.dataType == INT else field.dataType
        for field in layout.EVENT_SCHEMA["eventHeader"].dataType
    }
    return build_schema(
        eventHeader=build_schema(**header_types),
        keys=layout.EVENT_SCHEMA["keys"].dataType,
        payload=_prune_to_new_values(payload_schema),
    )


def with_parsed_events(messages: DataFrame) -> DataFrame:
    """Add the event sections as variants, and the message kind: tombstone, other, bare or payload.

    When written to Parquet, the variants are shredded: each common field becomes a typed column.
    """
    allow_duplicate_json_keys(messages.sparkSession)
    event = with_pushdown_barrier(
        parse_json_object(F.col("msg_value"), _VARIANT_EVENT_SCHEMA)
    ).alias(PARSED_EVENT_COLUMN)
    kind = F.when(F.isnull("msg_value"), "tombstone").when(
        F.isnull(PARSED_EVENT_COLUMN), "other"
    )
    kind = kind.when(F.isnull(f"{PARSED_EVENT_COLUMN}.payload"), "bare").otherwise(
        "payload"
    )
    parsed_columns = {
        PARSED_EVENT_COLUMN: F.col(PARSED_EVENT_COLUMN).dropFields("_seal"),
        MESSAGE_KIND_COLUMN: kind,
    }
    return messages.select("*", event).withColumns(parsed_columns)


def parse_messages(
    messages: DataFrame,
    payload_schema: DataType = layout.PAYLOAD_SCHEMA,
    value_column: str = "msg_value",
) -> DataFrame:
    """Parse ``value_column`` with the declared event schema and add the event fields as columns.

    Adds ``is_tombstone``, ``is_event`` (the value is one complete JSON object), the header fields,
    ``key_value``, and ``payload``, typed as ``payload_schema`` with each cell pruned to its new value.
    """
    preparsed_fields = (
        layout.PAYLOAD_SCHEMA.names if PARSED_EVENT_COLUMN in messages.columns else []
    )
    if (
        preparsed_fields
        and isinstance(payload_schema, StructType)
        and set(payload_schema.names) <= set(preparsed_fields)
    ):
        event = cast_variants_to_schema(
            PARSED_EVENT_COLUMN,
            _VARIANT_EVENT_SCHEMA,
            _build_event_schema(payload_schema),
        )
        kind = F.col(MESSAGE_KIND_COLUMN)
        is_tombstone = kind == "tombstone"
        has_payload = kind == "payload"
        is_event = kind.isin("bare", "payload")
    else:
        allow_duplicate_json_keys(messages.sparkSession)
        event = with_pushdown_barrier(
            parse_json_object(F.col(value_column), _build_event_schema(payload_schema))
        )
        is_tombstone = F.isnull(value_column)
        is_event = F.isnotnull("_event")
        has_payload = F.lit(True)
    header = F.col("_event.eventHeader")
    event_columns = {
        "is_tombstone": is_tombstone,
        "is_event": is_event,
        "event_id": header["eventIdentifier"],
        "event_type": header["eventType"],
        "major_version": variant_to_int(header["majorSchemaVersion"]),
        "minor_version": variant_to_int(header["minorSchemaVersion"]),
        "written_time": header["eventDateTime"],
        "event_time": parse_timestamp(header["eventDateTime"]),
        "key_value": F.get("_event.keys", 0)["keyValue"],
        "payload": F.when(has_payload, F.col("_event.payload")),
    }
    passthrough_columns = [
        name
        for name in messages.columns
        if name not in (PARSED_EVENT_COLUMN, MESSAGE_KIND_COLUMN)
    ]
    return messages.select("*", event.alias("_event")).select(
        *passthrough_columns, *alias_columns(event_columns)
    )


def parse_events(
    messages: DataFrame,
    payload_schema: DataType = layout.PAYLOAD_SCHEMA,
    value_column: str = "msg_value",
) -> DataFrame:
    """Parse messages with :func:`parse_messages` and filter out those that are not events."""
    return parse_messages(messages, payload_schema, value_column).filter("is_event")


def read_event_files(
    spark: SparkSession, path: str, payload_schema: DataType = layout.PAYLOAD_SCHEMA
) -> DataFrame:
    """Read a directory of JSON Lines files and parse them with :func:`parse_events`."""
    return parse_events(spark.read.text(path), payload_schema, "value")


def new_value(field: str) -> Column:
    """Return the new value of a payload field in a parsed event."""
    return F.col(f"payload.{field}.newValue")


def relation_list() -> Column:
    """Return the relation list of a parsed event."""
    return F.col(f"payload.{layout.RELATION_LIST}")


def element_count() -> Column:
    """Return the length of a parsed event's relation list, or null if the list is missing."""
    return F.array_size(relation_list())


def _get_title_line(lines: Column, tag: str) -> Column:
    return F.get(F.filter(lines, lambda line: line[layout.TITLE_TAG] == tag), 0)[
        layout.TITLE_TEXT
    ]


def account_columns() -> dict[str, Column]:
    """Extract the account's source columns, excluding its id, from a parsed event."""
    columns = {}
    for field, source in layout.ACCOUNT_FIELDS.items():
        value = new_value(field)
        if source is layout.TITLE_LINES:
            columns |= {
                name: _get_title_line(value, tag) for tag, name in source.items()
            }
        elif source is layout.TAX_FIELDS:
            columns |= {name: value[subfield] for subfield, name in source.items()}
        else:
            columns[source] = value
    return columns | {
        "account_start_date": parse_timestamp(columns["account_start_date"])
    }


def relation_columns(element: Column) -> dict[str, Column]:
    """Extract the source columns of a relation and its address from a relation list element."""
    address_cell = element[layout.ADDRESS_CELL]
    columns = {
        **{
            name: element[field]["newValue"]
            for field, name in layout.RELATION_FIELDS.items()
        },
        "has_address": address_cell.isNotNull(),
        **{
            name: address_cell["newValue"][field]
            for field, name in layout.ADDRESS_FIELDS.items()
        },
    }
    return columns | {
        "relation_start_date": parse_timestamp(columns["relation_start_date"]),
        "address_start_date": parse_date(columns["address_start_date"]),
    }
