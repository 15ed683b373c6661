"""The wire format of a contract event: mappings between event fields and source columns.

Writers and readers share these mappings, so the two cannot drift apart.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from accountwire.functions.cells import insert_cell, insert_cells, tagged_lines
from accountwire.functions.columns import build_struct
from accountwire.operators.envelope import Envelope
from accountwire.schemas import INT, STRING, build_schema

# Consumer-facing field names and their source columns, in serialization order.
CONTRACT_ID = "contractIdentifier"
TITLE_TAG = "contractTitleLineType"
TITLE_TEXT = "contractTitleLine"
TITLE_LINES = {"lgl_ttl_ln_1": "legal_title_1", "lgl_ttl_ln_2": "legal_title_2"}
TAX_FIELDS = {"taxIdType": "tax_id_type", "taxId": "tax_id"}
ACCOUNT_FIELDS = {
    "sourceSystemIdentifier": "source_sys",
    "contractStartDateTime": "account_start_date",
    "contractTitle": TITLE_LINES,
    "taxIdentifier": TAX_FIELDS,
    "contractBranchCode": "branch_code",
    "contractCountry": "country",
}
RELATION_LIST = "partyRelations"
RELATION_FIELDS = {
    "partyIdentifier": "party_id",
    "partyRelationshipType": "relation_type",
    "partyRelationStartDateTime": "relation_start_date",
}
ADDRESS_CELL = "partyAddress"
ADDRESS_FIELDS = {
    "addressLine1": "address_line_1",
    "addressLine2": "address_line_2",
    "addressCity": "city",
    "addressPostalCode": "postal_code",
    "addressCountry": "country_of_address",
    "addressStartDate": "address_start_date",
}

CONTRACT_ENVELOPE = Envelope(event_type="Contract", key_field=CONTRACT_ID)


def account_values() -> dict[str, Column | str]:
    """Map each account field to its source column or expression, without the cell wrapper."""
    return {
        **ACCOUNT_FIELDS,
        "contractTitle": tagged_lines(TITLE_LINES, TITLE_TAG, TITLE_TEXT),
        "taxIdentifier": build_struct(TAX_FIELDS),
    }


def address_value() -> Column:
    """Build the address struct from an address row, without the cell wrapper."""
    return build_struct(ADDRESS_FIELDS)


def relation_element() -> Column:
    """Build one element of the relations array from a relation row with an ``address`` column.

    A party without an address has no address cell, while an all-null address has an empty one.
    """
    address_cell = F.when(F.isnotnull("address"), insert_cell("address"))
    return build_struct({**insert_cells(RELATION_FIELDS), ADDRESS_CELL: address_cell})


def contract_payload() -> Column:
    """Build the payload struct from a contract document."""
    return F.struct(
        insert_cell("account_id").alias(CONTRACT_ID), *ACCOUNT_FIELDS, RELATION_LIST
    )


def _cell_type(value_type: DataType = STRING) -> StructType:
    return build_schema(operation=STRING, newValue=value_type, oldValue=value_type)


def _string_struct_type(fields: Mapping[str, str] | tuple[str, ...]) -> StructType:
    return build_schema(**dict.fromkeys(fields, STRING))


# Dates and timestamps are declared as strings to match the wire format; readers parse them strictly.
_ELEMENT_SCHEMA = build_schema(
    **dict.fromkeys(RELATION_FIELDS, _cell_type()),
    **{ADDRESS_CELL: _cell_type(_string_struct_type(ADDRESS_FIELDS))},
)
PAYLOAD_SCHEMA = build_schema(
    **{
        **dict.fromkeys([CONTRACT_ID, *ACCOUNT_FIELDS], _cell_type()),
        "contractTitle": _cell_type(
            ArrayType(_string_struct_type((TITLE_TAG, TITLE_TEXT)))
        ),
        "taxIdentifier": _cell_type(_string_struct_type(TAX_FIELDS)),
        RELATION_LIST: ArrayType(_ELEMENT_SCHEMA),
    }
)
EVENT_SCHEMA = build_schema(
    eventHeader=build_schema(
        eventIdentifier=STRING,
        eventType=STRING,
        majorSchemaVersion=INT,
        minorSchemaVersion=INT,
        eventDateTime=STRING,
    ),
    keys=ArrayType(_string_struct_type(("keyField", "keyValue"))),
    payload=PAYLOAD_SCHEMA,
)


def iter_leaf_paths(
    data_type: DataType = EVENT_SCHEMA, path: str = ""
) -> Iterator[str]:
    """Yield the path of every leaf field in the schema, such as ``keys[].keyField``."""
    if isinstance(data_type, StructType):
        for field in data_type:
            field_path = f"{path}.{field.name}" if path else field.name
            yield from iter_leaf_paths(field.dataType, field_path)
    elif isinstance(data_type, ArrayType):
        yield from iter_leaf_paths(data_type.elementType, f"{path}[]")
    else:
        yield path
