"""Apply change events from :mod:`accountwire.plans.deltas` to a consumer's contract replica.

The replica stores flat rows, one per contract and one per list element, so changing one element of
a large list updates a single row. A contract's changes are numbered from 1 and applied in order,
each only once all its pages have arrived. Out-of-order changes are buffered and duplicates dropped.

A single aggregation applies any number of changes: each column takes its value from the latest
change that has a cell for it. A deletion has a cell for every value, so no stale values remain.
Pages are scheduled by their numbers alone, and only the new values are retained from their JSON.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, StructType

from accountwire import layout
from accountwire.functions.cells import DELETE
from accountwire.functions.columns import (
    with_pushdown_barrier,
    alias_columns,
    build_struct,
)
from accountwire.functions.json_text import (
    allow_duplicate_json_keys,
    parse_json_object,
    to_json_text,
)
from accountwire.plans.changes import PUBLISHED_ATTRIBUTES, RELATION_ATTRIBUTES
from accountwire.plans.contracts import account_cells, relation_nesting
from accountwire.plans.deltas import (
    CONTRACT_CHANGE,
    SEQUENCE_FIELDS,
    OCCURRENCE,
    PARTY_ID,
    RELATION_CELLS,
)
from accountwire.schemas import (
    ACCOUNTS_SCHEMA,
    ADDRESS_ATTRIBUTES,
    ADDRESSES_SCHEMA,
    INT,
    LONG,
    RELATIONS_SCHEMA,
    STRING,
    build_schema,
)

CONTRACT_KEY = ["account_id"]
ELEMENT_KEY = ["account_id", "party_id", "occurrence"]
PAGE_KEY = ["account_id", "change_no", "page_no"]

_TASKS_PER_PARTITION = 32
_COLUMN_TYPES = {
    field.name: field.dataType
    for field in (*ACCOUNTS_SCHEMA, *RELATIONS_SCHEMA, *ADDRESSES_SCHEMA)
}

CONTRACTS_SCHEMA = build_schema(
    account_id=STRING,
    is_present=BooleanType(),
    applied_count=INT,
    last_state=INT,
    **{name: _COLUMN_TYPES[name] for name in PUBLISHED_ATTRIBUTES},
)
ELEMENTS_SCHEMA = build_schema(
    account_id=STRING,
    party_id=STRING,
    occurrence=LONG,
    is_present=BooleanType(),
    has_address=BooleanType(),
    **{
        name: _COLUMN_TYPES[name]
        for name in (*RELATION_ATTRIBUTES, *ADDRESS_ATTRIBUTES)
    },
)
PAGES_SCHEMA = build_schema(
    account_id=STRING, change_no=INT, page_no=INT, page_count=INT, value=STRING
)


def _cell_types(fields: Mapping[str, str]) -> dict[str, DataType]:
    return {
        field: build_schema(newValue=_COLUMN_TYPES[name])
        for field, name in fields.items()
    }


_SCALAR_FIELDS = {
    field: name for field, name in layout.ACCOUNT_FIELDS.items() if type(name) is str
}
_IDENTITY_FIELDS = {layout.CONTRACT_ID: STRING, **dict.fromkeys(SEQUENCE_FIELDS, INT)}
_EVENT_METADATA_SCHEMA = build_schema(
    eventHeader=build_schema(eventType=STRING, pageNumber=INT, pageCount=INT),
    payload=build_schema(**_IDENTITY_FIELDS),
)
_CONTRACT_CELLS_SCHEMA = build_schema(
    **_IDENTITY_FIELDS,
    operation=STRING,
    **_cell_types(_SCALAR_FIELDS),
    contractTitle=ArrayType(
        build_schema(
            **{
                layout.TITLE_TAG: STRING,
                layout.TITLE_TEXT: build_schema(newValue=STRING),
            }
        )
    ),
    taxIdentifier=build_schema(**_cell_types(layout.TAX_FIELDS)),
)
_ELEMENT_CELLS_SCHEMA = build_schema(
    **{PARTY_ID: STRING, OCCURRENCE: LONG},
    operation=STRING,
    **_cell_types(RELATION_CELLS),
    **{
        layout.ADDRESS_CELL: build_schema(
            operation=STRING, **_cell_types(layout.ADDRESS_FIELDS)
        )
    },
)
_PAYLOAD_SCHEMA = StructType([*_CONTRACT_CELLS_SCHEMA]).add(
    layout.RELATION_LIST, ArrayType(_ELEMENT_CELLS_SCHEMA)
)


def extract_change_pages(messages: DataFrame) -> DataFrame:
    """Extract numbered change events as ``PAGES_SCHEMA`` rows, skipping all other messages."""
    allow_duplicate_json_keys(messages.sparkSession)
    metadata = with_pushdown_barrier(
        parse_json_object(F.col("msg_value"), _EVENT_METADATA_SCHEMA)
    ).alias("head")
    events = messages.select("msg_value", metadata).select("msg_value", "head.*")
    return (
        events.filter(F.col("eventHeader.eventType") == CONTRACT_CHANGE.event_type)
        .selectExpr(
            f"payload.{layout.CONTRACT_ID} AS account_id",
            "payload.changeNumber AS change_no",
            "coalesce(eventHeader.pageNumber, 1) AS page_no",
            "coalesce(eventHeader.pageCount, 1) AS page_count",
            "msg_value AS value",
        )
        .dropna()
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Replace the JSON ``value`` of ``PAGES_SCHEMA`` rows with a typed ``payload`` of new values."""
    payload = F.from_json("value", build_schema(payload=_PAYLOAD_SCHEMA))["payload"]
    return pages.withColumn("payload", payload).drop("value")


def serialize_pages(pages: DataFrame) -> DataFrame:
    """Serialize ``payload`` back to a JSON ``value``, reversing :func:`parse_pages`."""
    return pages.withColumn("value", to_json_text(F.struct("payload"))).drop("payload")


def schedule_pending_pages(pages: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return each unapplied page with the lowest ``serial`` among its duplicates and ``is_due``.

    A page is due when its change and all earlier unapplied changes are complete.
    ``contracts`` may include older versions of each row.
    """
    pages = pages.groupBy(PAGE_KEY).agg(
        F.max("page_count").alias("page_count"), F.min("serial").alias("serial")
    )
    applied_counts = contracts.groupBy(CONTRACT_KEY).agg(
        F.max("applied_count").alias("applied_count")
    )
    pages = pages.join(applied_counts, CONTRACT_KEY, "left")
    pages = pages.withColumn("ahead", F.expr("change_no - coalesce(applied_count, 0)"))
    change_rank = F.dense_rank().over(
        Window.partitionBy("account_id", "is_complete").orderBy("ahead")
    )
    received_count = F.count("*").over(
        Window.partitionBy("account_id", "ahead", "page_count")
    )
    is_complete = F.expr(
        "bool_or(found = page_count) OVER (PARTITION BY account_id, ahead)"
    )
    pages = pages.filter("ahead > 0").withColumn("found", received_count)
    is_due = F.col("is_complete") & (change_rank == F.col("ahead"))
    return pages.withColumn("is_complete", is_complete).select(
        *PAGE_KEY, "serial", is_due.alias("is_due")
    )


def _new_value_cell(value: Column | str) -> Column:
    return build_struct({"newValue": value})


def _presence_cell(operation_col: str) -> Column:
    return F.when(
        F.isnotnull(operation_col), _new_value_cell(F.col(operation_col) != DELETE)
    )


def _merge_changes(
    stored: DataFrame,
    changes: DataFrame,
    key_cols: list[str],
    cells: Mapping[str, Column],
    partition_col: Column | None,
) -> DataFrame:
    """Merge ``changes`` over the stored versions (ordered by ``age``) and return affected rows.

    Each ``partition_col`` value spans few tasks, so rows can be written without another shuffle.
    """
    stored_cols = {
        "change_no": -F.col("age"),
        **{name: _new_value_cell(name) for name in cells},
    }
    versions = stored.select(*key_cols, *alias_columns(stored_cols))
    versions = versions.union(
        changes.select(*key_cols, "change_no", *alias_columns(cells))
    )
    # Each key has few versions, so map-side partial aggregation would only sort and widen the rows.
    if partition_col is None:
        versions = versions.repartition(*key_cols).groupBy(key_cols)
    else:
        bucket = partition_col * _TASKS_PER_PARTITION + F.pmod(
            F.hash(*key_cols), _TASKS_PER_PARTITION
        )
        versions = (
            versions.withColumn("share", bucket)
            .repartition("share")
            .groupBy("share", *key_cols)
        )
    latest_cells = {
        name: F.max_by(name, F.when(F.isnotnull(name), F.col("change_no")))
        for name in cells
    }
    values = alias_columns(
        {name: cell["newValue"] for name, cell in latest_cells.items()}
    )
    merged = versions.agg(*values, F.max("change_no").alias("latest"))
    return merged.filter("latest > 0").select(*key_cols, *cells)


def apply_contract_changes(
    stored: DataFrame, due_pages: DataFrame, partition_col: Column | None = None
) -> DataFrame:
    """Return ``CONTRACTS_SCHEMA`` rows updated by the due pages. Deletes keep the row and count."""

    def get_title_cell(tag: str) -> Column:
        lines = F.filter("contractTitle", lambda line: line[layout.TITLE_TAG] == tag)
        return F.get(lines, 0)[layout.TITLE_TEXT]

    cells = {
        "is_present": _presence_cell("operation"),
        "applied_count": _new_value_cell("change_no"),
        "last_state": _new_value_cell("stateNumber"),
        **{name: F.col(field) for field, name in _SCALAR_FIELDS.items()},
        **{name: get_title_cell(tag) for tag, name in layout.TITLE_LINES.items()},
        **{
            name: F.col("taxIdentifier")[field]
            for field, name in layout.TAX_FIELDS.items()
        },
    }
    changes = due_pages.filter("page_no = 1").select(
        "account_id", "change_no", "payload.*"
    )
    return _merge_changes(stored, changes, CONTRACT_KEY, cells, partition_col)


def apply_element_changes(
    stored: DataFrame, due_pages: DataFrame, partition_col: Column | None = None
) -> DataFrame:
    """Return ``ELEMENTS_SCHEMA`` rows updated by the due pages. Deleted elements can be dropped."""
    changes = due_pages.select(
        "account_id", "change_no", F.inline(f"payload.{layout.RELATION_LIST}")
    )
    changes = changes.withColumnRenamed(PARTY_ID, "party_id")
    address = F.col(layout.ADDRESS_CELL)
    cells = {
        "is_present": _presence_cell("operation"),
        "has_address": _presence_cell(f"{layout.ADDRESS_CELL}.operation"),
        **{name: F.col(field) for field, name in RELATION_CELLS.items()},
        **{name: address[field] for field, name in layout.ADDRESS_FIELDS.items()},
    }
    return _merge_changes(stored, changes, ELEMENT_KEY, cells, partition_col)


def rebuild_contract_payloads(contracts: DataFrame, elements: DataFrame) -> DataFrame:
    """Return each contract's ``payload`` as the feed would publish it, or null if it is deleted."""
    address = F.when(F.col("has_address"), layout.address_value())
    elements = elements.select(
        *ELEMENT_KEY, *RELATION_ATTRIBUTES, address.alias("address")
    )
    documents = contracts.join(
        relation_nesting().collect(elements), CONTRACT_KEY, "left"
    )
    documents = documents.select("*", *account_cells())
    payload = F.when(F.col("is_present"), layout.contract_payload()).alias("payload")
    return documents.select("account_id", payload, "applied_count", "last_state")
