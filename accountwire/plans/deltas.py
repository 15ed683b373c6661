"""Change events that contain only changed fields, with old values, at every level of a contract.

Deltas compare the contracts of consecutive extracts, with list elements deduplicated. A cell
appears only where a value changed, as ``INSERT`` (it was null), ``DELETE`` (it became null) or
``UPDATE``. The contract, each element and each address also have their own insert, update or
delete operation. Applying the events to the old contracts produces the new ones::

    {"contractIdentifier": "1", "operation": "UPDATE",
     "contractTitle": [{"contractTitleLineType": "lgl_ttl_ln_2",
                        "contractTitleLine": {"operation": "DELETE", "oldValue": "B. Name"}}],
     "partyRelations": [{"partyIdentifier": "7", "operation": "UPDATE",
                         "partyAddress": {"operation": "UPDATE", "addressCity":
                             {"operation": "UPDATE", "newValue": "Here", "oldValue": "There"}}}]}

Identifiers never change, so they are not wrapped in cells. An element is keyed by its party, which
may be null. If a party has multiple elements in a contract, due to multiple relations or addresses,
all but the first in list order also have an ``occurrence`` index starting at 1.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accountwire import layout
from accountwire.functions.cells import delta_cell, change_operation, tagged_lines
from accountwire.functions.columns import build_struct
from accountwire.operators.envelope import Envelope
from accountwire.operators.joins import skew_join, union_all
from accountwire.operators.latest import drop_null_keys
from accountwire.operators.nesting import TASK_ROW_LIMIT, NestingSpec, PagingSpec
from accountwire.operators.numbering import number_rows
from accountwire.plans.changes import (
    RELATION_ATTRIBUTES,
    prune_to_differences,
    find_changed_pairs,
    published_relations,
)
from accountwire.plans.contracts import RELATION_KEY, address_lookup
from accountwire.schemas import Extract
from accountwire.storage import HIGH_COMPRESSION_CODEC, materialize

CONTRACT_CHANGE = Envelope(event_type="ContractChange", key_field=layout.CONTRACT_ID)
PAGE_SIZE = 1000

# Wire field names. The sequence fields number the new state and the change within its contract.
PARTY_ID = "partyIdentifier"
OCCURRENCE = "occurrence"
SEQUENCE_FIELDS = {"stateNumber": "state_no", "changeNumber": "change_no"}
RELATION_CELLS = {
    wire_name: name
    for wire_name, name in layout.RELATION_FIELDS.items()
    if wire_name != PARTY_ID
}

_SIDES = ("old", "new")


def _delta_cells(fields: Mapping[str, str]) -> dict[str, Column]:
    return {
        field: delta_cell(F.col(f"old.{source}"), F.col(f"new.{source}"))
        for field, source in fields.items()
    }


def diff_extracts(old: Extract, new: Extract) -> tuple[DataFrame, Extract, Extract]:
    """Return the ``find_changed_pairs`` result and both extracts, pruned to what messages need."""
    if not old.accounts.isEmpty():
        old, new = prune_to_differences(old, new)
        return find_changed_pairs(old, new), old, new
    # Initial load: every contract is an insert, regardless of its relations.
    empty_extract = old.map(lambda df: df.limit(0))
    return (
        find_changed_pairs(
            empty_extract, empty_extract._replace(accounts=new.accounts)
        ),
        empty_extract,
        new,
    )


def _union_elements(old: Extract, new: Extract) -> DataFrame:
    """Union old and new elements per account and party, tagged by ``side``. Keeps duplicates."""

    def union_sides(*sides: DataFrame) -> DataFrame:
        return union_all(
            df.withColumn("side", F.lit(name)) for name, df in zip(_SIDES, sides)
        )

    relations = published_relations(union_sides(old.relations, new.relations))
    relations = drop_null_keys(relations, ["account_id"])
    addresses = union_sides(
        *(address_lookup(extract.addresses).rows for extract in (old, new))
    ).distinct()
    element = F.struct(*RELATION_ATTRIBUTES, "address").alias("element")
    with_addresses = skew_join(relations, addresses, ["party_id", "side"], "left")
    return with_addresses.select(*RELATION_KEY, "side", element)


def _diff_elements(numbered: DataFrame) -> DataFrame:
    """Return the ``old`` and ``new`` elements that differ, per account, party and ``position``."""
    sides = (
        F.max(F.when(F.col("side") == name, F.col("element"))).alias(name)
        for name in _SIDES
    )
    return (
        numbered.groupBy(*RELATION_KEY, "position")
        .agg(*sides)
        .filter("NOT (old <=> new)")
    )


def _nest_changed_elements(
    changed: DataFrame, elements: DataFrame, paging: PagingSpec
) -> DataFrame:
    """Attach pages of changed elements to the changed accounts.

    An account's elements are numbered, compared, collected and attached in a single shuffle. Only
    skewed accounts use the more expensive path that distributes their elements across tasks.
    """
    join_keys = ["account_id"]
    presence = changed.selectExpr(
        *join_keys, *(f"{side} IS NOT NULL AS has_{side}" for side in _SIDES)
    )
    has_account = "if(side = 'old', has_old, has_new)"

    def nest_unskewed(accounts: DataFrame, df: DataFrame) -> DataFrame:
        df = df.repartition(*join_keys).join(presence, join_keys).filter(has_account)
        rank = F.dense_rank().over(
            Window.partitionBy(*RELATION_KEY, "side").orderBy("element")
        )
        return paging.attach_uncrowded(
            accounts, _diff_elements(df.withColumn("position", rank - 1))
        )

    def nest_skewed(accounts: DataFrame, df: DataFrame) -> DataFrame:
        df = skew_join(df, presence, join_keys).filter(has_account)
        df = df.select(
            F.struct(*RELATION_KEY).alias("pair"), "side", "element"
        ).distinct()
        numbered = number_rows(df, ["pair", "side"], ["element"]).select("*", "pair.*")
        return paging.attach(accounts, materialize(_diff_elements(numbered)))

    hot_keys = paging.crowded_keys(elements)
    if hot_keys.isEmpty():
        return nest_unskewed(changed, elements)
    return union_all(
        nest(*(skew_join(df, hot_keys, join_keys, how) for df in (changed, elements)))
        for nest, how in ((nest_unskewed, "anti"), (nest_skewed, "semi"))
    )


def _element_delta() -> Column:
    address_op = change_operation(F.col("old.address"), F.col("new.address"))
    address_cells = _delta_cells(
        {field: f"address.{field}" for field in layout.ADDRESS_FIELDS}
    )
    return build_struct(
        {
            PARTY_ID: "party_id",
            OCCURRENCE: F.nullifzero("position"),
            "operation": change_operation(F.col("old"), F.col("new")),
            **_delta_cells(RELATION_CELLS),
            layout.ADDRESS_CELL: F.when(
                address_op.isNotNull(),
                build_struct({"operation": address_op, **address_cells}),
            ),
        }
    )


def _account_delta(source: str | Mapping[str, str]) -> Column:
    if isinstance(source, str):
        return delta_cell(F.col(f"old.{source}"), F.col(f"new.{source}"))
    cells = _delta_cells(source)
    if source is layout.TITLE_LINES:
        group = tagged_lines(cells, layout.TITLE_TAG, layout.TITLE_TEXT)
    else:
        group = build_struct(cells)
    return F.when(F.coalesce(*cells.values()).isNotNull(), group)


def build_messages_from_diff(
    changed: DataFrame,
    old: Extract,
    new: Extract,
    page_size: int,
    task_limit: int = TASK_ROW_LIMIT,
) -> DataFrame:
    """Build messages from a materialized :func:`diff_extracts` result.

    Any ``SEQUENCE_FIELDS`` present in ``changed`` are included in the payload.
    """
    nesting = NestingSpec("account_id", layout.RELATION_LIST, _element_delta())
    paging = PagingSpec(nesting, page_size, task_limit)
    payload = build_struct(
        {
            layout.CONTRACT_ID: "account_id",
            **{
                field: name
                for field, name in SEQUENCE_FIELDS.items()
                if name in changed.columns
            },
            "operation": "change_kind",
            **{
                field: _account_delta(source)
                for field, source in layout.ACCOUNT_FIELDS.items()
            },
            layout.RELATION_LIST: layout.RELATION_LIST,
        }
    )
    nested = _nest_changed_elements(
        changed,
        materialize(_union_elements(old, new), codec=HIGH_COMPRESSION_CODEC),
        paging,
    )
    return CONTRACT_CHANGE.encode(CONTRACT_CHANGE.wrap(nested, "account_id", payload))


def build_delta_messages(
    old: Extract, new: Extract, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Build one message per changed contract, or per page of ``page_size`` changed elements."""
    changed, old, new = diff_extracts(old, new)
    return build_messages_from_diff(
        materialize(changed, codec=HIGH_COMPRESSION_CODEC), old, new, page_size
    )
