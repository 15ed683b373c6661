"""Party and order messages, built with the same cells, nesting and envelope as contracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountwire.functions.cells import insert_cell, insert_cells
from accountwire.functions.columns import build_struct
from accountwire.operators.envelope import Envelope
from accountwire.operators.joins import skew_join
from accountwire.operators.latest import drop_null_keys
from accountwire.operators.nesting import Lookup, NestingSpec, PagingSpec
from accountwire.plans.contracts import RELATION_KEY, current_accounts

PARTY = Envelope(event_type="Party", key_field="partyIdentifier", always_paged=True)
PARTY_LIST = "contracts"
ORDER = Envelope(event_type="Order", key_field="orderIdentifier")


def party_messages(
    accounts: DataFrame, relations: DataFrame, page_size: int = 100
) -> DataFrame:
    """Build paginated messages listing each party's known accounts, once per relation type."""
    valid_relations = drop_null_keys(relations, RELATION_KEY).select(
        *RELATION_KEY, "relation_type"
    )
    party_accounts = skew_join(
        valid_relations.distinct(),
        current_accounts(accounts, "source_sys", "active_ind"),
        ["account_id"],
    )
    fields = {
        "contractIdentifier": "account_id",
        "partyRelationshipType": "relation_type",
        "sourceSystemIdentifier": "source_sys",
        "activeIndicator": "active_ind",
    }
    nesting = NestingSpec("party_id", PARTY_LIST, build_struct(insert_cells(fields)))
    pages = PagingSpec(nesting, page_size).collect(party_accounts)
    payload = build_struct(
        {"partyIdentifier": insert_cell("party_id"), PARTY_LIST: PARTY_LIST}
    )
    return PARTY.encode(PARTY.wrap(pages, "party_id", payload))


def order_messages(
    orders: DataFrame, lines: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Build one message per order, with nested line items and their suppliers."""
    supplier = build_struct(
        {"supplierIdentifier": "s_suppkey", "supplierName": "s_name"}
    )
    supplier_lookup = suppliers.select(
        F.col("s_suppkey").alias("l_suppkey"), supplier.alias("supplier")
    )
    line = build_struct(
        {
            **insert_cells(
                {"lineNumber": "l_linenumber", "partIdentifier": "l_partkey"}
            ),
            "supplier": F.when(F.isnotnull("supplier"), insert_cell("supplier")),
        }
    )
    orders_with_lines = NestingSpec("o_orderkey", "orderLines", line).attach(
        orders.select("o_orderkey", "o_orderstatus", "o_orderdate"),
        lines.selectExpr(
            "l_orderkey AS o_orderkey", "l_linenumber", "l_partkey", "l_suppkey"
        ),
        Lookup(supplier_lookup, "l_suppkey"),
    )
    cells = insert_cells(
        {
            "orderIdentifier": "o_orderkey",
            "orderStatus": "o_orderstatus",
            "orderDate": F.col("o_orderdate").cast("date"),
        }
    )
    payload = build_struct({**cells, "orderLines": "orderLines"})
    return ORDER.encode(ORDER.wrap(orders_with_lines, "o_orderkey", payload))
