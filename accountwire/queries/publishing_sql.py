"""DuckDB reference SQL for the publishing queries, excluding random IDs and run timestamps."""

from __future__ import annotations

from collections.abc import Iterable

from accountwire.queries.quality_sql import CONTROL_TOTALS_SQL
from accountwire.queries.shared_sql import (
    ADDRESS_VALUE_COLUMNS,
    HEADERS,
    MESSAGES,
    account_cells_sql,
    insert_cell_sql,
    contracts,
    union_feeds_sql,
    to_json_sql,
    deduplicated_accounts_sql,
    latest_addresses_sql,
    deduplicated_relations_sql,
    landed_records,
    latest_extract_sql,
    last_row_per_key_sql,
)
from accountwire.queries.topic_sql import PAYLOAD_COMPARISON_SQL

CONTRACT_PAYLOADS_SQL = f"SELECT account_id AS msg_key, payload FROM {contracts()}"

CONTRACT_EVENTS_SQL = f"""
SELECT account_id AS msg_key, 'Contract' AS event_type, 1 AS major_version, 0 AS minor_version,
    event_keys, payload
FROM {contracts()}"""

_HISTORICAL_CONTRACTS = contracts(
    "account_history", "party_history", "address_history", same="load_date"
)

HISTORICAL_PAYLOADS_SQL = f"""
SELECT load_date, account_id AS msg_key, payload FROM {_HISTORICAL_CONTRACTS} WHERE load_date IS NOT NULL"""

SINGLE_DATE_PAYLOADS_SQL = f"""
SELECT msg_key, payload FROM ({HISTORICAL_PAYLOADS_SQL}) WHERE load_date = DATE '2025-06-16'"""

DELIVERY_PAYLOADS_SQL = f"""
SELECT delivery_date, account_id AS msg_key, payload
FROM {contracts(*map(landed_records, ["accounts", "parties", "party_address"]), "delivery_date")}
WHERE delivery_date NOT IN (
    {union_feeds_sql(lambda feed: f"SELECT delivery_date FROM {landed_records(feed)} WHERE malformed")}
)"""

_MALFORMED_FLAGS_SQL = union_feeds_sql(
    lambda feed: f"SELECT delivery_date, feed, malformed FROM {landed_records(feed)}"
)

RUN_COUNTS_SQL = f"""
WITH counted AS (
    SELECT delivery_date, feed, count(malformed) AS record_count,
        count(*) FILTER (malformed) AS malformed_count
    FROM (SELECT DISTINCT delivery_date, unnest({list(HEADERS)}) AS feed FROM landing_lines)
    LEFT JOIN ({_MALFORMED_FLAGS_SQL}) USING (delivery_date, feed) GROUP BY ALL)
SELECT *, if(max(malformed_count) OVER run > 0, 0,
    max(if(feed = 'accounts', record_count, 0)) OVER run) AS run_events
FROM counted WINDOW run AS (PARTITION BY delivery_date)"""

DEDUPLICATED_PAYLOADS_SQL = f"""
SELECT account_id AS msg_key, payload
FROM {contracts(deduplicated_accounts_sql(), deduplicated_relations_sql(), latest_addresses_sql())} WHERE active_ind = 1"""

MASKED_PAYLOADS_SQL = f"""
WITH masked_accounts AS (
    SELECT * REPLACE (
        sha256('test-secret' || legal_title_1) AS legal_title_1,
        sha256('test-secret' || legal_title_2) AS legal_title_2,
        if(length(tax_id) > 4, repeat('*', length(tax_id) - 4) || right(tax_id, 4),
            repeat('*', length(tax_id))) AS tax_id)
    FROM accounts),
masked_addresses AS (
    SELECT * REPLACE (NULL::VARCHAR AS address_line_1, NULL::VARCHAR AS address_line_2,
        NULL::VARCHAR AS postal_code)
    FROM party_address)
SELECT account_id AS msg_key, payload
FROM {contracts("masked_accounts", "parties", "masked_addresses")}"""

PAGED_PAYLOADS_SQL = f"""
SELECT account_id AS msg_key, coalesce(page, 1)::INT AS page_no,
    coalesce(pages, 1)::INT AS page_count, payload
FROM {contracts(page_size=20)}"""

PAGE_ARRIVALS_SQL = f"""
SELECT msg_key, row_number() OVER (PARTITION BY msg_key ORDER BY page_no) AS arrival_no, page_no,
    page_count
FROM ({PAGED_PAYLOADS_SQL})"""

SIZE_ROUTES_SQL = f"""
SELECT account_id AS msg_key, coalesce(element_count, 0) AS element_count,
    strlen(payload) AS payload_bytes, if(payload_bytes <= 8192, 'topic', 'oversize') AS route
FROM {contracts()}"""


def _distinct_payloads_sql(accounts: str, relations: str, addresses: str) -> str:
    start_date_sql = (
        "date_trunc('millisecond', relation_start_date) AS relation_start_date"
    )
    return contracts(
        deduplicated_accounts_sql(accounts),
        f"(SELECT DISTINCT account_id, party_id, relation_type, {start_date_sql} FROM {relations})",
        f"(SELECT DISTINCT party_id, {ADDRESS_VALUE_COLUMNS} FROM {addresses})",
    )


_PREVIOUS_EXTRACT_SUBQUERIES = [
    latest_extract_sql(table, "account_history")
    for table in ("account_history", "party_history", "address_history")
]


def _changed_payloads_sql(old_tables: Iterable[str], new_tables: Iterable[str]) -> str:
    return f"""
SELECT account_id AS msg_key,
    CASE WHEN o.payload IS NULL THEN 'INSERT' WHEN n.payload IS NULL THEN 'DELETE' ELSE 'UPDATE' END
        AS change_kind,
    n.payload
FROM {_distinct_payloads_sql(*old_tables)} o
FULL JOIN {_distinct_payloads_sql(*new_tables)} n USING (account_id)
WHERE o.payload IS DISTINCT FROM n.payload"""


def _historical_extract_subqueries(load_date: str) -> list[str]:
    tables = "account_history", "party_history", "address_history"
    return [
        f"(SELECT * FROM {table} WHERE load_date = DATE '{load_date}')"
        for table in tables
    ]


CHANGED_PAYLOADS_SQL = _changed_payloads_sql(
    _PREVIOUS_EXTRACT_SUBQUERIES, ["accounts", "parties", "party_address"]
)

HISTORICAL_CHANGES_SQL = _changed_payloads_sql(
    _historical_extract_subqueries("2025-06-16"),
    _historical_extract_subqueries("2025-06-23"),
)

CORRECTIONS_SQL = f"""
SELECT account_id AS msg_key, status AS reason, payload
FROM ({PAYLOAD_COMPARISON_SQL}) LEFT JOIN {contracts(deduplicated_accounts_sql())} USING (account_id)
WHERE status != 'same'
UNION ALL
SELECT msg_key, 'unreadable', NULL
FROM {last_row_per_key_sql(MESSAGES, "msg_key", "msg_time, msg_partition, msg_offset")}
    ANTI JOIN accounts ON msg_key = account_id
WHERE msg_value IS NOT NULL AND event IS NULL"""

RECONCILED_TOTALS_SQL = f"""
SELECT source_sys, total_name, expected, expected AS published, true AS matches
FROM (UNPIVOT ({CONTROL_TOTALS_SQL}) ON COLUMNS(* EXCLUDE source_sys)
    INTO NAME total_name VALUE expected)"""

_PARTY_ENTRY_JSON = to_json_sql(
    f"""{{contractIdentifier: {insert_cell_sql("account_id")},
    partyRelationshipType: {insert_cell_sql("relation_type")}, sourceSystemIdentifier: {insert_cell_sql("source_sys")},
    activeIndicator: {insert_cell_sql("active_ind")}}}"""
)

PARTY_PAGES_SQL = f"""
SELECT party_id AS msg_key, ((position - 1) // 100 + 1)::INT AS page_no,
    count(*) OVER (PARTITION BY party_id)::INT AS page_count,
    '[' || string_agg(entry, ',' ORDER BY position) || ']' AS entries
FROM (
    SELECT party_id, {_PARTY_ENTRY_JSON} AS entry, row_number() OVER (
        PARTITION BY party_id ORDER BY account_id, relation_type NULLS FIRST) AS position
    FROM (SELECT DISTINCT party_id, account_id, relation_type FROM parties
        WHERE party_id IS NOT NULL)
    JOIN {deduplicated_accounts_sql()} USING (account_id))
GROUP BY party_id, page_no"""

_ORDER_LINE_JSON = to_json_sql(
    f"""{{lineNumber: {insert_cell_sql("l_linenumber")},
    partIdentifier: {insert_cell_sql("l_partkey")}, supplier: CASE WHEN s_suppkey IS NOT NULL
    THEN {insert_cell_sql("{supplierIdentifier: s_suppkey, supplierName: s_name}")} END}}"""
)
_ORDER_JSON = to_json_sql(
    f"""{{orderIdentifier: {insert_cell_sql("o_orderkey")},
    orderStatus: {insert_cell_sql("o_orderstatus")}, orderDate: {insert_cell_sql("o_orderdate::DATE")}}}"""
)

ORDER_PAYLOADS_SQL = f"""
SELECT o_orderkey::VARCHAR AS msg_key,
    left({_ORDER_JSON}, -1) || coalesce(',"orderLines":[' || lines || ']', '') || '}}' AS payload
FROM orders LEFT JOIN (
    SELECT l_orderkey, string_agg({_ORDER_LINE_JSON}, ','
        ORDER BY l_linenumber NULLS FIRST, l_partkey NULLS FIRST, s_suppkey NULLS FIRST) AS lines
    FROM lineitem LEFT JOIN supplier ON l_suppkey = s_suppkey GROUP BY l_orderkey
) ON o_orderkey = l_orderkey"""

ACTIVE_BODIES_SQL = f"""
SELECT account_id, '{{"keys":' || event_keys || ',"payload":' || payload || '}}' AS body
FROM {contracts(zone="+05:30")} WHERE active_ind = 1"""

CONTRACT_DOCUMENTS_SQL = f"""
SELECT account_id, {to_json_sql(account_cells_sql()["contractTitle"])} AS title_cell,
    {to_json_sql(account_cells_sql()["taxIdentifier"])} AS tax_cell, party_relations,
    element_count::INT AS element_count
FROM {contracts()}"""


def _refreshed_payloads_sql(date_predicate: str) -> str:
    """Build SQL for all payloads after merging the valid deliveries matching ``date_predicate``."""

    def snapshot_sql(feed: str, merge_key: str) -> str:
        rows_sql = f"""SELECT {HEADERS[feed]}, DATE '0001-01-01' AS as_of FROM {feed} UNION ALL
            SELECT {HEADERS[feed]}, delivery_date FROM {feed}_records
            SEMI JOIN sound USING (delivery_date) WHERE delivery_date {date_predicate}"""
        return f"(FROM ({rows_sql}) QUALIFY as_of = max(as_of) OVER (PARTITION BY {merge_key}))"

    return _distinct_payloads_sql(
        snapshot_sql("accounts", "account_id"),
        snapshot_sql("parties", "account_id"),
        snapshot_sql("party_address", "party_id"),
    )


def _delivery_changes_sql(delivery_date: str) -> str:
    """Build SQL for the payloads inserted or updated by the delivery on ``delivery_date``."""
    record_ctes = ", ".join(
        f"{feed}_records AS MATERIALIZED {landed_records(feed)}" for feed in HEADERS
    )
    malformed_flags_sql = union_feeds_sql(
        lambda feed: f"SELECT delivery_date, malformed FROM {feed}_records"
    )
    return f"""
WITH {record_ctes},
sound AS (SELECT delivery_date FROM ({malformed_flags_sql}) GROUP BY ALL HAVING NOT bool_or(malformed))
SELECT DATE '{delivery_date}' AS delivery_date, account_id AS msg_key,
    if(o.payload IS NULL, 'INSERT', 'UPDATE') AS change_kind, n.payload
FROM {_refreshed_payloads_sql(f"<= '{delivery_date}'")} n LEFT JOIN {_refreshed_payloads_sql(f"< '{delivery_date}'")} o USING (account_id)
WHERE o.payload IS DISTINCT FROM n.payload"""


# Covers the four delivery dates in the sample tables.
REFRESHED_PAYLOADS_SQL = " UNION ALL ".join(
    f"({_delivery_changes_sql(f'2025-07-0{day}')})" for day in range(1, 5)
)
