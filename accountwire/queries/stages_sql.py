"""DuckDB reference SQL for the output of each pipeline stage."""

from __future__ import annotations

from accountwire.queries.publishing_sql import CHANGED_PAYLOADS_SQL
from accountwire.queries.shared_sql import (
    ADDRESS_CELL,
    account_cells_sql,
    insert_cell_sql,
    contracts,
    elements,
    to_json_sql,
    format_timestamp_sql,
)

ACCOUNT_ROWS_SQL = "SELECT * FROM accounts"

ACTIVE_ROWS_SQL = "SELECT * FROM accounts WHERE active_ind = 1"

TITLE_LINES_SQL = """
SELECT account_id, 1 AS line_no, 'lgl_ttl_ln_1' AS line_type, legal_title_1 AS line_text
FROM accounts WHERE legal_title_1 IS NOT NULL
UNION ALL
SELECT account_id, if(legal_title_1 IS NULL, 1, 2), 'lgl_ttl_ln_2', legal_title_2
FROM accounts WHERE legal_title_2 IS NOT NULL"""

_CELLS = ", ".join(
    f"{to_json_sql(value)} AS {name}_cell"
    for name, value in zip(
        ["source", "start", "title", "tax", "branch", "country"],
        account_cells_sql().values(),
    )
)

ACTIVE_CELLS_SQL = f"SELECT account_id, {_CELLS} FROM accounts WHERE active_ind = 1"

RELATION_CELLS_SQL = f"""
SELECT account_id, party_id, {to_json_sql(insert_cell_sql("party_id"))} AS party_cell,
    {to_json_sql(insert_cell_sql("relation_type"))} AS type_cell,
    {to_json_sql(insert_cell_sql(format_timestamp_sql("relation_start_date")))} AS start_cell
FROM parties"""

ADDRESS_CELLS_SQL = (
    f"SELECT party_id, {to_json_sql(ADDRESS_CELL)} AS address_cell FROM party_address"
)

ELEMENTS_SQL = (
    f"SELECT account_id, party_id, element FROM {elements('parties', 'party_address')}"
)

CHANGED_ELEMENTS_SQL = f"""
{ELEMENTS_SQL}
WHERE account_id IN (SELECT msg_key FROM ({CHANGED_PAYLOADS_SQL}) WHERE change_kind != 'DELETE')"""

RELATION_LISTS_SQL = f"""
SELECT account_id, '[' || string_agg(element, ',' ORDER BY position) || ']' AS party_relations
FROM {elements("parties", "party_address")} WHERE account_id IS NOT NULL GROUP BY account_id"""

ASSEMBLED_CONTRACTS_SQL = (
    f"SELECT account_id, {_CELLS}, party_relations FROM {contracts()}"
)

_ACCOUNT_ROW_JSON = to_json_sql(
    f"""{{load_date: load_date, active_ind: active_ind, account_id: account_id,
    source_sys: source_sys, account_start_date: {format_timestamp_sql("account_start_date")},
    legal_title_1: legal_title_1, legal_title_2: legal_title_2, tax_id_type: tax_id_type,
    tax_id: tax_id, branch_code: branch_code, country: country}}"""
)
_CONTRACTS_WITH_EVENT_IDS = contracts(
    rf"""(SELECT *, regexp_replace(
    md5({_ACCOUNT_ROW_JSON} || row_number() OVER (PARTITION BY {_ACCOUNT_ROW_JSON})),
    '(.{{8}})(.{{4}}).(.{{3}}).(.{{3}})', '\1-\2-3\3-8\4-') AS event_id FROM accounts)"""
)
_HEADER_JSON = to_json_sql(
    """{eventIdentifier: event_id, eventType: 'Contract',
    majorSchemaVersion: 1, minorSchemaVersion: 0, eventDateTime: '2025-06-30T02:00:00+0000'}"""
)

EVENT_PARTS_SQL = f"SELECT {_HEADER_JSON} AS event_header, event_keys, payload FROM {_CONTRACTS_WITH_EVENT_IDS}"

MESSAGES_SQL = f"""
SELECT account_id AS key,
    '{{"eventHeader":' || {_HEADER_JSON} || ',"keys":' || event_keys || ',"payload":' || payload || '}}'
        AS value
FROM {_CONTRACTS_WITH_EVENT_IDS}"""

MESSAGE_FRAGMENTS_SQL = f"""
WITH placed AS (
    SELECT account_id, position, if(position = 1, '[', ',') || element AS piece,
        sum(strlen(piece)) OVER (PARTITION BY account_id ORDER BY position)
            - strlen(piece) AS start,
        position = count(*) OVER (PARTITION BY account_id) AS is_last
    FROM {elements("parties", "party_address")}),
parts AS (
    SELECT account_id, min(start) AS first,
        string_agg(piece, '' ORDER BY position) || if(bool_or(is_last), ']}}}}', '') AS text
    FROM placed GROUP BY account_id, start // 4096)
SELECT key, value::JSON ->> '$.eventHeader.eventIdentifier' AS event_id,
    if(first > 0, strlen(head) + first, 0)::BIGINT AS byte_offset, strlen(value) AS total_bytes,
    CASE WHEN first IS NULL THEN value WHEN first = 0 THEN head || text ELSE text END AS value
FROM (SELECT *, split_part(value, ',"partyRelations":[', 1) || ',"partyRelations":' AS head
    FROM ({MESSAGES_SQL}))
LEFT JOIN parts ON key = account_id"""

KAFKA_RECORDS_SQL = f"""
SELECT 'contracts' AS topic, account_id AS key, event_keys, payload FROM {contracts()}"""
