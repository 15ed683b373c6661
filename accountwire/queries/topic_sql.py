"""DuckDB reference SQL for the topic queries."""

from __future__ import annotations

from accountwire.queries.shared_sql import (
    EVENTS,
    MESSAGES,
    TITLES,
    instant,
    deduplicated_accounts_sql,
    last_row_per_key_sql,
    array_length_sql,
    new_value,
    to_utc_sql,
)

_ARRIVAL_ORDER = "msg_time, msg_partition, msg_offset"
_START_TIMESTAMP = instant(new_value("contractStartDateTime"))
_TITLE_LIST = """json_transform(event -> '$.payload.contractTitle.newValue',
    '[{"contractTitleLineType": "VARCHAR", "contractTitleLine": "VARCHAR"}]')"""

EVENT_SUMMARIES_SQL = f"""
SELECT event_id, event ->> '$.eventHeader.eventType' AS event_type, major_version, minor_version,
    event_time, event ->> '$.keys[0].keyValue' AS key_value,
    {new_value("contractIdentifier")} AS account_id,
    {new_value("sourceSystemIdentifier")} AS source_sys, {_START_TIMESTAMP} AS account_start_date,
    {new_value("taxIdentifier", ".taxId")} AS tax_id,
    {new_value("contractBranchCode")} AS branch_code, {new_value("contractCountry")} AS country,
    {array_length_sql("$.payload.contractTitle.newValue")} AS title_lines,
    {array_length_sql("$.payload.partyRelations")} AS element_count
FROM {EVENTS}"""

MESSAGE_STATUSES_SQL = rf"""
SELECT msg_partition, msg_offset, CASE
    WHEN msg_value IS NULL THEN 'tombstone'
    WHEN event IS NULL THEN 'not_json'
    WHEN event_id IS NULL OR (event ->> '$.eventHeader.eventType') IS DISTINCT FROM 'Contract'
        OR event_time IS NULL
        OR NOT regexp_matches(event ->> '$.eventHeader.eventDateTime', ':\d\d[+-]\d{{4}}$')
        THEN 'bad_header'
    WHEN major_version IS DISTINCT FROM 1 THEN 'bad_version'
    WHEN {new_value("contractIdentifier")} IS NULL THEN 'no_contract_id'
    WHEN msg_key IS DISTINCT FROM {new_value("contractIdentifier")}
        OR (event ->> '$.keys[0].keyValue') IS DISTINCT FROM msg_key THEN 'key_mismatch'
    ELSE 'valid' END AS status
FROM {MESSAGES}"""

COMPACTED_TOPIC_SQL = f"""
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY msg_partition, msg_key) - 1 AS superseded
    FROM topic_messages)
SELECT msg_partition, msg_key, msg_offset, msg_time, msg_value, superseded
FROM {last_row_per_key_sql("counted", "msg_partition, msg_key", "msg_offset")} WHERE msg_value IS NOT NULL"""


def _title_line_sql(line_type: str) -> str:
    lines = f"list_filter({_TITLE_LIST}, lambda line: line.contractTitleLineType = '{line_type}')"
    return f"{lines}[1].contractTitleLine"


RESTORED_ACCOUNTS_SQL = f"""
WITH usable AS (FROM {MESSAGES} WHERE msg_value IS NULL OR (major_version = 1 AND has_payload))
SELECT msg_key AS account_id, {new_value("sourceSystemIdentifier")} AS source_sys,
    {_START_TIMESTAMP} AS account_start_date, {_title_line_sql("lgl_ttl_ln_1")} AS legal_title_1,
    {_title_line_sql("lgl_ttl_ln_2")} AS legal_title_2,
    {new_value("taxIdentifier", ".taxIdType")} AS tax_id_type,
    {new_value("taxIdentifier", ".taxId")} AS tax_id,
    {new_value("contractBranchCode")} AS branch_code, {new_value("contractCountry")} AS country
FROM {last_row_per_key_sql("usable", "msg_key", _ARRIVAL_ORDER)} WHERE msg_value IS NOT NULL"""

_ELEMENTS = rf"""(
SELECT msg_partition, msg_offset, element_no::INT AS element_no, account_id,
    e ->> '$.partyIdentifier.newValue' AS party_id,
    e ->> '$.partyRelationshipType.newValue' AS relation_type,
    {instant("(e ->> '$.partyRelationStartDateTime.newValue')")} AS relation_start_date,
    coalesce(json_type(e, '$.partyAddress') = 'OBJECT', false) AS has_address,
    e ->> '$.partyAddress.newValue.addressLine1' AS address_line_1,
    e ->> '$.partyAddress.newValue.addressLine2' AS address_line_2,
    e ->> '$.partyAddress.newValue.addressCity' AS city,
    e ->> '$.partyAddress.newValue.addressPostalCode' AS postal_code,
    e ->> '$.partyAddress.newValue.addressCountry' AS country_of_address,
    try_cast(regexp_extract(e ->> '$.partyAddress.newValue.addressStartDate', '^\d{{4}}-\d\d-\d\d$')
        AS DATE) AS address_start_date,
    coalesce(json_type(e, '$.partyAddress.newValue') = 'OBJECT', false) AS has_address_value
FROM (
    SELECT msg_partition, msg_offset, {new_value("contractIdentifier")} AS account_id,
        unnest(list) AS e, generate_subscripts(list, 1) AS element_no
    FROM (SELECT *, event -> '$.payload.partyRelations[*]' AS list FROM {EVENTS})))"""

EVENT_RELATIONS_SQL = f"SELECT * EXCLUDE (has_address_value) FROM {_ELEMENTS}"


def _sorted_elements_sql(has_address: str) -> str:
    return f"""list_sort(list(to_json([party_id, relation_type,
        epoch_ms(date_trunc('millisecond', relation_start_date))::VARCHAR, ({has_address})::VARCHAR,
        address_line_1, address_line_2, city, postal_code, country_of_address,
        address_start_date::VARCHAR])::VARCHAR))"""


_COMPARED_FIELDS = {
    "contractIdentifier": ("f.account_id", new_value("contractIdentifier")),
    "sourceSystemIdentifier": ("source_sys", new_value("sourceSystemIdentifier")),
    "contractStartDateTime": (
        "date_trunc('millisecond', account_start_date)",
        f"date_trunc('millisecond', {_START_TIMESTAMP})",
    ),
    "contractTitle": (TITLES, _TITLE_LIST),
    "taxIdentifier": (
        "{taxIdType: tax_id_type, taxId: tax_id}",
        """json_transform(event -> '$.payload.taxIdentifier.newValue',
            '{"taxIdType": "VARCHAR", "taxId": "VARCHAR"}')""",
    ),
    "contractBranchCode": ("branch_code", new_value("contractBranchCode")),
    "contractCountry": ("country", new_value("contractCountry")),
    "partyRelations": ("fresh_list", "published_list"),
}
_MISMATCHED_FIELDS_SQL = ", ".join(
    f"if({expected} IS DISTINCT FROM {published}, '{field}', NULL)"
    for field, (expected, published) in _COMPARED_FIELDS.items()
)

PAYLOAD_COMPARISON_SQL = f"""
WITH fresh AS (
    FROM {deduplicated_accounts_sql()} LEFT JOIN (
        SELECT account_id, {_sorted_elements_sql("a.party_id IS NOT NULL")} AS fresh_list
        FROM parties LEFT JOIN party_address a USING (party_id) GROUP BY account_id
    ) USING (account_id)),
published AS (
    FROM {last_row_per_key_sql(MESSAGES, "msg_key", _ARRIVAL_ORDER)} LEFT JOIN (
        SELECT msg_partition, msg_offset, {_sorted_elements_sql("has_address_value")} AS published_list
        FROM {_ELEMENTS} GROUP BY msg_partition, msg_offset
    ) USING (msg_partition, msg_offset) WHERE event IS NOT NULL),
compared AS (
    SELECT f.account_id, msg_key, concat_ws(',', {_MISMATCHED_FIELDS_SQL}) AS fields
    FROM fresh f FULL JOIN published ON f.account_id = msg_key)
SELECT coalesce(c.account_id, msg_key) AS account_id,
    CASE WHEN msg_key IS NULL THEN 'unpublished' WHEN c.account_id IS NULL THEN 'obsolete'
        WHEN fields = '' THEN 'same' ELSE 'different' END AS status,
    if(status = 'different', fields, NULL) AS differing_fields
FROM compared c"""

DUPLICATE_AUDIT_SQL = f"""
WITH events AS (FROM {EVENTS} WHERE event_id IS NOT NULL),
payloads AS (
    SELECT msg_partition, msg_offset,
        list_sort(list(to_json([fullkey, node.type, atom::VARCHAR])::VARCHAR)) AS payload
    FROM events, json_tree(event -> '$.payload') node
    WHERE json_type(event, '$.payload') != 'NULL' GROUP BY msg_partition, msg_offset),
judged AS (
    SELECT msg_time, CASE
        WHEN row_number() OVER (PARTITION BY event_id ORDER BY {_ARRIVAL_ORDER}) > 1 THEN 'redelivered'
        WHEN msg_key IS NOT NULL AND payload IS NOT NULL
            AND row_number() OVER (PARTITION BY msg_key, payload ORDER BY {_ARRIVAL_ORDER}) > 1
            THEN 'resent'
        ELSE 'fresh' END AS kind
    FROM events LEFT JOIN payloads USING (msg_partition, msg_offset))
SELECT {to_utc_sql("msg_time")}::DATE AS sent_date, count(*) AS event_count,
    count(*) FILTER (kind = 'fresh') AS fresh,
    count(*) FILTER (kind = 'redelivered') AS redelivered,
    count(*) FILTER (kind = 'resent') AS resent
FROM judged GROUP BY sent_date"""

_VALUE_FIELD_PATTERN = "(newValue|oldValue)"
_DECLARED_PATH_PATTERN = "|".join(
    [
        r"eventHeader\.(event(Identifier|Type|DateTime)|(major|minor)SchemaVersion)",
        r"keys\[\]\.key(Field|Value)",
        r"payload\.(contract(Identifier|StartDateTime|BranchCode|Country)|sourceSystemIdentifier"
        r"|partyRelations\[\]\.party(Identifier|RelationshipType|RelationStartDateTime))"
        rf"\.(operation|{_VALUE_FIELD_PATTERN})",
        rf"payload\.contractTitle\.(operation|{_VALUE_FIELD_PATTERN}\[\]\.contractTitleLine(Type)?)",
        rf"payload\.taxIdentifier\.(operation|{_VALUE_FIELD_PATTERN}\.taxId(Type)?)",
        rf"payload\.partyRelations\[\]\.partyAddress\.(operation|{_VALUE_FIELD_PATTERN}"
        r"\.address(Line1|Line2|City|PostalCode|Country|StartDate))",
    ]
)

FIELD_PATHS_SQL = rf"""
SELECT coalesce(major_version || '.' || minor_version, 'unknown') AS schema_version,
    regexp_replace(fullkey[3:], '\[\d+\]', '[]', 'g') AS field_path,
    count(DISTINCT (msg_partition, msg_offset)) AS event_count,
    regexp_full_match(field_path, '{_DECLARED_PATH_PATTERN}') AS declared
FROM {EVENTS} e, json_tree(e.event) node WHERE node.type NOT IN ('OBJECT', 'ARRAY', 'NULL')
GROUP BY schema_version, field_path"""

PARTITION_LOAD_SQL = """
SELECT msg_partition, count(*) AS message_count, count(*) - count(msg_value) AS tombstones,
    coalesce(sum(strlen(msg_value)), 0)::BIGINT AS value_bytes,
    count(DISTINCT msg_key) AS key_count,
    any_value(top_key) AS top_key, coalesce(any_value(messages), 0) AS top_key_messages,
    count(*) / (SELECT count(*) FROM topic_messages) AS message_share
FROM topic_messages LEFT JOIN (
    SELECT msg_partition, msg_key AS top_key, count(*) AS messages
    FROM topic_messages WHERE msg_key IS NOT NULL GROUP BY msg_partition, msg_key
    QUALIFY row_number() OVER (PARTITION BY msg_partition ORDER BY messages DESC, msg_key) = 1
) USING (msg_partition) GROUP BY msg_partition"""
