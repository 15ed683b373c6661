"""DuckDB reference SQL for the streaming jobs' output after all input is processed."""

from __future__ import annotations

from accountwire.queries.changes_sql import ACCOUNT_SNAPSHOTS
from accountwire.queries.shared_sql import (
    ACCOUNT_VALUE_COLUMNS,
    ADDRESS_VALUE_COLUMNS,
    EVENTS,
    MESSAGES,
    union_feeds_sql,
    landed_records,
    last_row_per_key_sql,
    array_length_sql,
    names,
    new_value,
    to_utc_sql,
)

DELIVERY_TOTALS_SQL = union_feeds_sql(lambda feed: f"""
SELECT delivery_date, feed, count(DISTINCT file_name) AS file_count,
    count(*) FILTER (NOT malformed) AS loaded, count(*) FILTER (malformed) AS quarantined,
    count(DISTINCT {"account_id" if feed == "accounts" else "party_id"}) FILTER (NOT malformed)
        AS distinct_ids,
    max(load_date) FILTER (NOT malformed) AS max_load_date
FROM {landed_records(feed)} GROUP BY delivery_date, feed""")

LATEST_CONTRACTS_SQL = f"""
WITH usable AS (
    SELECT *, if(msg_value IS NULL, msg_time, event_time) AS as_of FROM {MESSAGES}
    WHERE msg_value IS NULL OR (major_version = 1 AND has_payload AND event_time IS NOT NULL))
SELECT msg_key, as_of, event_id, {new_value("sourceSystemIdentifier")} AS source_sys,
    {new_value("taxIdentifier", ".taxId")} AS tax_id,
    {new_value("contractBranchCode")} AS branch_code, {new_value("contractCountry")} AS country,
    coalesce({array_length_sql("$.payload.partyRelations")}, 0) AS element_count
FROM {last_row_per_key_sql("usable", "msg_key", "as_of, msg_partition, msg_offset")}
WHERE msg_value IS NOT NULL"""

UNIQUE_EVENTS_SQL = (
    f"SELECT DISTINCT msg_key, msg_value, event_id, event_time FROM {EVENTS}"
)

HOURLY_VOLUME_SQL = f"""
SELECT timezone('UTC', date_trunc('hour', {to_utc_sql("event_time")})) AS hour_start,
    {new_value("sourceSystemIdentifier")} AS source_sys, count(*) AS event_count,
    sum(strlen(msg_value))::BIGINT AS value_bytes,
    count(*) FILTER (msg_time > event_time + INTERVAL 3600 SECONDS) AS late_count
FROM {EVENTS} WHERE event_time IS NOT NULL GROUP BY hour_start, source_sys"""

_CHANGED_COLUMNS_SQL = ", ".join(
    f"if({name} IS DISTINCT FROM lag({name}) OVER by_date, '{name}', NULL)"
    for name in names(ACCOUNT_VALUE_COLUMNS)
)

ACCOUNT_CHANGE_LOG_SQL = f"""
SELECT account_id, load_date, if(previous_load_date IS NULL, 'INSERT', 'UPDATE') AS operation,
    previous_load_date, if(previous_load_date IS NULL, NULL, fields) AS changed_fields
FROM (
    SELECT account_id, load_date, lag(load_date) OVER by_date AS previous_load_date,
        concat_ws(',', {_CHANGED_COLUMNS_SQL}) AS fields
    FROM {ACCOUNT_SNAPSHOTS} WINDOW by_date AS (PARTITION BY account_id ORDER BY load_date))
WHERE previous_load_date IS NULL OR fields != ''"""

MATCHED_RELATIONS_SQL = f"""
SELECT r.*, a.party_id IS NOT NULL AS has_address, {ADDRESS_VALUE_COLUMNS}
FROM party_history r LEFT JOIN address_history a
    ON a.party_id = r.party_id AND a.load_date = r.load_date"""
