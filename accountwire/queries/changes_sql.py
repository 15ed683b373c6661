"""DuckDB reference SQL for the change queries."""

from __future__ import annotations

from accountwire.queries.shared_sql import (
    ACCOUNT_VALUE_COLUMNS,
    ADDRESS_VALUE_COLUMNS,
    deduplicated_accounts_sql,
    deduplicated_relations_sql,
    latest_extract_sql,
    last_row_per_key_sql,
    names,
    to_utc_sql,
)

ACCOUNT_SNAPSHOTS = last_row_per_key_sql(
    "account_history", "account_id, load_date", ACCOUNT_VALUE_COLUMNS
)


def _fields(accounts: str) -> str:
    start_date_sql = f"strftime({to_utc_sql('account_start_date')}, '%Y-%m-%dT%H:%M:%S.%fZ') AS account_start_date"
    return f"""(FROM (
        SELECT * EXCLUDE (load_date) REPLACE (active_ind::VARCHAR AS active_ind, {start_date_sql})
        FROM {deduplicated_accounts_sql(accounts)}
    ) UNPIVOT INCLUDE NULLS (value FOR field_name IN ({ACCOUNT_VALUE_COLUMNS})))"""


def _operation(join_key: str) -> str:
    return f"""CASE WHEN o.{join_key} IS NULL THEN 'INSERT' WHEN n.{join_key} IS NULL THEN 'DELETE'
        ELSE 'UPDATE' END"""


FIELD_CHANGES_SQL = f"""
SELECT account_id, field_name, {_operation("account_id")} AS operation,
    o.value AS old_value, n.value AS new_value
FROM {_fields(latest_extract_sql("account_history"))} o
FULL JOIN {_fields("accounts")} n USING (account_id, field_name)
WHERE operation != 'UPDATE' OR old_value IS DISTINCT FROM new_value"""

RELATION_CHANGES_SQL = f"""
SELECT account_id, party_id, {_operation("party_id")} AS operation,
    o.relation_type AS old_type, n.relation_type AS new_type,
    o.relation_start_date AS old_start, n.relation_start_date AS new_start
FROM {deduplicated_relations_sql(latest_extract_sql("party_history"))} o
FULL JOIN {deduplicated_relations_sql()} n USING (account_id, party_id)
WHERE operation != 'UPDATE'
    OR old_type IS DISTINCT FROM new_type OR old_start IS DISTINCT FROM new_start"""

ADDRESS_CHANGE_FANOUT_SQL = f"""
WITH o AS (SELECT party_id, {ADDRESS_VALUE_COLUMNS} FROM {latest_extract_sql("address_history")}),
n AS (SELECT party_id, {ADDRESS_VALUE_COLUMNS} FROM party_address),
changed AS ((FROM o EXCEPT FROM n) UNION (FROM n EXCEPT FROM o))
SELECT account_id, count(DISTINCT party_id) AS changed_parties, min(party_id) AS first_party_id
FROM parties SEMI JOIN changed USING (party_id) SEMI JOIN accounts USING (account_id)
GROUP BY account_id"""

_EXTRACTS = """(SELECT load_date, row_number() OVER (ORDER BY load_date) AS extract_no
    FROM (SELECT DISTINCT load_date FROM account_history WHERE load_date IS NOT NULL))"""

ACCOUNT_VERSIONS_SQL = f"""
WITH extracts AS {_EXTRACTS},
runs AS (
    SELECT *, extract_no - row_number() OVER (
        PARTITION BY account_id, {ACCOUNT_VALUE_COLUMNS} ORDER BY extract_no) AS run
    FROM {ACCOUNT_SNAPSHOTS} JOIN extracts USING (load_date)),
versions AS (
    SELECT account_id, {ACCOUNT_VALUE_COLUMNS}, run,
        min(load_date) AS valid_from, max(extract_no) AS last_no
    FROM runs GROUP BY ALL)
SELECT account_id,
    row_number() OVER (PARTITION BY account_id ORDER BY valid_from)::INT AS version_no,
    valid_from, load_date AS valid_to, {ACCOUNT_VALUE_COLUMNS}
FROM versions LEFT JOIN extracts ON extract_no = last_no + 1"""

EXTRACT_CHURN_SQL = f"""
WITH extracts AS {_EXTRACTS},
seen AS (
    SELECT account_id, extract_no, count(*) FILTER (active_ind = 1) > 0 AS is_active,
        min(extract_no) OVER (PARTITION BY account_id) AS first_no
    FROM account_history JOIN extracts USING (load_date) WHERE account_id IS NOT NULL
    GROUP BY account_id, extract_no),
moves AS (
    SELECT coalesce(n.extract_no, o.extract_no + 1) AS extract_no, n.first_no,
        n.is_active, o.is_active AS was_active
    FROM seen n FULL JOIN seen o ON n.account_id = o.account_id AND n.extract_no = o.extract_no + 1)
SELECT load_date, count(is_active) AS present, count(*) FILTER (is_active) AS active,
    count(*) FILTER (first_no = extract_no) AS first_seen,
    count(*) FILTER (first_no < extract_no AND was_active IS NULL) AS returned,
    count(was_active) FILTER (is_active IS NULL) AS vanished,
    count(*) FILTER (is_active AND NOT was_active) AS activated,
    count(*) FILTER (was_active AND NOT is_active) AS deactivated
FROM extracts LEFT JOIN moves USING (extract_no) GROUP BY load_date"""

_LATEST_FIRST = ", ".join(
    f"a.{column} DESC NULLS LAST"
    for column in names(f"address_start_date, load_date, {ADDRESS_VALUE_COLUMNS}")
)

ADDRESS_AT_START_SQL = f"""
SELECT account_id, r.party_id, relation_start_date, {ADDRESS_VALUE_COLUMNS}
FROM (SELECT *, row_number() OVER () AS row_no FROM parties) r
LEFT JOIN (FROM party_address UNION ALL FROM address_history) a
    ON a.party_id = r.party_id AND address_start_date <= {to_utc_sql("relation_start_date")}::DATE
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY {_LATEST_FIRST}) = 1"""
