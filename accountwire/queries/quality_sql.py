"""DuckDB reference SQL for the data quality checks."""

from __future__ import annotations

from accountwire.queries.shared_sql import (
    ACCOUNT_VALUE_COLUMNS,
    ADDRESS_VALUE_COLUMNS,
    HEADERS,
    names,
    to_utc_sql,
)

ACTIVE_COUNT_SQL = """
SELECT count(*) FILTER (active_ind = 1) AS active_rows, count(*) AS all_rows FROM accounts"""


def _column_profile_sql(table: str, column: str) -> str:
    is_text = not column.endswith(("_date", "_ind"))
    blank_count = (
        f"count(*) FILTER (regexp_full_match({column}, ' *'))" if is_text else "NULL"
    )
    max_length = f"max(length({column}))" if is_text else "NULL"
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
    count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
    {blank_count}::BIGINT AS blank_count, {max_length}::INT AS max_length
FROM {table}"""


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    _column_profile_sql(table, column)
    for table, header in HEADERS.items()
    for column in names(header)
)


def _duplicate_keys_sql(
    table: str, account_key: str, party_key: str, value_columns: str
) -> str:
    keys_not_null = " AND ".join(
        f"{key} IS NOT NULL" for key in (account_key, party_key) if key != "NULL"
    )
    return f"""
SELECT '{table}' AS table_name, {account_key}::VARCHAR AS account_id, {party_key}::VARCHAR AS party_id,
    count(*) AS row_count, count(DISTINCT ({value_columns})) AS variants,
    count(DISTINCT load_date) AS load_dates
FROM {table} WHERE {keys_not_null} GROUP BY ALL HAVING count(*) > 1"""


DUPLICATE_KEYS_SQL = " UNION ALL ".join(
    [
        _duplicate_keys_sql("accounts", "account_id", "NULL", ACCOUNT_VALUE_COLUMNS),
        _duplicate_keys_sql(
            "parties", "account_id", "party_id", "relation_type, relation_start_date"
        ),
        _duplicate_keys_sql("party_address", "NULL", "party_id", ADDRESS_VALUE_COLUMNS),
    ]
)

UNMATCHED_ROWS_SQL = " UNION ALL ".join(
    f"""
SELECT '{kind}' AS kind, {join_key} AS unmatched_id, count(*) AS row_count
FROM {left_table} ANTI JOIN {right_table} USING ({join_key}) GROUP BY {join_key}"""
    for kind, left_table, right_table, join_key in [
        ("account_without_relation", "accounts", "parties", "account_id"),
        ("relation_without_account", "parties", "accounts", "account_id"),
        ("relation_without_address", "parties", "party_address", "party_id"),
        ("address_without_relation", "party_address", "parties", "party_id"),
    ]
)

_ELEMENT_COUNTS = """(
    SELECT account_id, count(*) AS elements, count(*) - count(a.party_id) AS bare
    FROM parties LEFT JOIN party_address a USING (party_id) GROUP BY account_id)"""

CONTROL_TOTALS_SQL = f"""
SELECT source_sys, count(*) AS event_count, count(*) - count(account_id) AS null_keys,
    count(*) - count(elements) AS without_relations,
    coalesce(sum(elements), 0)::BIGINT AS element_count,
    coalesce(sum(bare), 0)::BIGINT AS without_address,
    count(legal_title_1) + count(legal_title_2) AS title_lines
FROM accounts LEFT JOIN {_ELEMENT_COUNTS} USING (account_id) GROUP BY source_sys"""

LARGEST_CONTRACTS_SQL = f"""
SELECT account_id, row_number() OVER (ORDER BY elements DESC, account_id)::INT AS size_rank,
    elements AS element_count, relation_rows, event_count
FROM {_ELEMENT_COUNTS}
JOIN (SELECT account_id, count(*) AS relation_rows FROM parties GROUP BY ALL) USING (account_id)
JOIN (SELECT account_id, count(*) AS event_count FROM accounts GROUP BY ALL) USING (account_id)
QUALIFY size_rank <= 100"""

_VIOLATION_CONDITIONS = {
    "account_id": "regexp_full_match(account_id, '[0-9]{10}') IS NOT TRUE",
    "active_ind": "(active_ind IN (0, 1)) IS NOT TRUE",
    "source_sys": "(source_sys IN ('COR', 'COH', 'BDL', 'ADS', 'CML')) IS NOT TRUE",
    "tax_id_type": "(tax_id_type IN ('EIN', 'SSP', 'CPR')) IS NOT TRUE",
    "tax_id": "regexp_full_match(tax_id, '[A-Z]{4}[0-9]{14}') IS NOT TRUE",
    "country": "(country IN ('United States', 'Canada', 'Mexico')) IS NOT TRUE",
    "start_date": f"account_start_date IS NULL OR {to_utc_sql('account_start_date')}::DATE > load_date",
    "no_title": "legal_title_1 IS NULL AND legal_title_2 IS NULL",
    "branch_country": """country != (
        SELECT country FROM accounts b WHERE b.branch_code = a.branch_code AND country IS NOT NULL
        GROUP BY country ORDER BY count(*) DESC, country LIMIT 1)""",
}

RULE_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT load_date, account_id, '{rule}' AS rule_name FROM accounts a WHERE {condition}"
    for rule, condition in _VIOLATION_CONDITIONS.items()
)

HOLDER_VIOLATIONS_SQL = """
SELECT account_id, CASE WHEN party_count = 0 THEN 'no_party' WHEN holder_count = 0 THEN 'no_holder'
    ELSE 'several_holders' END AS problem, holder_count, party_count
FROM (
    SELECT account_id, count(DISTINCT party_id) AS party_count,
        count(DISTINCT party_id) FILTER (relation_type = 'F-N') AS holder_count
    FROM accounts LEFT JOIN parties USING (account_id)
    WHERE active_ind = 1 AND account_id IS NOT NULL GROUP BY account_id)
WHERE holder_count != 1"""
