"""DuckDB reference SQL for the file queries."""

from __future__ import annotations

from accountwire.queries.shared_sql import (
    ACCOUNT_VALUE_COLUMNS,
    HEADERS,
    union_feeds_sql,
    to_json_sql,
    deduplicated_accounts_sql,
    landed_records,
    last_row_per_key_sql,
    names,
    format_timestamp_sql,
)


def _record_json(feed: str, text_template: str = "{}") -> str:
    def format_column(column: str) -> str:
        if column in ("account_start_date", "relation_start_date"):
            return format_timestamp_sql(column)
        return (
            column
            if column.endswith(("_date", "_ind"))
            else text_template.format(column)
        )

    return to_json_sql(
        "{"
        + ", ".join(
            f"{column}: {format_column(column)}" for column in names(HEADERS[feed])
        )
        + "}"
    )


def _file_header_checks(feed: str) -> str:
    return f"""(SELECT delivery_date, feed, file_name,
            bool_or(line_no = 1 AND line_text = '{HEADERS[feed]}') AS header_ok
        FROM landing_lines WHERE feed = '{feed}' GROUP BY ALL)"""


FILE_VALIDATION_SQL = union_feeds_sql(lambda feed: f"""
SELECT delivery_date, feed, file_name, count(line_no) AS record_count,
    count(*) FILTER (malformed) AS malformed_count,
    min(line_no) FILTER (malformed) AS first_bad_line, header_ok,
    header_ok AND malformed_count = 0 AS accepted
FROM {_file_header_checks(feed)} LEFT JOIN {landed_records(feed)} USING (delivery_date, feed, file_name)
GROUP BY delivery_date, feed, file_name, header_ok""")

RECORD_STATUSES_SQL = union_feeds_sql(
    lambda feed: f"""
SELECT delivery_date, feed, file_name, line_no,
    CASE WHEN NOT header_ok THEN 'bad_header' WHEN wrong_count THEN 'field_count'
        WHEN malformed THEN 'bad_value' ELSE 'loaded' END AS status,
    if(status = 'bad_value', r.bad_column, NULL) AS bad_column,
    if(status = 'loaded', {_record_json(feed)}, NULL) AS record_json
FROM {landed_records(feed)} r JOIN {_file_header_checks(feed)} USING (delivery_date, feed, file_name)"""
)

MERGED_ACCOUNTS_SQL = f"""
WITH initial AS {deduplicated_accounts_sql()},
well_formed AS (FROM {landed_records("accounts")} WHERE NOT malformed),
changes AS {last_row_per_key_sql("well_formed", "account_id", "delivery_date, file_name, line_no")}
SELECT account_id, load_date, {ACCOUNT_VALUE_COLUMNS},
    if(account_id IN (SELECT account_id FROM initial), 'updated', 'inserted') AS origin
FROM changes
UNION ALL
SELECT account_id, load_date, {ACCOUNT_VALUE_COLUMNS}, 'kept'
FROM initial ANTI JOIN changes USING (account_id)"""

_REPLACE_NEWLINES_SQL = r"nullif(regexp_replace({}, '[\r\n]', ' ', 'g'), '')"

EXPORTED_RECORDS_SQL = union_feeds_sql(
    lambda feed: f"""SELECT '{feed}' AS feed, {_record_json(feed, _REPLACE_NEWLINES_SQL)} AS record_json
        FROM {feed}"""
)

_HISTORY_TABLES = dict(
    zip(HEADERS, ["account_history", "party_history", "address_history"])
)

TRANSFERRED_RECORDS_SQL = union_feeds_sql(
    lambda feed: f"""SELECT '{feed}' AS feed, load_date,
        {_record_json(feed, "nullif({}, '')")} AS record_json FROM {_HISTORY_TABLES[feed]}"""
)

SUBSET_ROWS_SQL = """
WITH chosen AS (FROM accounts WHERE md5(account_id) LIKE '0%'),
related AS (FROM parties SEMI JOIN chosen USING (account_id))
SELECT 'accounts' AS feed, load_date, account_id, NULL::VARCHAR AS party_id FROM chosen
UNION ALL SELECT 'parties', load_date, account_id, party_id FROM related
UNION ALL SELECT 'party_address', load_date, NULL, party_id
FROM party_address SEMI JOIN related USING (party_id)"""
