"""SQL fragments shared by the DuckDB reference queries.

The queries are deliberately simple, unoptimised and independent of the Spark implementation.
"""

from __future__ import annotations

ACCOUNT_VALUE_COLUMNS = """active_ind, source_sys, account_start_date, legal_title_1, legal_title_2,
    tax_id_type, tax_id, branch_code, country"""
ADDRESS_VALUE_COLUMNS = """address_line_1, address_line_2, city, postal_code, country_of_address,
    address_start_date"""


def names(columns: str) -> list[str]:
    """Split a comma-separated column list into column names."""
    return [name.strip() for name in columns.split(",")]


def last_row_per_key_sql(table: str, key_columns: str, order_by: str) -> str:
    """Select the last row per non-null key, ordering by ``order_by`` with nulls first."""
    keys_not_null = " AND ".join(f"{name} IS NOT NULL" for name in names(key_columns))
    descending = ", ".join(f"{name} DESC NULLS LAST" for name in names(order_by))
    return f"""(SELECT * FROM {table} WHERE {keys_not_null}
        QUALIFY row_number() OVER (PARTITION BY {key_columns} ORDER BY {descending}) = 1)"""


def deduplicated_accounts_sql(table: str = "accounts") -> str:
    """Deduplicate to one row per account."""
    return last_row_per_key_sql(
        table, "account_id", f"load_date, {ACCOUNT_VALUE_COLUMNS}"
    )


def deduplicated_relations_sql(table: str = "parties") -> str:
    """Deduplicate to one row per account and party."""
    return last_row_per_key_sql(
        table, "account_id, party_id", "load_date, relation_type, relation_start_date"
    )


def latest_addresses_sql(table: str = "party_address") -> str:
    """Select the latest address for each party."""
    return last_row_per_key_sql(
        table, "party_id", f"address_start_date, load_date, {ADDRESS_VALUE_COLUMNS}"
    )


def latest_extract_sql(table: str, reference_table: str = "") -> str:
    """Filter ``table`` to the latest load date in ``reference_table`` (default: ``table``)."""
    return f"(FROM {table} WHERE load_date = (SELECT max(load_date) FROM {reference_table or table}))"


def to_utc_sql(timestamp: str) -> str:
    """Convert a timestamp to UTC wall-clock time."""
    return f"timezone('UTC', {timestamp})"


def format_timestamp_sql(timestamp: str, zone: str = "Z") -> str:
    """Format a timestamp as it appears in events, in UTC or at an offset such as +05:30."""
    offset = "" if zone == "Z" else f" + INTERVAL '{zone.lstrip('+')}:00'"
    return f"strftime({to_utc_sql(timestamp)}{offset}, '%Y-%m-%dT%H:%M:%S.%g{zone}')"


def to_json_sql(struct: str) -> str:
    """Serialise a struct to a JSON string, omitting null fields."""
    return f"CAST(json_merge_patch('{{}}', to_json({struct})) AS VARCHAR)"


def insert_cell_sql(value: str) -> str:
    """Wrap a value in an INSERT change cell."""
    return f"{{operation: 'INSERT', newValue: {value}}}"


ADDRESS_CELL = insert_cell_sql(
    """{addressLine1: address_line_1, addressLine2: address_line_2,
    addressCity: city, addressPostalCode: postal_code, addressCountry: country_of_address,
    addressStartDate: address_start_date}"""
)
TITLES = """list_filter([{contractTitleLineType: 'lgl_ttl_ln_1', contractTitleLine: legal_title_1},
    {contractTitleLineType: 'lgl_ttl_ln_2', contractTitleLine: legal_title_2}],
    lambda line: line.contractTitleLine IS NOT NULL)"""


def account_cells_sql(zone: str = "Z") -> dict[str, str]:
    """Return the six change cell expressions for an account row, keyed by payload field."""
    return {
        "sourceSystemIdentifier": insert_cell_sql("source_sys"),
        "contractStartDateTime": insert_cell_sql(
            format_timestamp_sql("account_start_date", zone)
        ),
        "contractTitle": insert_cell_sql(TITLES),
        "taxIdentifier": insert_cell_sql("{taxIdType: tax_id_type, taxId: tax_id}"),
        "contractBranchCode": insert_cell_sql("branch_code"),
        "contractCountry": insert_cell_sql("country"),
    }


def elements(relations: str, addresses: str, same: str = "", zone: str = "Z") -> str:
    """Left join relations to addresses, adding a JSON ``element`` and its ``position`` per account."""
    element = to_json_sql(f"""{{partyIdentifier: {insert_cell_sql("r.party_id")},
        partyRelationshipType: {insert_cell_sql("relation_type")},
        partyRelationStartDateTime: {insert_cell_sql(format_timestamp_sql("relation_start_date", zone))},
        partyAddress: CASE WHEN a.party_id IS NOT NULL THEN {ADDRESS_CELL} END}}""")
    sort_columns = names(
        f"r.party_id, relation_type, relation_start_date, {ADDRESS_VALUE_COLUMNS}"
    )
    return f"""(SELECT r.*, {element} AS element, row_number() OVER (
            PARTITION BY account_id ORDER BY {", ".join(f"{name} NULLS FIRST" for name in sort_columns)}
        ) AS position
        FROM {relations} r LEFT JOIN {addresses} a
        ON r.party_id = a.party_id {f"AND r.{same} = a.{same}" if same else ""})"""


def contracts(
    accounts: str = "accounts",
    relations: str = "parties",
    addresses: str = "party_address",
    same: str = "",
    zone: str = "Z",
    page_size: int = 2**62,
) -> str:
    """Select each account row with its ``event_keys``, ``party_relations``, ``payload`` and page.

    ``same`` names an additional join key shared by all three tables.
    """
    join_keys = f"account_id, {same}" if same else "account_id"
    cells = {
        "contractIdentifier": insert_cell_sql("account_id"),
        **account_cells_sql(zone),
    }
    account_json = to_json_sql(
        "{" + ", ".join(f"{name}: {value}" for name, value in cells.items()) + "}"
    )
    event_key_json = to_json_sql(
        "{keyField: 'contractIdentifier', keyValue: account_id}"
    )
    return f"""(SELECT *, '[' || {event_key_json} || ']' AS event_keys,
            left({account_json}, -1) || coalesce(',"partyRelations":' || party_relations, '')
                || '}}' AS payload
        FROM {accounts} LEFT JOIN (
            SELECT {join_keys}, (position - 1) // {page_size} + 1 AS page, count(*) AS element_count,
                '[' || string_agg(element, ',' ORDER BY position) || ']' AS party_relations,
                count(*) OVER (PARTITION BY {join_keys}) AS pages
            FROM {elements(relations, addresses, same, zone)} GROUP BY {join_keys}, page
        ) USING ({join_keys}))"""


HEADERS = {
    "accounts": "load_date,active_ind,account_id,source_sys,account_start_date,legal_title_1,"
    "legal_title_2,tax_id_type,tax_id,branch_code,country",
    "parties": "load_date,account_id,party_id,relation_type,relation_start_date",
    "party_address": "load_date,party_id,address_line_1,address_line_2,city,postal_code,"
    "country_of_address,address_start_date",
}
_DATE_PARSE_RULE = (r"\d{4}-\d\d-\d\d", "DATE")
_TIMESTAMP_PARSE_RULE = (
    r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d\.\d{3}(Z|[+-]\d\d:\d\d)",
    "TIMESTAMPTZ",
)
_COLUMN_PARSE_RULES = {
    "load_date": _DATE_PARSE_RULE,
    "active_ind": (r"[+-]?\d+", "TINYINT"),
    "account_start_date": _TIMESTAMP_PARSE_RULE,
    "relation_start_date": _TIMESTAMP_PARSE_RULE,
    "address_start_date": _DATE_PARSE_RULE,
}


def landed_records(feed: str) -> str:
    """Parse a feed's landed CSV lines into typed records with ``wrong_count`` and ``bad_column``."""
    columns = names(HEADERS[feed])
    select_exprs, checks = [], []
    for position, name in enumerate(columns, 1):
        value = f"fields[{position}]"
        if name in _COLUMN_PARSE_RULES:
            pattern, data_type = _COLUMN_PARSE_RULES[name]
            parsed_value = f"""if(regexp_full_match({value}, '{pattern}'),
                try_cast({value} AS {data_type}), NULL)"""
            checks.append(
                f"WHEN {value} IS NOT NULL AND {parsed_value} IS NULL THEN '{name}'"
            )
            value = parsed_value
        select_exprs.append(f"{value} AS {name}")
    return rf"""(SELECT delivery_date, feed, file_name, line_no, {", ".join(select_exprs)},
            len(fields) != {len(columns)} AS wrong_count, CASE {" ".join(checks)} END AS bad_column,
            wrong_count OR bad_column IS NOT NULL AS malformed
        FROM (SELECT *, list_transform(
                regexp_extract_all(line_text || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1),
                lambda field: nullif(if(field LIKE '"%"',
                    regexp_replace(field[2:-2], '\\(["\\])', '\1', 'g'), field), '')) AS fields
            FROM landing_lines WHERE feed = '{feed}' AND line_no > 1 AND line_text != ''))"""


def union_feeds_sql(build_query) -> str:
    """Build a query for each feed and union the results by column name."""
    return " UNION ALL BY NAME ".join(f"({build_query(feed)})" for feed in HEADERS)


def instant(text: str) -> str:
    """Parse a timestamp string from an event, returning null if it is invalid."""
    pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:?\d\d)"
    return f"if(regexp_full_match({text}, '{pattern}'), try_cast({text} AS TIMESTAMPTZ), NULL)"


def new_value(field: str, subpath: str = "") -> str:
    """Extract a payload field's ``newValue``, or a subpath of it, from ``event`` as text."""
    return f"(event ->> '$.payload.{field}.newValue{subpath}')"


def array_length_sql(path: str) -> str:
    """Get the length of the JSON array at ``path`` in ``event``, or null if there is no array."""
    is_array = f"json_type(event, '{path}') = 'ARRAY'"
    return f"if({is_array}, json_array_length(event, '{path}'), NULL)::INT"


def _schema_version_sql(field: str) -> str:
    raw_json = f"(event -> '$.eventHeader.{field}')::VARCHAR"
    return rf"try_cast(regexp_extract({raw_json}, '^-?\d+$') AS INT)"


MESSAGES = f"""(SELECT *,
        event ->> '$.eventHeader.eventIdentifier' AS event_id,
        {_schema_version_sql("majorSchemaVersion")} AS major_version,
        {_schema_version_sql("minorSchemaVersion")} AS minor_version,
        {instant("(event ->> '$.eventHeader.eventDateTime')")} AS event_time,
        json_type(event, '$.payload') = 'OBJECT' AS has_payload
    FROM (SELECT *, CASE WHEN json_valid(msg_value) AND regexp_matches(msg_value, '^\\s*\\{{')
        THEN msg_value END::JSON AS event FROM topic_messages))"""
EVENTS = f"(FROM {MESSAGES} WHERE event IS NOT NULL)"
