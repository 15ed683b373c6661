"""DuckDB reference SQL for the exact-match customer queries."""

from __future__ import annotations


def _standardize_text(column: str) -> str:
    whitespace_pattern = r"[ \t\r\n\x{A0}]+"
    normalized_sql = f"trim(regexp_replace(nfc_normalize({column}), '{whitespace_pattern}', ' ', 'g'), ' ')"
    # DuckDB's case mapping is one-to-one, so expand the sharp s to "ss" before uppercasing.
    return f"nullif(upper(replace({normalized_sql}, 'ß', 'ss')), '')"


STANDARD_ADDRESSES_SQL = f"""
SELECT party_id, line_1 AS address_line_1, line_2 AS address_line_2, town AS city,
    replace(code, ' ', '') AS postal_code,
    CASE land WHEN 'USA' THEN 'UNITED STATES' WHEN 'MÉXICO' THEN 'MEXICO' ELSE land END
        AS country_of_address,
    min(start) AS address_start_date, count(*) AS source_rows
FROM (
    SELECT party_id, {_standardize_text("address_line_1")} AS line_1,
        {_standardize_text("address_line_2")} AS line_2,
        {_standardize_text("city")} AS town, {_standardize_text("postal_code")} AS code,
        {_standardize_text("country_of_address")} AS land, address_start_date AS start
    FROM party_address WHERE party_id IS NOT NULL)
GROUP BY ALL"""

SHARED_TAX_IDS_SQL = """
SELECT upper(compact) AS tax_id, count(DISTINCT a.account_id) AS account_count,
    count(DISTINCT party_id) AS holder_count, min(party_id) AS first_party_id
FROM (SELECT account_id, regexp_replace(tax_id, '[ -]', '', 'g') AS compact FROM accounts) a
LEFT JOIN parties p ON p.account_id = a.account_id AND relation_type = 'F-N'
WHERE regexp_full_match(compact, '[A-Za-z]{4}[0-9]{14}')
GROUP BY upper(compact) HAVING account_count > 1 AND holder_count > 1"""
