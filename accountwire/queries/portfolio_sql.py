"""DuckDB reference SQL for the portfolio reports."""

from __future__ import annotations

from accountwire.queries.shared_sql import (
    deduplicated_accounts_sql,
    latest_addresses_sql,
)

PORTFOLIO_ROLLUP_SQL = f"""
SELECT ['branch', 'country', '', 'total'][grouping(country, branch_code) + 1] AS rollup_level,
    country, branch_code, count(DISTINCT account_id) AS account_count,
    count(DISTINCT account_id) FILTER (active_ind = 1) AS active_count,
    count(DISTINCT party_id) AS party_count
FROM {deduplicated_accounts_sql()} LEFT JOIN parties USING (account_id)
GROUP BY ROLLUP (country, branch_code)"""

PARTY_HOLDINGS_SQL = f"""
SELECT party_id, count(DISTINCT account_id) AS account_count,
    count(DISTINCT account_id) FILTER (active_ind = 1) AS active_count,
    count(DISTINCT account_id) FILTER (relation_type = 'F-N') AS first_named_count,
    coalesce(string_agg(DISTINCT source_sys, ',' ORDER BY source_sys), '') AS source_systems,
    min(relation_start_date) AS party_since
FROM parties JOIN {deduplicated_accounts_sql()} USING (account_id)
WHERE party_id IS NOT NULL GROUP BY party_id"""

CROSS_BORDER_SQL = f"""
SELECT account_id, country, count(DISTINCT party_id) AS parties_abroad,
    string_agg(DISTINCT country_of_address, ',' ORDER BY country_of_address) AS foreign_countries
FROM {deduplicated_accounts_sql()} JOIN parties USING (account_id) JOIN {latest_addresses_sql()} USING (party_id)
WHERE active_ind = 1 AND country != country_of_address
    AND country IN ('United States', 'Canada', 'Mexico')
    AND country_of_address IN ('United States', 'Canada', 'Mexico')
GROUP BY account_id, country"""
