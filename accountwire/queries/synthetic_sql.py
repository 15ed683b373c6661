"""DuckDB reference SQL for the deterministic parts of a synthetic dataset."""

DATASET_SUMMARY_SQL = """
WITH size AS (SELECT count(*) AS m, greatest((count(*) + 1) // 3 - 1, 0) AS s FROM accounts),
feeds AS (
    SELECT 'accounts' AS feed, m AS n, 6982391059 AS base, m AS span FROM size
    UNION ALL SELECT 'parties', m + s, 9823462809, if(s > 0, m + 1 + s, m) FROM size
    UNION ALL SELECT 'party_address', m, 9823462809, m FROM size)
SELECT feed, n AS row_count, n AS distinct_ids, if(n > 0, base + 1, NULL) AS min_id,
    if(n > 0, base + span, NULL) AS max_id
FROM feeds"""

GENERATED_HOLDERS_SQL = """
SELECT (6982391059 + i)::VARCHAR AS msg_key, (9823462809 + i)::VARCHAR AS holder_id,
    1 AS addressed_count
FROM (SELECT row_number() OVER () AS i FROM accounts)"""
