-- Rows, distinct keys and surplus rows of the saved list, the page records and the usable detail fetches.
WITH recs AS (
{list_page_records}
), ok AS (
  SELECT DISTINCT ON (fetch_id) CAST((CASE WHEN json_valid(payload) THEN (CASE WHEN json_valid(payload) THEN json_extract(payload, '$.id') END) END) AS BIGINT) AS pid FROM detail_fetches
  WHERE http_status = 200 AND payload IS NOT NULL AND json_valid(payload) AND (CASE WHEN json_valid(payload) THEN json_type(payload) END) = 'OBJECT'
    AND (CASE WHEN json_valid(payload) THEN json_type(payload, '$.id') END) IN ('UBIGINT', 'BIGINT')
)
SELECT 'list_snapshot' AS feed, count(*) AS n_rows, count(DISTINCT id) AS n_keys, count(*) - count(DISTINCT id) AS n_surplus FROM list_snapshot
UNION ALL
SELECT 'list_pages', count(*), count(DISTINCT rawg_id), count(*) - count(DISTINCT rawg_id) FROM recs
UNION ALL
SELECT 'details', count(*), count(DISTINCT pid), count(*) - count(DISTINCT pid) FROM ok
