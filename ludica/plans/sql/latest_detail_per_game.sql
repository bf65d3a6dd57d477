-- Per payload id: the usable fetch with the latest fetch time (ties by the larger fetch id).
WITH ok AS (
  SELECT DISTINCT ON (fetch_id) * FROM detail_fetches
  WHERE http_status = 200 AND payload IS NOT NULL AND json_valid(payload) AND (CASE WHEN json_valid(payload) THEN json_type(payload) END) = 'OBJECT'
    AND (CASE WHEN json_valid(payload) THEN json_type(payload, '$.id') END) IN ('UBIGINT', 'BIGINT')
), r AS (
  SELECT CAST((CASE WHEN json_valid(payload) THEN (CASE WHEN json_valid(payload) THEN json_extract(payload, '$.id') END) END) AS BIGINT) AS rawg_id, fetch_id, fetched_at,
         (CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.name') END) AS name,
         CAST((CASE WHEN json_valid(payload) THEN json_extract(payload, '$.rating') END) AS DOUBLE) AS user_rating,
         CAST((CASE WHEN json_valid(payload) THEN json_extract(payload, '$.ratings_count') END) AS BIGINT) AS ratings_count,
         (CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.updated') END) AS updated
  FROM ok
)
SELECT rawg_id, fetch_id, fetched_at, name, user_rating, ratings_count, updated
FROM (SELECT *, row_number() OVER (PARTITION BY rawg_id ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM r)
WHERE rn = 1
