-- Per payload id: usable fetches, fetch id range and distinct values of each tracked field.
WITH ok AS (
  SELECT DISTINCT ON (fetch_id) * FROM detail_fetches
  WHERE http_status = 200 AND payload IS NOT NULL AND json_valid(payload)
    AND (CASE WHEN json_valid(payload) THEN json_type(payload) END) = 'OBJECT'
    AND (CASE WHEN json_valid(payload) THEN json_type(payload, '$.id') END) IN ('UBIGINT', 'BIGINT')
), v AS (
  SELECT CAST(json_extract(payload, '$.id') AS BIGINT) AS rawg_id, fetch_id,
         coalesce(json_extract_string(payload, '$.name'), '<null>') AS name,
         coalesce(CAST(CAST(json_extract(payload, '$.rating') AS DOUBLE) AS VARCHAR), '<null>') AS rating,
         coalesce(CAST(CAST(json_extract(payload, '$.ratings_count') AS BIGINT) AS VARCHAR), '<null>') AS ratings_count,
         coalesce(CAST(CAST(json_extract(payload, '$.playtime') AS DOUBLE) AS VARCHAR), '<null>') AS playtime,
         coalesce(json_extract_string(payload, '$.updated'), '<null>') AS updated
  FROM ok
)
SELECT rawg_id, count(DISTINCT fetch_id) AS n_fetches, min(fetch_id) AS first_fetch_id, max(fetch_id) AS last_fetch_id,
       count(DISTINCT name) AS n_name_values, count(DISTINCT rating) AS n_rating_values,
       count(DISTINCT ratings_count) AS n_ratings_count_values, count(DISTINCT playtime) AS n_playtime_values,
       count(DISTINCT updated) AS n_updated_values,
       (count(DISTINCT name) > 1 OR count(DISTINCT rating) > 1 OR count(DISTINCT ratings_count) > 1
        OR count(DISTINCT playtime) > 1 OR count(DISTINCT updated) > 1) AS drifted
FROM v
GROUP BY rawg_id
