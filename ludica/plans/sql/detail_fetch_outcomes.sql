-- Per requested game: requests, usable fetches, failures, first request, first success, last status.
WITH f AS (
  SELECT DISTINCT ON (fetch_id) fetch_id, rawg_id, fetched_at, http_status, payload FROM detail_fetches
), o AS (
  SELECT *, coalesce(http_status = 200 AND payload IS NOT NULL AND json_valid(payload)
                     AND (CASE WHEN json_valid(payload) THEN json_type(payload) END) = 'OBJECT'
                     AND (CASE WHEN json_valid(payload) THEN json_type(payload, '$.id') END) IN ('UBIGINT', 'BIGINT'), false) AS ok
  FROM f
)
SELECT rawg_id,
       count(*) AS n_requests,
       count(*) FILTER (WHERE ok) AS n_ok,
       count(*) FILTER (WHERE NOT ok) AS n_failed,
       min(fetched_at) AS first_requested_at,
       min(fetched_at) FILTER (WHERE ok) AS first_ok_at,
       CAST(arg_max(http_status, fetch_id) AS INTEGER) AS last_status
FROM o
GROUP BY rawg_id
