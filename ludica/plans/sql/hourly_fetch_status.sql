-- Per whole UTC hour of fetch time: distinct requests and their outcomes.
WITH f AS (SELECT DISTINCT fetch_id, fetched_at, http_status FROM detail_fetches)
SELECT date_trunc('hour', fetched_at) AS window_start,
       count(*) AS n_requests,
       count(*) FILTER (WHERE http_status = 200) AS n_ok,
       count(*) FILTER (WHERE http_status = 429) AS n_throttled,
       count(*) FILTER (WHERE http_status BETWEEN 500 AND 599) AS n_server_error,
       count(*) FILTER (WHERE http_status = 404) AS n_not_found
FROM f
GROUP BY 1
