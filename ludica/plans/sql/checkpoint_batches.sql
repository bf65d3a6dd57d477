-- Per crawl batch: distinct fetches, fetch id range and distinct successful fetches.
SELECT batch_id,
       count(DISTINCT fetch_id) AS n_fetches,
       min(fetch_id) AS first_fetch_id,
       max(fetch_id) AS last_fetch_id,
       count(DISTINCT fetch_id) FILTER (WHERE http_status = 200) AS n_ok
FROM detail_fetches
GROUP BY batch_id
