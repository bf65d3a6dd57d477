-- Per batch: distinct fetches, those written before the latest time of earlier batches, largest lag (s).
WITH f AS (
  SELECT DISTINCT fetch_id, batch_id, fetched_at FROM detail_fetches
), b AS (
  SELECT batch_id, max(fetched_at) AS mx FROM f GROUP BY batch_id
), m AS (
  SELECT batch_id, max(mx) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark FROM b
)
SELECT f.batch_id,
       count(*) AS n_rows,
       count(*) FILTER (WHERE f.fetched_at < m.mark) AS n_late,
       coalesce(max(epoch(m.mark) - epoch(f.fetched_at)) FILTER (WHERE f.fetched_at < m.mark), 0.0) AS max_lateness_s
FROM f JOIN m USING (batch_id)
GROUP BY f.batch_id
