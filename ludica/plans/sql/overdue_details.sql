-- Newly listed games without a usable detail fetch within 30 days, judged once 48 more hours of requests are there.
WITH listed AS (
{new_listed_games}
), arrived AS (
  SELECT CAST(json_extract(payload, '$.id') AS BIGINT) AS rawg_id, min(fetched_at) AS arrived_at
  FROM detail_fetches
  WHERE http_status = 200 AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' AND json_type(payload, '$.id') IN ('UBIGINT', 'BIGINT') END
  GROUP BY 1
)
SELECT rawg_id, fetched_at AS listed_at, fetched_at + INTERVAL 30 DAY AS due_at
FROM listed LEFT JOIN arrived USING (rawg_id)
WHERE (arrived_at IS NULL OR arrived_at > fetched_at + INTERVAL 30 DAY)
  AND fetched_at + INTERVAL 32 DAY <= (SELECT max(fetched_at) FROM detail_fetches)
