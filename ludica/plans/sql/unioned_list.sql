-- Saved lines win (earliest per id); then each new id's first page record by fetch time and position.
WITH recs AS (
{list_page_records}
), snap AS (
  SELECT id AS rawg_id, row_no, name AS game_name, updated,
         row_number() OVER (PARTITION BY id ORDER BY row_no) AS rn
  FROM list_snapshot
), firsts AS (
  SELECT *, row_number() OVER (PARTITION BY rawg_id ORDER BY fetched_at, position, page_no) AS rn FROM recs
)
SELECT rawg_id, 'snapshot' AS source, row_no, CAST(NULL AS BIGINT) AS page_no, CAST(NULL AS INTEGER) AS position, game_name, updated
FROM snap WHERE rn = 1
UNION ALL
SELECT rawg_id, 'pages' AS source, CAST(NULL AS BIGINT) AS row_no, page_no, position, game_name, updated
FROM firsts WHERE rn = 1 AND rawg_id NOT IN (SELECT id FROM list_snapshot)
