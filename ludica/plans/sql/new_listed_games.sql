-- Games first seen in the list pages: their first record by fetch time and position.
WITH recs AS (
{list_page_records}
), firsts AS (
  SELECT *, row_number() OVER (PARTITION BY rawg_id ORDER BY fetched_at, position, page_no) AS rn FROM recs
)
SELECT rawg_id, page_no, position, fetched_at, game_name
FROM firsts WHERE rn = 1 AND rawg_id NOT IN (SELECT id FROM list_snapshot)
