-- Listed games without a usable detail payload for their id.
WITH listed AS (
{unioned_list}
), done AS (
  SELECT DISTINCT CAST((CASE WHEN json_valid(payload) THEN (CASE WHEN json_valid(payload) THEN json_extract(payload, '$.id') END) END) AS BIGINT) AS rawg_id FROM detail_fetches
  WHERE http_status = 200 AND payload IS NOT NULL AND json_valid(payload) AND (CASE WHEN json_valid(payload) THEN json_type(payload) END) = 'OBJECT'
    AND (CASE WHEN json_valid(payload) THEN json_type(payload, '$.id') END) IN ('UBIGINT', 'BIGINT')
)
SELECT rawg_id, source, row_no, page_no, position FROM listed WHERE rawg_id NOT IN (SELECT rawg_id FROM done)
