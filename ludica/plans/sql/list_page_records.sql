-- One row per game record of every valid list page (status 200, a JSON object with a results array).
WITH v AS (
  SELECT page_no, fetched_at, body FROM list_pages
  WHERE http_status = 200 AND json_valid(body) AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT' AND (CASE WHEN json_valid(body) THEN json_type(body, '$.results') END) = 'ARRAY'
), e AS (
  SELECT page_no, fetched_at, body, unnest(range(CAST((CASE WHEN json_valid(body) THEN json_array_length(body, '$.results') END) AS BIGINT))) AS i FROM v
), r AS (
  SELECT page_no, fetched_at, CAST(i + 1 AS INTEGER) AS position, json_extract(body, '$.results[' || i || ']') AS rec FROM e
)
SELECT page_no, fetched_at, position,
       CAST(json_extract(rec, '$.id') AS BIGINT) AS rawg_id,
       json_extract_string(rec, '$.name') AS game_name,
       json_extract_string(rec, '$.updated') AS updated
FROM r
WHERE json_type(rec) = 'OBJECT' AND json_type(rec, '$.id') IN ('UBIGINT', 'BIGINT')
