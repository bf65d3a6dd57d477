-- Earliest saved line and number of lines per game id.
SELECT id AS rawg_id, min(row_no) AS row_no, count(*) AS n_lines
FROM list_snapshot
GROUP BY id
