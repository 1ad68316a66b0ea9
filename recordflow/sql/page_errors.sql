WITH m AS (
  SELECT *, row_number() OVER (ORDER BY id) AS position, count(*) OVER () AS total
  FROM import_errors WHERE source_key = 'BR')
SELECT CAST(position AS BIGINT) AS position, id, run_id, record_offset, error_reason, resolved,
       created_at, CAST(total AS BIGINT) AS total
FROM m
WHERE position > 100 AND position <= 150
ORDER BY id
