WITH m AS (
  SELECT *, row_number() OVER (ORDER BY created_at, id) AS position
  FROM import_errors WHERE resolved = false AND record_offset IS NOT NULL)
SELECT CAST(position AS BIGINT) AS position, CAST(ceil(position / 20.0) AS BIGINT) AS block,
       id, source_key, record_offset, created_at
FROM m
WHERE position <= 200
ORDER BY position
