WITH m AS (
  SELECT *, row_number() OVER (ORDER BY id NULLS FIRST) AS position, count(*) OVER () AS total
  FROM import_errors WHERE NOT resolved)
SELECT CAST(position AS BIGINT) AS position, id, run_id, source_key, record_offset, error_reason,
       created_at, CAST(total AS BIGINT) AS total
FROM m
WHERE position > (total - 1) // 50 * 50
ORDER BY position
