WITH newest AS (SELECT id AS run_id, status AS run_status FROM migration_runs ORDER BY id DESC LIMIT 1),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_key
                                              ORDER BY updated_at DESC, id DESC) AS rn
                 FROM run_checkpoints) WHERE rn = 1),
per_src AS (SELECT source_key, count(*) AS n FROM import_errors WHERE NOT resolved GROUP BY source_key),
total AS (SELECT count(*) AS total_unresolved FROM import_errors WHERE NOT resolved)
SELECT n.run_id, n.run_status, l.source_key, l.status AS checkpoint_status, l.last_offset,
       l.status IN ('failed', 'halted') AS retryable,
       CAST(coalesce(p.n, 0) AS BIGINT) AS unresolved_errors,
       CAST(t.total_unresolved AS BIGINT) AS total_unresolved
FROM latest l CROSS JOIN newest n CROSS JOIN total t
LEFT JOIN per_src p ON l.source_key = p.source_key
