WITH o AS (SELECT DISTINCT * FROM delivery_outcomes),
later AS (
  SELECT e.id,
         arg_max(o.saved, (o.ts, o.saved)) AS saved,
         arg_max(CASE WHEN o.cause IS NOT NULL THEN o.message || ': ' || o.cause ELSE o.message END,
                 (o.ts, o.saved)) AS reason
  FROM import_errors e
  JOIN o ON e.source_key = o.source_key AND e.record_offset = o.record_offset AND o.ts > e.created_at
  GROUP BY e.id)
SELECT e.id,
       CASE WHEN l.id IS NOT NULL AND NOT l.saved THEN l.reason ELSE e.error_reason END AS error_reason,
       CASE WHEN l.id IS NOT NULL AND l.saved THEN true ELSE e.resolved END AS resolved,
       e.created_at
FROM import_errors e LEFT JOIN later l ON e.id = l.id
