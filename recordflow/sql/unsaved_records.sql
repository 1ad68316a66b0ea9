WITH pairs AS (SELECT DISTINCT source_key, record_offset FROM lead_records),
saved AS (SELECT DISTINCT source_key, record_offset FROM delivery_outcomes WHERE saved),
failed AS (
  SELECT DISTINCT run_id, source_key, record_offset, ts, message
  FROM delivery_outcomes WHERE NOT saved AND record_offset IS NOT NULL),
agg AS (
  SELECT source_key, record_offset,
         count(DISTINCT (run_id, ts)) AS attempts,
         max(ts) AS last_failed_at
  FROM failed GROUP BY source_key, record_offset),
reason AS (
  SELECT f.source_key, f.record_offset, min(f.message) AS last_reason
  FROM failed f JOIN agg a
    ON f.source_key = a.source_key AND f.record_offset = a.record_offset AND f.ts = a.last_failed_at
  GROUP BY f.source_key, f.record_offset)
SELECT p.source_key, p.record_offset, CAST(coalesce(a.attempts, 0) AS BIGINT) AS attempts,
       a.last_failed_at, r.last_reason
FROM pairs p
LEFT JOIN agg a ON p.source_key = a.source_key AND p.record_offset = a.record_offset
LEFT JOIN reason r ON p.source_key = r.source_key AND p.record_offset = r.record_offset
WHERE NOT EXISTS (SELECT 1 FROM saved s WHERE s.source_key = p.source_key
                  AND s.record_offset = p.record_offset)
