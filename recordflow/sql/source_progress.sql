WITH offs AS (SELECT DISTINCT source_key, record_offset FROM lead_records),
latest AS (
  SELECT source_key, last_offset FROM (
    SELECT *, row_number() OVER (PARTITION BY source_key ORDER BY updated_at DESC, id DESC) AS rn
    FROM run_checkpoints) WHERE rn = 1),
saved AS (SELECT DISTINCT source_key, record_offset FROM delivery_outcomes
          WHERE saved AND record_offset IS NOT NULL),
failing AS (
  SELECT DISTINCT e.source_key, e.record_offset FROM import_errors e
  WHERE NOT e.resolved AND e.record_offset IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM saved s WHERE s.source_key = e.source_key
                    AND s.record_offset = e.record_offset)),
avail AS (
  SELECT o.source_key, count(*) AS records,
         count(*) FILTER (WHERE o.record_offset >= coalesce(l.last_offset, 0)) AS remaining
  FROM offs o LEFT JOIN latest l ON o.source_key = l.source_key GROUP BY o.source_key),
ns AS (SELECT source_key, count(*) AS n FROM saved GROUP BY source_key),
nf AS (SELECT source_key, count(*) AS n FROM failing GROUP BY source_key)
SELECT a.source_key, CAST(a.records AS BIGINT) AS records, CAST(a.remaining AS BIGINT) AS remaining,
       CAST(coalesce(ns.n, 0) AS BIGINT) AS saved, CAST(coalesce(nf.n, 0) AS BIGINT) AS failing,
       CAST(coalesce(ns.n, 0) AS DOUBLE) / a.records AS done_share
FROM avail a LEFT JOIN ns ON a.source_key = ns.source_key LEFT JOIN nf ON a.source_key = nf.source_key
