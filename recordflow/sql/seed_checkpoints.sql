-- Checkpoints of run 13 for every catalog source: its own row if it has one, else a pending row
-- carrying the offset and parent of the source's latest checkpoint of any run.
WITH usable AS (
  SELECT body FROM catalog_listings
  WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.countries') = 'OBJECT'),
sources AS (SELECT DISTINCT unnest(json_keys(body, '$.countries')) AS source_key FROM usable),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_key
                                              ORDER BY updated_at DESC, id DESC) AS rn
                 FROM run_checkpoints) WHERE rn = 1),
own AS (SELECT * FROM run_checkpoints WHERE run_id = 13)
SELECT CAST(13 AS BIGINT) AS run_id, s.source_key,
       CASE WHEN o.source_key IS NOT NULL THEN o.parent_id ELSE l.parent_id END AS parent_id,
       CASE WHEN o.source_key IS NOT NULL THEN o.last_offset ELSE coalesce(l.last_offset, 0) END
         AS last_offset,
       CASE WHEN o.source_key IS NOT NULL THEN o.status ELSE 'pending' END AS status
FROM sources s
LEFT JOIN own o ON o.source_key = s.source_key
LEFT JOIN latest l ON l.source_key = s.source_key
