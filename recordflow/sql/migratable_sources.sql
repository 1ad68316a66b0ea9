-- Every source listed, mapped or holding records, with flags and whether a migration may run it.
WITH usable AS (
  SELECT body FROM catalog_listings
  WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.countries') = 'OBJECT'),
listed AS (SELECT DISTINCT unnest(json_keys(body, '$.countries')) AS source_key FROM usable),
mapped AS (SELECT DISTINCT source_key FROM field_mappings),
held AS (SELECT DISTINCT source_key FROM lead_records),
keys AS (SELECT source_key FROM listed UNION SELECT source_key FROM mapped
         UNION SELECT source_key FROM held)
SELECT k.source_key, l.source_key IS NOT NULL AS in_catalog, m.source_key IS NOT NULL AS has_mappings,
       h.source_key IS NOT NULL AS has_records,
       CASE WHEN l.source_key IS NOT NULL AND m.source_key IS NOT NULL THEN 'ready'
            WHEN l.source_key IS NOT NULL THEN 'unmapped' ELSE 'unlisted' END AS state
FROM keys k
LEFT JOIN listed l ON l.source_key = k.source_key
LEFT JOIN mapped m ON m.source_key = k.source_key
LEFT JOIN held h ON h.source_key = k.source_key
