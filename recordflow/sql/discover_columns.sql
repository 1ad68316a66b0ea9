SELECT source_key, source_column, CAST(count(*) AS BIGINT) AS records
FROM (SELECT source_key, unnest(map_keys(attrs)) AS source_column FROM lead_records)
GROUP BY source_key, source_column
