-- Distinct seed triples absent from the registry (applied) and already in it (skipped).
WITH seed AS (SELECT DISTINCT source_key, source_table, source_column FROM mapping_seed),
flagged AS (
  SELECT s.*, EXISTS (SELECT 1 FROM field_mappings m
                      WHERE m.source_key = s.source_key AND m.source_table = s.source_table
                        AND m.source_column = s.source_column) AS known
  FROM seed s)
SELECT CAST(count(*) FILTER (WHERE NOT known) AS BIGINT) AS applied,
       CAST(count(*) FILTER (WHERE known) AS BIGINT) AS skipped
FROM flagged
