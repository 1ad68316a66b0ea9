WITH derived AS (
  SELECT source_key, count(*) AS n
  FROM (SELECT DISTINCT source_key, record_offset FROM delivery_outcomes
        WHERE saved AND record_offset IS NOT NULL)
  GROUP BY source_key),
shared AS (SELECT source_key, count(*) > 1 AS shared FROM search_parents GROUP BY source_key)
SELECT p.parent_id, p.source_key, p.results_count,
       CAST(coalesce(d.n, 0) AS BIGINT) AS derived_count,
       CAST(p.results_count - coalesce(d.n, 0) AS BIGINT) AS drift,
       s.shared
FROM search_parents p
LEFT JOIN derived d ON p.source_key = d.source_key
LEFT JOIN shared s ON p.source_key = s.source_key
