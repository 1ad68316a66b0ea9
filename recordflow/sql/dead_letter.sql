SELECT run_id, source_key, record_offset, record_identifier,
       CASE WHEN cause IS NOT NULL THEN message || ': ' || cause ELSE message END AS error_reason,
       false AS resolved, ts AS created_at
FROM (SELECT DISTINCT * FROM delivery_outcomes WHERE NOT saved)
