SELECT run_id, source_key,
       CAST(count(*) FILTER (WHERE saved) AS BIGINT) AS saved_count,
       CAST(count(*) FILTER (WHERE NOT saved AND record_offset IS NOT NULL) AS BIGINT) AS failed_count,
       CASE WHEN bool_or(record_offset IS NULL AND NOT saved) THEN 'failed' ELSE 'completed' END AS status
FROM (SELECT DISTINCT * FROM delivery_outcomes)
GROUP BY run_id, source_key
