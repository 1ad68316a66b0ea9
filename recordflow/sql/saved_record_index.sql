SELECT source_key, record_offset,
       arg_max(target_id, (ts, target_id)) AS target_id,
       max(ts) AS saved_at,
       CAST(count(DISTINCT target_id) AS BIGINT) AS saves
FROM delivery_outcomes
WHERE saved AND record_offset IS NOT NULL
GROUP BY source_key, record_offset
