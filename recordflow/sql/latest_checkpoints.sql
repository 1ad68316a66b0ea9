SELECT source_key, id, run_id, parent_id, last_offset, status, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY source_key ORDER BY updated_at DESC, id DESC) AS rn
      FROM run_checkpoints)
WHERE rn = 1
