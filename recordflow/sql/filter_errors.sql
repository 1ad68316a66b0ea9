SELECT id, run_id, source_key, record_offset, record_identifier, error_reason, resolved, created_at
FROM import_errors
WHERE run_id = 3 AND source_key = 'BR' AND resolved = false
