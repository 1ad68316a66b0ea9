WITH ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY source_key ORDER BY record_offset) AS r
  FROM lead_records)
SELECT source_key, record_offset, fetched_at, attrs FROM ranked WHERE r <= 3
