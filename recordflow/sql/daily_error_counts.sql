SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, CAST(count(*) AS BIGINT) AS error_count
FROM import_errors
GROUP BY 1
ORDER BY 1
