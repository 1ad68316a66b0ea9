SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, CAST(count(*) AS BIGINT) AS saved_count
FROM (SELECT DISTINCT * FROM delivery_outcomes WHERE saved)
GROUP BY 1
ORDER BY 1
