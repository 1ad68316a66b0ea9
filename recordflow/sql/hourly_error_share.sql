WITH e AS (
  SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day,
         strftime(created_at AT TIME ZONE 'UTC', '%H') AS hour
  FROM import_errors),
c AS (SELECT day, hour, count(*) AS n FROM e GROUP BY day, hour),
t AS (SELECT sum(n) AS total FROM c)
SELECT day, hour, CAST(n AS BIGINT) AS count,
       floor(CAST(n AS DOUBLE) / CAST(total AS DOUBLE) * 100 * 10 + 0.5) / 10 AS percentage
FROM c, t
ORDER BY day DESC, hour DESC
