WITH s AS (
  SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS period, count(*) AS saved
  FROM (SELECT DISTINCT * FROM delivery_outcomes WHERE saved) GROUP BY 1),
e AS (
  SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS period, count(*) AS error
  FROM import_errors GROUP BY 1),
daily AS (
  SELECT coalesce(s.period, e.period) AS period,
         CAST(coalesce(s.saved, 0) AS BIGINT) AS saved,
         CAST(coalesce(e.error, 0) AS BIGINT) AS error
  FROM s FULL OUTER JOIN e ON s.period = e.period)
SELECT * FROM (SELECT * FROM daily ORDER BY period DESC LIMIT 14) ORDER BY period
