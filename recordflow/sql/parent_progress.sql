WITH o AS (SELECT DISTINCT * FROM delivery_outcomes WHERE page_no IS NOT NULL),
pages AS (
  SELECT source_key, page_no, count(*) FILTER (WHERE saved) AS saves
  FROM o GROUP BY source_key, page_no),
par AS (
  SELECT source_key, arg_min(parent_id, parent_id) AS parent_id,
         arg_min(results_count, parent_id) AS results_count
  FROM search_parents GROUP BY source_key),
ran AS (
  SELECT p.source_key, par.parent_id, p.page_no, p.saves,
         par.results_count + sum(p.saves) OVER (PARTITION BY p.source_key ORDER BY p.page_no
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total,
         max(p.page_no) OVER (PARTITION BY p.source_key) AS last_page
  FROM pages p JOIN par ON p.source_key = par.source_key)
SELECT source_key, parent_id, page_no, CAST(total AS BIGINT) AS total,
       CAST(CASE WHEN page_no < last_page THEN 1 WHEN total > 0 THEN 2 ELSE 3 END AS INTEGER) AS status
FROM ran
WHERE saves > 0 OR page_no = last_page
