-- Customer id for every distinct valid hit: own id, else the next then the previous id in the visit, else the visitor's latest identified visit.
WITH h AS (SELECT DISTINCT * FROM web_hits WHERE exclude_hit = 0 AND hit_source = 1),
w AS (
  SELECT *,
    first(customer_id IGNORE NULLS) OVER (PARTITION BY visid_high, visid_low, visit_num ORDER BY visit_page_num, hit_time_gmt, pagename NULLS FIRST, date_time NULLS FIRST, customer_id NULLS FIRST
      ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS next_id,
    last(customer_id IGNORE NULLS) OVER (PARTITION BY visid_high, visid_low, visit_num ORDER BY visit_page_num, hit_time_gmt, pagename NULLS FIRST, date_time NULLS FIRST, customer_id NULLS FIRST
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS prev_id
  FROM h
), v AS (SELECT visid_high, visid_low, visit_num, min(customer_id) AS vid FROM h WHERE customer_id IS NOT NULL GROUP BY ALL),
l AS (SELECT visid_high, visid_low, arg_max(vid, visit_num) AS visitor_id FROM v GROUP BY ALL)
SELECT w.visid_high, w.visid_low, w.visit_num, w.visit_page_num, w.hit_time_gmt, w.pagename, w.customer_id,
  coalesce(w.customer_id, w.next_id, w.prev_id, l.visitor_id) AS stitched_id,
  CASE WHEN w.customer_id IS NOT NULL THEN 'LOGGED_IN' WHEN w.next_id IS NOT NULL OR w.prev_id IS NOT NULL THEN 'SAME_VISIT'
       WHEN l.visitor_id IS NOT NULL THEN 'LATEST_VISIT' END AS method
FROM w LEFT JOIN l USING (visid_high, visid_low)
