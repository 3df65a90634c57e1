-- Seconds on each distinct valid hit until the next hit of the visit.
WITH h AS (SELECT DISTINCT * FROM web_hits WHERE exclude_hit = 0 AND hit_source = 1)
SELECT visid_high, visid_low, visit_num, visit_page_num, hit_time_gmt, pagename,
  lead(hit_time_gmt) OVER w - hit_time_gmt AS dwell_s,
  coalesce(starts_with(pagename, 'web:portal:product:') AND lead(hit_time_gmt) OVER w - hit_time_gmt >= 30, false) AS long_product_view
FROM h WINDOW w AS (PARTITION BY visid_high, visid_low, visit_num ORDER BY visit_page_num, hit_time_gmt, pagename, date_time, customer_id)
