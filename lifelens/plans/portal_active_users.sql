-- In-force owners with a portal login in the 12 months to the month-end.
WITH l AS (
  SELECT customer_id AS po_num, max(date_time) AS last_login FROM web_hits
  WHERE exclude_hit = 0 AND hit_source = 1 AND starts_with(pagename, 'web:portal:login') AND customer_id IS NOT NULL
    AND CAST(date_time AS DATE) > DATE '2023-12-31' AND CAST(date_time AS DATE) <= DATE '2024-12-31'
  GROUP BY 1
)
SELECT l.po_num, l.last_login FROM l
WHERE l.po_num IN (SELECT po_num FROM pol_snap WHERE image_date = DATE '2024-12-31' AND pol_stat_cd IN ('1','2','3','5'))
