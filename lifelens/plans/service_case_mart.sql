-- Service cases with servicing agent and the neighbouring cases of the same policy and category.
SELECT c.case_id, c.pol_num, s.sa_code,
  CASE WHEN c.pol_num IS NOT NULL THEN lag(c.case_id) OVER w END AS prev_case_id,
  CASE WHEN c.pol_num IS NOT NULL THEN lead(c.case_id) OVER w END AS next_case_id,
  CAST(floor(epoch(c.closed - c.created) / 86400) AS INTEGER) AS days_open
FROM cs_case c LEFT JOIN pol_snap s ON s.pol_num = c.pol_num AND s.image_date = DATE '2024-12-31'
WINDOW w AS (PARTITION BY c.pol_num, c.category_1 ORDER BY c.created, c.case_id)
