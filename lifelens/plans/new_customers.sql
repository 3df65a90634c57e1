-- Owners whose first effective policy is in the month-end's year and who hold an in-force policy effective that year.
WITH snap AS (SELECT * FROM pol_snap WHERE image_date = DATE '2024-12-31')
SELECT po_num, min(pol_eff_dt) AS first_eff, month(min(pol_eff_dt)) = 12 AS new_this_month
FROM snap GROUP BY po_num
HAVING bool_or(pol_stat_cd IN ('1','2','3','5') AND year(pol_eff_dt) = 2024) AND year(min(pol_eff_dt)) = 2024
