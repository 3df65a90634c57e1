-- Share of owners' first policies not ended within 15 months of issue, per issue-month cohort.
WITH f AS (
  SELECT *, row_number() OVER (PARTITION BY po_num ORDER BY pol_iss_dt, pol_num) AS rn
  FROM pol_snap WHERE image_date = DATE '2024-12-31' AND pol_iss_dt IS NOT NULL
), c AS (SELECT *, CAST(date_trunc('month', pol_iss_dt) AS DATE) AS cohort_month FROM f WHERE rn = 1)
SELECT cohort_month, count(*) AS policies,
  count(*) FILTER (WHERE pol_trmn_dt IS NOT NULL AND pol_trmn_dt < pol_iss_dt + INTERVAL 15 MONTH) AS lapsed,
  1 - count(*) FILTER (WHERE pol_trmn_dt IS NOT NULL AND pol_trmn_dt < pol_iss_dt + INTERVAL 15 MONTH) / count(*) AS persistency
FROM c WHERE last_day(cohort_month + INTERVAL 15 MONTH) <= DATE '2024-12-31' GROUP BY cohort_month
