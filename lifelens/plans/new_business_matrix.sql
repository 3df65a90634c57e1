-- New policies per month by product and rider family, for new and existing customers.
WITH i AS (SELECT * FROM pol_snap WHERE image_date = DATE '2024-12-31' AND pol_iss_dt IS NOT NULL AND pol_stat_cd NOT IN ('A','N','R','X')),
s AS (SELECT *, pol_iss_dt > min(pol_iss_dt) OVER (PARTITION BY po_num) + INTERVAL 5 MONTH AS existing, last_day(pol_iss_dt) AS month_end FROM i),
n AS (SELECT * FROM s WHERE pol_iss_dt BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'),
d AS (SELECT DISTINCT plan_code, vers_num, prod_cat FROM plan_dim),
r AS (SELECT DISTINCT pol_num, coalesce(prod_cat, 'OTHER') AS flag FROM cvg_dtl LEFT JOIN d USING (plan_code, vers_num) WHERE cvg_typ = 'R'),
f AS (
  SELECT month_end, existing, 'PRODUCT' AS kind, coalesce(prod_cat, 'OTHER') AS flag, pol_num FROM n LEFT JOIN d USING (plan_code, vers_num)
  UNION ALL SELECT month_end, existing, 'RIDER', coalesce(flag, 'NONE'), pol_num FROM n LEFT JOIN r USING (pol_num)
)
SELECT month_end, existing, kind, flag, count(DISTINCT pol_num) AS policies
FROM (SELECT DISTINCT month_end FROM f) CROSS JOIN (VALUES (true), (false)) e(existing) CROSS JOIN (SELECT DISTINCT kind, flag FROM f)
LEFT JOIN f USING (month_end, existing, kind, flag) GROUP BY ALL
