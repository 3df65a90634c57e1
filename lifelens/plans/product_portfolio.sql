-- Families held per in-force owner, a holding label and a policy-count band.
WITH j AS (
  SELECT s.po_num, p.prod_cat FROM pol_snap s LEFT JOIN plan_dim p ON p.plan_code = s.plan_code AND p.vers_num = s.vers_num
  WHERE s.image_date = DATE '2024-12-31' AND s.pol_stat_cd IN ('1','2','3','5')
), g AS (
  SELECT po_num, list_sort(list_distinct(list(prod_cat) FILTER (WHERE prod_cat IS NOT NULL))) AS families, count(*) AS policies FROM j GROUP BY po_num
)
SELECT po_num, families,
  CASE WHEN len(families) = 1 THEN families[1] || ' only' WHEN len(families) > 1 THEN 'MULTIPLE' ELSE 'UNKNOWN' END AS portfolio,
  policies,
  CASE WHEN policies = 1 THEN '1' WHEN policies = 2 THEN '2' WHEN policies <= 4 THEN '3-4' ELSE '5+' END AS policy_band
FROM g
