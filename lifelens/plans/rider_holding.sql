-- Rider families (waivers excluded) per in-force policy, with count and mix label.
WITH pol AS (SELECT pol_num, po_num FROM pol_snap WHERE image_date = DATE '2024-12-31' AND pol_stat_cd IN ('1','2','3','5')),
r AS (
  SELECT c.pol_num, list_sort(list_distinct(list(p.prod_cat) FILTER (WHERE p.prod_cat IS NOT NULL))) AS fam, count(*) AS n
  FROM cvg_dtl c LEFT JOIN plan_dim p ON p.plan_code = c.plan_code AND p.vers_num = c.vers_num
  WHERE c.cvg_typ = 'R' AND c.cvg_stat_cd = '1' GROUP BY c.pol_num
)
SELECT pol.pol_num, pol.po_num, coalesce(r.fam, []) AS rider_families, coalesce(r.n, 0) AS rider_count,
  CASE WHEN coalesce(r.n, 0) = 0 OR len(r.fam) = 0 THEN 'NO RIDER' WHEN len(r.fam) = 1 THEN r.fam[1] ELSE 'MIXED' END AS rider_mix
FROM pol LEFT JOIN r USING (pol_num)
