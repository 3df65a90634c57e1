-- Annualised premium per policy at the 2024-12-31 snapshot: base, active riders and total.
WITH pol AS (
  SELECT s.pol_num, s.mode_prem, CAST(s.pmt_mode AS INTEGER) AS m, coalesce(p.sngl_prem_ind = 'Y', false) AS single
  FROM pol_snap s LEFT JOIN plan_dim p ON p.plan_code = s.plan_code AND p.vers_num = s.vers_num
  WHERE s.image_date = DATE '2024-12-31'
), rid AS (
  SELECT pol_num, sum(cvg_prem) AS prem FROM cvg_dtl
  WHERE cvg_typ IN ('R', 'W') AND cvg_stat_cd = '1' GROUP BY pol_num
)
SELECT pol.pol_num,
  CAST(round(coalesce(pol.mode_prem, 0) * (12 // pol.m) * CASE WHEN single THEN 0.1 ELSE 1 END, 2) AS DECIMAL(18,2)) AS base_ape,
  CAST(round(coalesce(rid.prem, 0) * (12 // pol.m) * CASE WHEN single THEN 0.1 ELSE 1 END, 2) AS DECIMAL(18,2)) AS rider_ape,
  CAST(round(coalesce(pol.mode_prem, 0) * (12 // pol.m) * CASE WHEN single THEN 0.1 ELSE 1 END, 2)
     + round(coalesce(rid.prem, 0) * (12 // pol.m) * CASE WHEN single THEN 0.1 ELSE 1 END, 2) AS DECIMAL(18,2)) AS total_ape
FROM pol LEFT JOIN rid USING (pol_num)
