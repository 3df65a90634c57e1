-- Regular-premium in-force policies paid up to December 2024, in policy years one to three.
WITH p AS (
  SELECT s.pol_num, s.po_num, s.pd_to_dt,
    CASE WHEN s.pol_eff_dt + to_years(CAST(year(s.pd_to_dt) - year(s.pol_eff_dt) AS INTEGER)) > s.pd_to_dt
         THEN year(s.pd_to_dt) - year(s.pol_eff_dt) - 1 ELSE year(s.pd_to_dt) - year(s.pol_eff_dt) END + 1 AS policy_year
  FROM pol_snap s JOIN plan_dim d ON d.plan_code = s.plan_code AND d.vers_num = s.vers_num
  WHERE s.image_date = DATE '2024-12-31' AND s.pol_stat_cd IN ('1','2','3','5') AND d.sngl_prem_ind = 'N'
    AND s.pd_to_dt BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
)
SELECT pol_num, po_num, pd_to_dt, CAST(policy_year AS INTEGER) AS policy_year, CAST(greatest(0, DATE '2024-12-31' - pd_to_dt) AS INTEGER) AS days_overdue
FROM p WHERE policy_year BETWEEN 1 AND 3
