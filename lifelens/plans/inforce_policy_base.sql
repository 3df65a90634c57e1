-- In-force policies effective by the month-end, with APE, family and whole years in force.
SELECT s.pol_num, s.po_num, s.plan_code, p.prod_cat,
  CAST(round(coalesce(s.mode_prem, 0) * (12 // CAST(s.pmt_mode AS INTEGER)) * CASE WHEN p.sngl_prem_ind = 'Y' THEN 0.1 ELSE 1 END, 2) AS DECIMAL(18,2)) AS ape,
  CAST(CASE WHEN s.pol_eff_dt + to_years(CAST(year(DATE '2024-12-31') - year(s.pol_eff_dt) AS INTEGER)) > DATE '2024-12-31'
            THEN year(DATE '2024-12-31') - year(s.pol_eff_dt) - 1 ELSE year(DATE '2024-12-31') - year(s.pol_eff_dt) END AS INTEGER) AS tenure_years
FROM pol_snap s LEFT JOIN plan_dim p ON p.plan_code = s.plan_code AND p.vers_num = s.vers_num
WHERE s.image_date = DATE '2024-12-31' AND s.pol_stat_cd IN ('1','2','3','5') AND s.pol_eff_dt <= DATE '2024-12-31'
