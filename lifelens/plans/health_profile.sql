-- Repaired measurements, first and last BMI, band and smoker flag per insured.
WITH m AS (
  SELECT cli_num, cvg_eff_dt, cvg_id, weight_kg AS w0, CASE WHEN height_cm < 3 THEN height_cm * 100 ELSE height_cm END AS h0
  FROM cvg_dtl WHERE cvg_typ = 'B' AND height_cm IS NOT NULL AND weight_kg IS NOT NULL
), r AS (SELECT cli_num, cvg_eff_dt, cvg_id, CASE WHEN h0 < w0 THEN w0 ELSE h0 END AS h, CASE WHEN h0 < w0 THEN h0 ELSE w0 END AS w FROM m),
b AS (SELECT cli_num, cvg_eff_dt, cvg_id, round(w / pow(h / 100, 2), 2) AS bmi FROM r),
g AS (SELECT cli_num, arg_min(bmi, (cvg_eff_dt, cvg_id)) AS first_bmi, arg_max(bmi, (cvg_eff_dt, cvg_id)) AS last_bmi FROM b GROUP BY cli_num),
s AS (SELECT cli_num, bool_or(smkr_code = 'Y') AS smoker FROM cvg_dtl GROUP BY cli_num)
SELECT g.cli_num, first_bmi, last_bmi,
  CASE WHEN last_bmi < 18.5 THEN 'UNDER' WHEN last_bmi < 23 THEN 'NORMAL' WHEN last_bmi < 25 THEN 'OVER' WHEN last_bmi < 30 THEN 'PRE_OBESE' ELSE 'OBESE' END AS last_band,
  coalesce(s.smoker, false) AS smoker
FROM g LEFT JOIN s USING (cli_num)
