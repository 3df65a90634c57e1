-- Policies submitted in 2024 by owners who already had an effective policy.
WITH snap AS (SELECT * FROM pol_snap WHERE image_date = DATE '2024-12-31'),
f AS (SELECT po_num, pol_eff_dt AS first_eff, wa_code AS first_wa FROM (
  SELECT *, row_number() OVER (PARTITION BY po_num ORDER BY pol_eff_dt, pol_num) AS rn FROM snap WHERE pol_eff_dt IS NOT NULL) WHERE rn = 1)
SELECT s.pol_num, s.po_num, CAST(s.sbmt_dt - f.first_eff AS INTEGER) AS gap_days,
  CASE WHEN s.sbmt_dt - f.first_eff < 30 THEN '<30' WHEN s.sbmt_dt - f.first_eff < 60 THEN '30-60' WHEN s.sbmt_dt - f.first_eff < 90 THEN '60-90'
       WHEN s.sbmt_dt - f.first_eff < 180 THEN '90-180' WHEN s.sbmt_dt - f.first_eff < 365 THEN '180-365' ELSE '365+' END AS gap_band,
  s.wa_code = f.first_wa AS same_agent
FROM snap s JOIN f USING (po_num)
WHERE s.sbmt_dt BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' AND s.sbmt_dt > f.first_eff
