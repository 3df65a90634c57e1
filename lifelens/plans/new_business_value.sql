-- NBV of each base coverage issued in 2024 from the margin in force at issue.
WITH pol AS (
  SELECT s.pol_num,
    CAST(round(coalesce(s.mode_prem, 0) * (12 // CAST(s.pmt_mode AS INTEGER)) * CASE WHEN p.sngl_prem_ind = 'Y' THEN 0.1 ELSE 1 END, 2) AS DECIMAL(18,2)) AS ape,
    CASE WHEN a.agt_code IS NULL OR a.loc_cd IS NULL THEN
           CASE s.dist_chnl_cd WHEN '01' THEN 'AGENCY' WHEN '02' THEN 'BANCA' WHEN '03' THEN 'DMTM' WHEN '05' THEN 'DIGITAL' WHEN '07' THEN 'BROKER' ELSE 'UNKNOWN' END
         WHEN a.channel = '*' THEN 'AGENCY' ELSE a.channel END AS channel
  FROM pol_snap s LEFT JOIN plan_dim p ON p.plan_code = s.plan_code AND p.vers_num = s.vers_num LEFT JOIN agt_dim a ON a.agt_code = s.wa_code
  WHERE s.image_date = DATE '2024-12-31'
), c AS (
  SELECT c.cvg_id, c.pol_num, c.plan_code, c.cvg_iss_dt, coalesce(pol.ape, 0) AS ape, coalesce(pol.channel, 'UNKNOWN') AS channel
  FROM cvg_dtl c LEFT JOIN pol USING (pol_num) WHERE c.cvg_typ = 'B' AND c.cvg_iss_dt BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
), m AS (
  SELECT c.cvg_id, arg_max(h.margin, h.effective_date) AS margin, max(h.effective_date) AS eff
  FROM c JOIN margin_hist h ON h.plan_code = c.plan_code AND h.channel = c.channel AND h.effective_date <= c.cvg_iss_dt GROUP BY c.cvg_id
)
SELECT c.cvg_id, c.pol_num, c.channel, CAST(c.ape AS DECIMAL(18,2)) AS ape,
  CASE WHEN c.cvg_iss_dt < m.eff + INTERVAL 3 MONTH THEN m.margin END AS margin,
  CAST(CASE WHEN c.cvg_iss_dt < m.eff + INTERVAL 3 MONTH THEN round(c.ape * m.margin, 2) ELSE 0 END AS DECIMAL(18,2)) AS nbv
FROM c LEFT JOIN m USING (cvg_id)
