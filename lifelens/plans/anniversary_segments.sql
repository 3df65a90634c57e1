-- Latest policy in force three or more years per owner, segmented by decile, owner APE and original agent.
WITH pol AS (
  SELECT s.*, CAST(round(coalesce(s.mode_prem, 0) * (12 // CAST(s.pmt_mode AS INTEGER)) * CASE WHEN p.sngl_prem_ind = 'Y' THEN 0.1 ELSE 1 END, 2) AS DECIMAL(18,2)) AS ape
  FROM pol_snap s LEFT JOIN plan_dim p ON p.plan_code = s.plan_code AND p.vers_num = s.vers_num
  WHERE s.image_date = DATE '2024-12-31' AND s.pol_stat_cd IN ('1','2','3','5')
), o AS (SELECT po_num, sum(ape) AS owner_ape FROM pol GROUP BY po_num),
c AS (SELECT *, row_number() OVER (PARTITION BY po_num ORDER BY pol_eff_dt DESC, pol_num) AS rn FROM pol WHERE pol_eff_dt <= DATE '2021-12-31')
SELECT c.po_num, c.pol_num, CAST(c.lapse_decile AS INTEGER) AS decile, CAST(o.owner_ape AS DECIMAL(18,2)) AS owner_ape,
  CASE WHEN c.lapse_decile BETWEEN 1 AND 2 AND o.owner_ape > 65000 THEN 'HIGH'
       WHEN c.lapse_decile BETWEEN 3 AND 5 AND o.owner_ape <= 65000 AND c.sa_code = c.wa_code THEN 'MEDIUM' ELSE 'LOW' END AS segment
FROM c JOIN o USING (po_num) WHERE rn = 1
