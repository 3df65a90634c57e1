-- Leads, buyers, conversion, cases and APE per campaign and group.
WITH pol AS (
  SELECT s.pol_num, s.po_num, CAST(round(coalesce(s.mode_prem, 0) * (12 // CAST(s.pmt_mode AS INTEGER)) * CASE WHEN p.sngl_prem_ind = 'Y' THEN 0.1 ELSE 1 END, 2) AS DECIMAL(18,2)) AS ape
  FROM pol_snap s LEFT JOIN plan_dim p ON p.plan_code = s.plan_code AND p.vers_num = s.vers_num WHERE s.image_date = DATE '2024-12-31'
), b AS (
  SELECT DISTINCT l.cmpgn_id, l.tgt_ctrl_ind, l.tgt_id, pol.pol_num, pol.ape
  FROM lead_tgt l JOIN pol ON pol.po_num = l.tgt_cust_id JOIN cvg_dtl c ON c.pol_num = pol.pol_num AND c.cvg_typ = 'B'
  WHERE c.cvg_iss_dt BETWEEN l.batch_start_date AND l.batch_end_date
), g AS (SELECT cmpgn_id, tgt_ctrl_ind, count(DISTINCT tgt_id) AS leads FROM lead_tgt GROUP BY ALL),
bb AS (SELECT cmpgn_id, tgt_ctrl_ind, count(DISTINCT tgt_id) AS buyers, count(DISTINCT pol_num) AS cases FROM b GROUP BY ALL),
a AS (SELECT cmpgn_id, tgt_ctrl_ind, sum(ape) AS ape FROM (SELECT DISTINCT cmpgn_id, tgt_ctrl_ind, pol_num, ape FROM b) GROUP BY ALL)
SELECT g.cmpgn_id, g.tgt_ctrl_ind, g.leads, coalesce(bb.buyers, 0) AS buyers, coalesce(bb.buyers, 0) / g.leads AS conversion,
  coalesce(bb.cases, 0) AS cases, CAST(coalesce(a.ape, 0) AS DECIMAL(18,2)) AS ape
FROM g LEFT JOIN bb USING (cmpgn_id, tgt_ctrl_ind) LEFT JOIN a USING (cmpgn_id, tgt_ctrl_ind)
