-- Each coverage sold to a target lead's customer credited to one lead.
WITH own AS (SELECT pol_num, po_num FROM pol_snap WHERE image_date = DATE '2024-12-31'),
cand AS (
  SELECT c.cvg_id, l.tgt_id, l.cmpgn_id, c.pol_num, c.cvg_iss_dt,
    row_number() OVER (PARTITION BY c.cvg_id ORDER BY l.priority, l.batch_start_date DESC, l.tgt_id) AS rn
  FROM cvg_dtl c JOIN own o ON o.pol_num = c.pol_num JOIN lead_tgt l ON l.tgt_cust_id = o.po_num
  WHERE l.tgt_ctrl_ind = 'T' AND c.cvg_iss_dt BETWEEN l.batch_start_date AND l.batch_end_date
    AND CASE WHEN c.new_cnfrm_dt IS NULL THEN c.cvg_iss_dt >= DATE '2024-12-11' ELSE c.new_cnfrm_dt - c.cvg_iss_dt <= 20 END
)
SELECT cvg_id, tgt_id, cmpgn_id, pol_num, cvg_iss_dt FROM cand WHERE rn = 1
