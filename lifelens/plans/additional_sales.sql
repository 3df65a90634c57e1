-- Base policies and riders issued in Q4 2024 to the clients on a campaign list.
WITH l AS (SELECT DISTINCT tgt_cust_id AS po_num FROM lead_tgt WHERE cmpgn_id = 'CMP-2024-Q4-RET'),
j AS (SELECT s.po_num, c.pol_num, c.cvg_typ FROM cvg_dtl c JOIN pol_snap s ON s.pol_num = c.pol_num AND s.image_date = DATE '2024-12-31'
      JOIN l ON l.po_num = s.po_num WHERE c.cvg_iss_dt BETWEEN DATE '2024-10-01' AND DATE '2024-12-31')
SELECT po_num, count(DISTINCT pol_num) FILTER (WHERE cvg_typ = 'B') AS base_sales, count(*) FILTER (WHERE cvg_typ IN ('R','W')) AS rider_sales
FROM j GROUP BY po_num
