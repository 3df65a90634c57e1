-- Paid over APE for VIP owners' in-force policies in 2024.
WITH pol AS (
  SELECT s.pol_num, s.po_num, CAST(round(coalesce(s.mode_prem, 0) * (12 // CAST(s.pmt_mode AS INTEGER)) * CASE WHEN p.sngl_prem_ind = 'Y' THEN 0.1 ELSE 1 END, 2) AS DECIMAL(18,2)) AS ape
  FROM pol_snap s LEFT JOIN plan_dim p ON p.plan_code = s.plan_code AND p.vers_num = s.vers_num
  WHERE s.image_date = DATE '2024-12-31' AND s.pol_stat_cd IN ('1','2','3','5')
), o AS (SELECT po_num, sum(ape) AS owner_ape FROM pol GROUP BY 1 HAVING sum(ape) >= 65000),
t AS (SELECT DISTINCT ON (trxn_id) trxn_id, pol_num, trxn_amt FROM trxn_hist WHERE trxn_cd = 'T0010' AND year(trxn_dt) = 2024 ORDER BY trxn_id),
paid AS (SELECT pol_num, sum(trxn_amt) AS paid FROM t WHERE trxn_id NOT IN (SELECT undo_trxn_id FROM trxn_hist WHERE undo_trxn_id IS NOT NULL) GROUP BY 1),
j AS (SELECT pol.pol_num, pol.po_num, o.owner_ape, pol.ape, coalesce(paid.paid, 0) AS paid FROM pol JOIN o USING (po_num) LEFT JOIN paid USING (pol_num))
SELECT pol_num, po_num, CASE WHEN owner_ape >= 300000 THEN 'PLATINUM' WHEN owner_ape >= 150000 THEN 'GOLD' ELSE 'SILVER' END AS tier,
  CAST(ape AS DECIMAL(18,2)) AS ape, CAST(paid AS DECIMAL(18,2)) AS paid,
  CASE WHEN ape = 0 THEN NULL ELSE CAST(paid AS DOUBLE) / CAST(ape AS DOUBLE) END AS policy_ratio,
  CAST(sum(paid) OVER (PARTITION BY po_num) AS DOUBLE) / CAST(owner_ape AS DOUBLE) AS owner_ratio,
  paid >= ape AS paid_in_full
FROM j
