-- Phone changes from audit remarks, agent phone flags and days to a later full withdrawal.
WITH t AS (SELECT DISTINCT ON (trxn_id) * FROM trxn_hist ORDER BY trxn_id),
ch AS (
  SELECT trxn_id, pol_num, trxn_dt,
    regexp_extract(trxn_desc, '<Remark>[^<]*from (\d+) to (\d+)[^<]*</Remark>', 1) AS old_phone,
    regexp_extract(trxn_desc, '<Remark>[^<]*from (\d+) to (\d+)[^<]*</Remark>', 2) AS new_phone
  FROM t WHERE trxn_cd = 'P0150' AND regexp_matches(trxn_desc, '<Remark>[^<]*from (\d+) to (\d+)[^<]*</Remark>')
), w AS (
  SELECT ch.trxn_id, min(t.trxn_dt) AS wd FROM ch JOIN t ON t.pol_num = ch.pol_num AND t.trxn_cd = 'W0300' AND t.trxn_desc = 'Full fund withdrawal' AND t.trxn_dt >= ch.trxn_dt GROUP BY 1
)
SELECT ch.trxn_id, ch.pol_num, ch.old_phone, ch.new_phone,
  ch.new_phone IN (SELECT mobl_phon_num FROM agt_dim WHERE mobl_phon_num IS NOT NULL) AS agent_phone,
  coalesce(ch.new_phone = sa.mobl_phon_num, false) AS servicing_agent_phone,
  CAST(w.wd - ch.trxn_dt AS INTEGER) AS days_to_withdrawal,
  CASE WHEN w.wd IS NULL THEN 'NONE' WHEN w.wd - ch.trxn_dt <= 7 THEN '0-7' WHEN w.wd - ch.trxn_dt <= 14 THEN '8-14'
       WHEN w.wd - ch.trxn_dt <= 30 THEN '15-30' WHEN w.wd - ch.trxn_dt <= 60 THEN '31-60' ELSE '>60' END AS band
FROM ch LEFT JOIN w USING (trxn_id)
LEFT JOIN pol_snap s ON s.pol_num = ch.pol_num AND s.image_date = DATE '2024-12-31'
LEFT JOIN agt_dim sa ON sa.agt_code = s.sa_code
