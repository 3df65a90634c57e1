-- Online and cash premium payments, online claims and latest visit per in-force owner.
WITH snap AS (SELECT pol_num, po_num, pol_stat_cd FROM pol_snap WHERE image_date = DATE '2024-12-31'),
o AS (SELECT DISTINCT po_num FROM snap WHERE pol_stat_cd IN ('1','2','3','5')),
pay AS (SELECT s.po_num,
  count(DISTINCT t.trxn_id) FILTER (WHERE t.payment_method IN ('EWALLET','CARD','BANK_TRANSFER')) AS online_payments,
  count(DISTINCT t.trxn_id) FILTER (WHERE t.payment_method = 'CASH') AS cash_payments
  FROM trxn_hist t JOIN snap s ON s.pol_num = t.pol_num WHERE t.trxn_cd = 'T0010' AND t.trxn_dt <= DATE '2024-12-31' GROUP BY 1),
cl AS (SELECT s.po_num, count(DISTINCT c.clm_id) AS online_claims FROM claim_det c JOIN snap s ON s.pol_num = c.pol_num WHERE c.submit_channel = 'ONLINE' GROUP BY 1),
v AS (SELECT customer_id AS po_num, max(date_time) AS last_visit FROM web_hits WHERE exclude_hit = 0 AND hit_source = 1 AND customer_id IS NOT NULL GROUP BY 1)
SELECT o.po_num, coalesce(online_payments, 0) AS online_payments, coalesce(cash_payments, 0) AS cash_payments, coalesce(online_claims, 0) AS online_claims, last_visit
FROM o LEFT JOIN pay USING (po_num) LEFT JOIN cl USING (po_num) LEFT JOIN v USING (po_num)
