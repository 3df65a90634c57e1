-- Per owner, in-force policies by how they paid around the previous due date.
WITH pol AS (
  SELECT pol_num, po_num, CAST(pd_to_dt - to_months(CAST(pmt_mode AS INTEGER)) AS DATE) AS prev_due
  FROM pol_snap WHERE image_date = DATE '2024-12-31' AND pol_stat_cd IN ('1','2','3','5')
), f AS (
  SELECT pol.pol_num, pol.po_num, pol.prev_due, min(t.trxn_dt) AS first_pay
  FROM pol LEFT JOIN trxn_hist t ON t.pol_num = pol.pol_num AND t.trxn_cd = 'T0010'
    AND t.trxn_dt BETWEEN pol.prev_due - INTERVAL 2 MONTH AND pol.prev_due + INTERVAL 2 MONTH
  GROUP BY ALL
)
SELECT po_num,
  CASE WHEN first_pay IS NULL THEN 'NO_PAYMENT' WHEN first_pay - prev_due < -30 THEN 'EARLY_30PLUS' WHEN first_pay - prev_due < 0 THEN 'EARLY'
       WHEN first_pay - prev_due = 0 THEN 'SAME_DAY' WHEN first_pay - prev_due < 30 THEN 'LATE' ELSE 'LATE_30PLUS' END AS band,
  count(DISTINCT pol_num) AS policies
FROM f GROUP BY ALL
