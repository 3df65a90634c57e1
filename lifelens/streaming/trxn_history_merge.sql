-- One row per transaction id: the row of its latest load.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY trxn_id ORDER BY load_ts DESC, pol_num, trxn_cd, reasn_code, trxn_desc, undo_trxn_id,
    payment_method, trxn_amt, trxn_dt, eff_dt) AS rn FROM (SELECT DISTINCT * FROM trxn_hist)
) WHERE rn = 1
