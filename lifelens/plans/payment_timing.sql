-- Applied, unreversed premiums numbered newest first with due date, days late and band.
WITH p AS (SELECT DISTINCT ON (trxn_id) trxn_id, pol_num, trxn_dt FROM trxn_hist WHERE trxn_cd = 'T0010' ORDER BY trxn_id),
u AS (SELECT * FROM p WHERE trxn_id NOT IN (SELECT undo_trxn_id FROM trxn_hist WHERE undo_trxn_id IS NOT NULL)),
j AS (
  SELECT u.trxn_id, u.pol_num, u.trxn_dt, s.pd_to_dt, CAST(s.pmt_mode AS INTEGER) AS m,
    row_number() OVER (PARTITION BY u.pol_num ORDER BY u.trxn_dt DESC, u.trxn_id DESC) AS cycle
  FROM u JOIN pol_snap s ON s.pol_num = u.pol_num AND s.image_date = DATE '2024-12-31'
), d AS (SELECT *, CAST(pd_to_dt - to_months(CAST(cycle * m AS INTEGER)) AS DATE) AS due_dt FROM j)
SELECT trxn_id, pol_num, CAST(cycle AS INTEGER) AS cycle, due_dt, CAST(trxn_dt - due_dt AS INTEGER) AS days_late,
  CASE WHEN trxn_dt - due_dt < -14 THEN '<-14' WHEN trxn_dt - due_dt < -7 THEN '[-14,-7)' WHEN trxn_dt - due_dt < 0 THEN '[-7,0)'
       WHEN trxn_dt - due_dt < 7 THEN '[0,7)' WHEN trxn_dt - due_dt < 14 THEN '[7,14)' WHEN trxn_dt - due_dt < 25 THEN '[14,25)'
       WHEN trxn_dt - due_dt < 45 THEN '[25,45)' WHEN trxn_dt - due_dt < 55 THEN '[45,55)' WHEN trxn_dt - due_dt < 60 THEN '[55,60)'
       WHEN trxn_dt - due_dt >= 60 THEN '>=60' END AS band
FROM d
