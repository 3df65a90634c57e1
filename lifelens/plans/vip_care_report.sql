-- Monthly VIP table: tier, onboarding value, later purchases, payment punctuality and lapses.
WITH p AS (
  SELECT s.*, pol_stat_cd IN ('1','2','3','5') AS on_books,
    CAST(round(coalesce(mode_prem, 0) * (12 // CAST(pmt_mode AS INTEGER)) * CASE WHEN d.sngl_prem_ind = 'Y' THEN 0.1 ELSE 1 END, 2) AS DECIMAL(18,2)) AS ape,
    CAST(pd_to_dt - to_months(CAST(pmt_mode AS INTEGER)) AS DATE) AS prev_due
  FROM pol_snap s LEFT JOIN plan_dim d ON d.plan_code = s.plan_code AND d.vers_num = s.vers_num
), o AS (SELECT image_date, po_num, sum(ape) AS owner_ape FROM p WHERE on_books GROUP BY ALL),
t AS (SELECT *, CASE WHEN owner_ape >= 300000 THEN 3 WHEN owner_ape >= 150000 THEN 2 WHEN owner_ape >= 65000 THEN 1 END AS rnk FROM o),
d AS (SELECT image_date, lag(image_date) OVER (ORDER BY image_date) AS prev_date FROM (SELECT DISTINCT image_date FROM pol_snap)),
v AS (SELECT t.*, b.rnk AS before FROM t JOIN d USING (image_date) LEFT JOIN t b ON b.po_num = t.po_num AND b.image_date = d.prev_date WHERE t.rnk IS NOT NULL),
f AS (
  SELECT p.image_date, p.pol_num, min(x.trxn_dt) - any_value(prev_due) AS days FROM p JOIN v USING (image_date, po_num)
  LEFT JOIN trxn_hist x ON x.pol_num = p.pol_num AND x.trxn_cd = 'T0010' AND x.trxn_dt BETWEEN prev_due - INTERVAL 2 MONTH AND prev_due + INTERVAL 2 MONTH
  WHERE on_books GROUP BY ALL
), g AS (SELECT p.*, days, min(pol_eff_dt) OVER (PARTITION BY p.image_date, po_num) AS first_eff FROM p LEFT JOIN f USING (image_date, pol_num))
SELECT v.po_num, v.image_date, CAST(any_value(owner_ape) AS DECIMAL(18,2)) AS owner_ape,
  any_value(CASE rnk WHEN 3 THEN 'PLATINUM' WHEN 2 THEN 'GOLD' ELSE 'SILVER' END) AS tier,
  any_value(CASE WHEN before IS NULL THEN 'new' WHEN rnk > before THEN 'up' WHEN rnk < before THEN 'down' ELSE 'same' END) AS movement,
  count(*) FILTER (WHERE on_books AND pol_eff_dt + INTERVAL 10 YEAR <= image_date) AS old_policies,
  count(*) FILTER (WHERE on_books AND days < 0) AS early, count(*) FILTER (WHERE on_books AND days = 0) AS same_day,
  count(*) FILTER (WHERE on_books AND days > 0) AS late, count(*) FILTER (WHERE on_books AND days IS NULL) AS unpaid,
  any_value(first_eff) AS first_eff, CAST(coalesce(sum(ape) FILTER (WHERE pol_eff_dt = first_eff), 0) AS DECIMAL(18,2)) AS first_ape,
  CAST(coalesce(sum(ape) FILTER (WHERE pol_eff_dt > first_eff AND pol_eff_dt <= first_eff + INTERVAL 24 MONTH), 0) AS DECIMAL(18,2)) AS later_ape,
  count(*) FILTER (WHERE pol_stat_cd = 'B') AS lapsed, CAST(coalesce(sum(ape) FILTER (WHERE pol_stat_cd = 'B'), 0) AS DECIMAL(18,2)) AS lapsed_ape
FROM v JOIN g USING (image_date, po_num) GROUP BY v.po_num, v.image_date
