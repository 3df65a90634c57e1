-- In-force policies maturing 2 to 15 months after the month-end, with the owner's other in-force policies.
WITH pol AS (SELECT * FROM pol_snap WHERE image_date = DATE '2024-12-31' AND pol_stat_cd IN ('1','2','3','5')),
n AS (SELECT po_num, count(*) AS n FROM pol GROUP BY po_num),
d AS (SELECT pol.*, (year(xpry_dt) - 2024) * 12 + month(xpry_dt) - 12 AS m FROM pol
      WHERE xpry_dt BETWEEN DATE '2025-02-28' AND DATE '2026-03-31')
SELECT d.pol_num, d.po_num, d.xpry_dt,
  CAST(CASE WHEN m > 0 AND DATE '2024-12-31' + to_months(CAST(m AS INTEGER)) > xpry_dt THEN m - 1 ELSE m END AS INTEGER) AS months_to_maturity,
  n.n - 1 AS other_inforce, d.sa_code
FROM d JOIN n USING (po_num)
