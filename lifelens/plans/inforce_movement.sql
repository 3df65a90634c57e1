-- In-force movement between consecutive snapshot dates by product family.
WITH s AS (
  SELECT s.image_date, s.pol_num, s.pol_stat_cd, p.prod_cat, s.pol_stat_cd IN ('1','2','3','5') AS inf,
    CAST(round(coalesce(s.mode_prem, 0) * (12 // CAST(s.pmt_mode AS INTEGER)) * CASE WHEN p.sngl_prem_ind = 'Y' THEN 0.1 ELSE 1 END, 2) AS DECIMAL(18,2)) AS ape
  FROM pol_snap s LEFT JOIN plan_dim p ON p.plan_code = s.plan_code AND p.vers_num = s.vers_num
), d AS (SELECT image_date AS d0, lead(image_date) OVER (ORDER BY image_date) AS d1 FROM (SELECT DISTINCT image_date FROM pol_snap)),
k AS (SELECT DISTINCT d0, d1, pol_num FROM d JOIN s ON s.image_date IN (d0, d1) WHERE d1 IS NOT NULL),
j AS (
  SELECT k.d1 AS image_date, CASE WHEN n.pol_num IS NULL THEN b.prod_cat ELSE n.prod_cat END AS prod_cat, coalesce(b.inf, false) AS i0, coalesce(n.inf, false) AS i1,
    b.pol_stat_cd AS s0, n.pol_stat_cd AS s1, b.ape AS a0, n.ape AS a1
  FROM k LEFT JOIN s b ON b.image_date = d0 AND b.pol_num = k.pol_num LEFT JOIN s n ON n.image_date = d1 AND n.pol_num = k.pol_num
)
SELECT image_date, prod_cat,
  CASE WHEN i0 AND i1 THEN 'CONTINUED' WHEN i1 AND s0 IN ('B','E','F','D','C','X') THEN 'REINSTATED' WHEN i1 THEN 'NEW'
    WHEN s1 = 'B' THEN 'LAPSED' WHEN s1 = 'E' THEN 'SURRENDERED' WHEN s1 = 'F' THEN 'MATURED' WHEN s1 = 'D' THEN 'BENEFIT_PAID' ELSE 'OTHER' END AS movement,
  count(*) AS policies, CAST(sum(CASE WHEN i0 THEN a0 ELSE 0 END) AS DECIMAL(18,2)) AS ape_before, CAST(sum(CASE WHEN i1 THEN a1 ELSE 0 END) AS DECIMAL(18,2)) AS ape_after
FROM j WHERE i0 OR i1 GROUP BY ALL
