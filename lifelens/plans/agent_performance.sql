-- Agents ranked by first-year APE of 2024 issues into TOP20 / NEXT30 / REST.
WITH pol AS (
  SELECT s.wa_code, CAST(round(coalesce(s.mode_prem, 0) * (12 // CAST(s.pmt_mode AS INTEGER)) * CASE WHEN p.sngl_prem_ind = 'Y' THEN 0.1 ELSE 1 END, 2) AS DECIMAL(18,2)) AS ape
  FROM pol_snap s LEFT JOIN plan_dim p ON p.plan_code = s.plan_code AND p.vers_num = s.vers_num
  WHERE s.image_date = DATE '2024-12-31' AND year(s.pol_iss_dt) = 2024
), f AS (SELECT a.agt_code, sum(pol.ape) AS fy_ape FROM agt_dim a JOIN pol ON pol.wa_code = a.agt_code GROUP BY 1 HAVING sum(pol.ape) > 0),
r AS (SELECT *, row_number() OVER (ORDER BY fy_ape DESC, agt_code) AS rk, count(*) OVER () AS n FROM f)
SELECT agt_code, CAST(fy_ape AS DECIMAL(18,2)) AS fy_ape, CAST(rk AS INTEGER) AS rank,
  CASE WHEN rk <= ceil(0.2 * n) THEN 'TOP20' WHEN rk <= ceil(0.5 * n) THEN 'NEXT30' ELSE 'REST' END AS tier
FROM r
