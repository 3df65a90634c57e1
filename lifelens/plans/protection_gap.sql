-- Protection gap, cover ratio and band per in-force owner.
WITH pol AS (SELECT pol_num, po_num FROM pol_snap WHERE image_date = DATE '2024-12-31' AND pol_stat_cd IN ('1','2','3','5')),
cov AS (SELECT pol.po_num, coalesce(sum(c.face_amt), 0) AS cover FROM pol LEFT JOIN cvg_dtl c ON c.pol_num = pol.pol_num AND c.cvg_typ = 'B' AND c.cvg_stat_cd = '1' GROUP BY 1),
cli AS (SELECT DISTINCT ON (cli_num) cli_num, mthly_incm, no_dpnd FROM cli_dim ORDER BY cli_num),
j AS (SELECT cov.po_num, cov.cover, cli.mthly_incm AS income, cli.no_dpnd FROM cov LEFT JOIN cli ON cli.cli_num = cov.po_num),
r AS (SELECT po_num,
  CAST(CASE WHEN income IS NULL OR income = 0 THEN 0 ELSE income * 120 - cover END AS DECIMAL(18,2)) AS gap,
  CASE WHEN no_dpnd > 0 AND income > 0 THEN 100.0 * CAST(cover AS DOUBLE) / (120.0 * least(CAST(income AS DOUBLE), 20000.0)) ELSE 0.0 END AS ratio FROM j)
SELECT po_num, gap, ratio,
  CASE WHEN ratio > 75 THEN '>75' WHEN ratio > 50 THEN '50-75' WHEN ratio > 20 THEN '20-50' WHEN ratio > 0 THEN '0-20' ELSE 'NONE' END AS ratio_band
FROM r
