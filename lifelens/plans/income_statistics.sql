-- In-force owners by tenure-grown income band and health holding.
WITH o AS (
  SELECT s.po_num, coalesce(bool_or(coalesce(p.prod_cat IN ('HLTH', 'CI'), false)), false) AS has_health
  FROM pol_snap s LEFT JOIN plan_dim p ON p.plan_code = s.plan_code AND p.vers_num = s.vers_num
  WHERE s.image_date = DATE '2024-12-31' AND s.pol_stat_cd IN ('1','2','3','5') GROUP BY 1
), cli AS (SELECT DISTINCT ON (cli_num) cli_num, mthly_incm, frst_join_dt FROM cli_dim ORDER BY cli_num),
i AS (SELECT o.po_num, o.has_health, CAST(cli.mthly_incm AS DOUBLE) * (1 + 0.05 *
  CASE WHEN cli.frst_join_dt + to_years(CAST(2024 - year(cli.frst_join_dt) AS INTEGER)) > DATE '2024-12-31' THEN 2024 - year(cli.frst_join_dt) - 1 ELSE 2024 - year(cli.frst_join_dt) END) AS income
  FROM o LEFT JOIN cli ON cli.cli_num = o.po_num)
SELECT CASE WHEN income IS NULL OR income < 0 THEN 'UNDECLARED' WHEN income < 10000 THEN '<10k' WHEN income < 20000 THEN '10-20k' WHEN income < 50000 THEN '20-50k' ELSE '50k+' END AS income_band,
  has_health, count(*) AS owners, avg(income) AS mean_income
FROM i GROUP BY ALL
