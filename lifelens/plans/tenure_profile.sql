-- In-force customers by own tenure band and servicing agent's tenure band.
WITH pol AS (SELECT *, row_number() OVER (PARTITION BY po_num ORDER BY pol_eff_dt DESC NULLS LAST, pol_num) AS rn
             FROM pol_snap WHERE image_date = DATE '2024-12-31' AND pol_stat_cd IN ('1','2','3','5')),
cli AS (SELECT DISTINCT ON (cli_num) cli_num, frst_join_dt FROM cli_dim ORDER BY cli_num),
j AS (SELECT pol.po_num,
  CASE WHEN cli.frst_join_dt + to_years(CAST(2024 - year(cli.frst_join_dt) AS INTEGER)) > DATE '2024-12-31' THEN 2024 - year(cli.frst_join_dt) - 1 ELSE 2024 - year(cli.frst_join_dt) END AS cy,
  CASE WHEN a.agt_join_dt + to_years(CAST(2024 - year(a.agt_join_dt) AS INTEGER)) > DATE '2024-12-31' THEN 2024 - year(a.agt_join_dt) - 1 ELSE 2024 - year(a.agt_join_dt) END AS ay
  FROM pol LEFT JOIN cli ON cli.cli_num = pol.po_num LEFT JOIN agt_dim a ON a.agt_code = pol.sa_code WHERE rn = 1)
SELECT CASE WHEN cy IS NULL THEN 'UNKNOWN' WHEN cy < 1 THEN '<1' WHEN cy < 3 THEN '1-2' WHEN cy < 5 THEN '3-4' WHEN cy < 10 THEN '5-9' ELSE '10+' END AS cust_band,
       CASE WHEN ay IS NULL THEN 'UNKNOWN' WHEN ay < 1 THEN '<1' WHEN ay < 3 THEN '1-2' WHEN ay < 5 THEN '3-4' WHEN ay < 10 THEN '5-9' ELSE '10+' END AS agent_band,
       count(DISTINCT po_num) AS customers
FROM j GROUP BY ALL
