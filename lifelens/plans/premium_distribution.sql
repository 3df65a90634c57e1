-- 2024 issues in twenty buckets of descending-APE percent rank.
WITH pol AS (
  SELECT s.pol_num, CAST(round(coalesce(s.mode_prem, 0) * (12 // CAST(s.pmt_mode AS INTEGER)) * CASE WHEN p.sngl_prem_ind = 'Y' THEN 0.1 ELSE 1 END, 2) AS DECIMAL(18,2)) AS ape
  FROM pol_snap s LEFT JOIN plan_dim p ON p.plan_code = s.plan_code AND p.vers_num = s.vers_num
  WHERE s.image_date = DATE '2024-12-31' AND year(s.pol_iss_dt) = 2024
), r AS (SELECT *, CASE WHEN count(*) OVER () = 1 THEN 0.0 ELSE (rank() OVER (ORDER BY ape DESC) - 1) / (count(*) OVER () - 1) END AS pr FROM pol),
b AS (SELECT *, CAST((SELECT count(*) FROM range(20) t(k) WHERE round(k * 0.05, 10) <= pr) AS INTEGER) AS bucket FROM r)
SELECT bucket, count(*) AS policies, CAST(min(ape) AS DECIMAL(18,2)) AS min_ape, CAST(max(ape) AS DECIMAL(18,2)) AS max_ape, avg(CAST(ape AS DOUBLE)) AS mean_ape
FROM b GROUP BY bucket
