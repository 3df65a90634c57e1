-- Owners, insured children and policies by owner and child age band.
WITH cli AS (SELECT DISTINCT ON (cli_num) cli_num, birth_dt FROM cli_dim ORDER BY cli_num),
age AS (SELECT cli_num, CASE WHEN birth_dt + to_years(CAST(2024 - year(birth_dt) AS INTEGER)) > DATE '2024-12-31' THEN 2024 - year(birth_dt) - 1 ELSE 2024 - year(birth_dt) END AS age FROM cli),
j AS (
  SELECT s.po_num, c.cli_num, c.pol_num, o.age AS oa, k.age AS ka
  FROM cvg_dtl c JOIN pol_snap s ON s.pol_num = c.pol_num
  LEFT JOIN age o ON o.cli_num = s.po_num LEFT JOIN age k ON k.cli_num = c.cli_num
  WHERE s.image_date = DATE '2024-12-31' AND s.pol_stat_cd IN ('1','2','3','5') AND c.rel_to_insrd = '03' AND c.cvg_stat_cd = '1'
)
SELECT CASE WHEN oa IS NULL OR oa < 0 THEN 'UNKNOWN' WHEN oa < 30 THEN '<30' WHEN oa < 40 THEN '30-39' WHEN oa < 50 THEN '40-49' ELSE '50+' END AS owner_band,
       CASE WHEN ka IS NULL OR ka < 0 THEN 'UNKNOWN' WHEN ka < 6 THEN '0-5' WHEN ka < 12 THEN '6-11' WHEN ka < 18 THEN '12-17' ELSE '18+' END AS child_band,
       count(DISTINCT po_num) AS owners, count(DISTINCT cli_num) AS children, count(DISTINCT pol_num) AS policies
FROM j GROUP BY ALL
