-- Life-stage rank per in-force owner: lowest rank over its in-force policies.
WITH cli AS (SELECT DISTINCT ON (cli_num) cli_num, birth_dt, no_dpnd FROM cli_dim ORDER BY cli_num),
age AS (
  SELECT cli_num, no_dpnd,
    CASE WHEN birth_dt + to_years(CAST(2024 - year(birth_dt) AS INTEGER)) > DATE '2024-12-31' THEN 2024 - year(birth_dt) - 1 ELSE 2024 - year(birth_dt) END AS age
  FROM cli
),
j AS (
  SELECT s.po_num, s.insrd_num, o.age AS a, i.age AS i, coalesce(o.no_dpnd > 0, false) AS dep
  FROM pol_snap s LEFT JOIN age o ON o.cli_num = s.po_num LEFT JOIN age i ON i.cli_num = s.insrd_num
  WHERE s.image_date = DATE '2024-12-31' AND s.pol_stat_cd IN ('1','2','3','5')
)
SELECT po_num, CAST(min(CASE
  WHEN a IS NULL THEN 7
  WHEN a > 46 THEN CASE WHEN dep THEN 1 ELSE 2 END
  WHEN dep AND i < 18 THEN 3
  WHEN dep AND i >= 18 AND abs(a - i) >= 18 THEN 4
  WHEN dep AND i >= 18 AND abs(a - i) <= 10 THEN 5
  WHEN dep THEN 7
  WHEN insrd_num = po_num THEN 6
  ELSE 7 END) AS INTEGER) AS stage
FROM j GROUP BY po_num
