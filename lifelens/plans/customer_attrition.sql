-- Owners with no in-force policy and an exited one; exit date and reason of the latest exit.
WITH snap AS (SELECT * FROM pol_snap WHERE image_date = DATE '2024-12-31'),
left_owners AS (
  SELECT po_num FROM snap GROUP BY po_num
  HAVING NOT bool_or(pol_stat_cd IN ('1','2','3','5')) AND bool_or(pol_stat_cd IN ('B','E','F','D','C','X'))
),
exits AS (
  SELECT s.po_num, s.pol_num, s.pol_stat_cd, coalesce(s.pol_trmn_dt, s.xpry_dt) AS exit_dt,
    row_number() OVER (PARTITION BY s.po_num ORDER BY coalesce(s.pol_trmn_dt, s.xpry_dt) DESC NULLS LAST, s.pol_num) AS rn
  FROM snap s JOIN left_owners USING (po_num) WHERE s.pol_stat_cd IN ('B','E','F','D','C','X')
)
SELECT po_num, exit_dt,
  CASE pol_stat_cd WHEN 'B' THEN 'LAPSED' WHEN 'E' THEN 'SURRENDERED' WHEN 'F' THEN 'MATURED' WHEN 'D' THEN 'BENEFIT_PAID' ELSE 'OTHER' END AS exit_reason
FROM exits WHERE rn = 1
