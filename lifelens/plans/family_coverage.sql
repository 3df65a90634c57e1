-- Whom each owner insures, by relation and base versus rider.
SELECT s.po_num,
  CASE c.rel_to_insrd WHEN '01' THEN 'SELF' WHEN '02' THEN 'SPOUSE' WHEN '03' THEN 'CHILD' WHEN '04' THEN 'PARENT' ELSE 'OTHER' END AS relation,
  CASE WHEN c.cvg_typ = 'B' THEN 'BASE' ELSE 'RIDER' END AS kind,
  count(DISTINCT c.cli_num) AS insured, count(*) AS coverages
FROM cvg_dtl c JOIN pol_snap s ON s.pol_num = c.pol_num
WHERE s.image_date = DATE '2024-12-31' AND s.pol_stat_cd IN ('1','2','3','5') AND c.cvg_stat_cd = '1'
GROUP BY ALL
