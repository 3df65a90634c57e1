-- Original, reassigned or orphaned servicing per in-force policy.
SELECT s.pol_num, s.wa_code, s.sa_code,
  CASE WHEN s.sa_code IS NULL OR s.sa_code = 'HA000001' OR a.agt_code IS NULL OR a.stat_cd <> '1' THEN 'ORPHAN'
       WHEN s.sa_code = s.wa_code THEN 'ORIGINAL' ELSE 'REASSIGNED' END AS relationship
FROM pol_snap s LEFT JOIN agt_dim a ON a.agt_code = s.sa_code
WHERE s.image_date = DATE '2024-12-31' AND s.pol_stat_cd IN ('1','2','3','5')
