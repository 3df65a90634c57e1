-- Rows, distinct keys and duplicates for the standard table keys.
SELECT 'cli_dim' AS table_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT cli_num FROM cli_dim)) AS distinct_keys,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT cli_num FROM cli_dim)) AS duplicates FROM cli_dim
UNION ALL
SELECT 'pol_snap', count(*), (SELECT count(*) FROM (SELECT DISTINCT pol_num, image_date FROM pol_snap)),
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT pol_num, image_date FROM pol_snap)) FROM pol_snap
UNION ALL
SELECT 'trxn_hist', count(*), (SELECT count(*) FROM (SELECT DISTINCT trxn_id FROM trxn_hist)),
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT trxn_id FROM trxn_hist)) FROM trxn_hist
UNION ALL
SELECT 'claim_det', count(*), (SELECT count(*) FROM (SELECT DISTINCT clm_id FROM claim_det)),
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT clm_id FROM claim_det)) FROM claim_det
