-- Submitted and approved claims per claimant and type in 2024.
WITH c AS (
  SELECT *, row_number() OVER (PARTITION BY clm_id ORDER BY CASE WHEN clm_stat_code IN ('A','D') THEN 0 ELSE 1 END, clm_stat_code,
    clm_aprov_dt DESC NULLS LAST, clm_recv_dt DESC NULLS LAST, pol_num, cli_num, clm_code, diagnosis, submit_channel, payo_typ, direct_billing, clm_prvd_amt, clm_aprov_amt, clm_eff_dt) AS rn
  FROM claim_det
), u AS (SELECT * FROM c WHERE rn = 1 AND clm_recv_dt BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'),
m AS (SELECT cli_num, count(DISTINCT clm_code) > 1 AS multi_type FROM u GROUP BY cli_num)
SELECT u.cli_num, u.clm_code, count(*) AS submitted, CAST(sum(clm_prvd_amt) AS DECIMAL(18,2)) AS submitted_amt,
  count(*) FILTER (WHERE clm_stat_code = 'A') AS approved,
  CAST(coalesce(sum(clm_aprov_amt) FILTER (WHERE clm_stat_code = 'A'), 0) AS DECIMAL(18,2)) AS approved_amt, any_value(m.multi_type) AS multi_type
FROM u JOIN m USING (cli_num) GROUP BY u.cli_num, u.clm_code
