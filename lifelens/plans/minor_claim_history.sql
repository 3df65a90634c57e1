-- Acute versus other claims per claimant, channels, minor-only flag and recent amount.
WITH c AS (
  SELECT *, row_number() OVER (PARTITION BY clm_id ORDER BY CASE WHEN clm_stat_code IN ('A','D') THEN 0 ELSE 1 END, clm_stat_code,
    clm_aprov_dt DESC NULLS LAST, clm_recv_dt DESC NULLS LAST, pol_num, cli_num, clm_code, diagnosis, submit_channel, payo_typ, direct_billing, clm_prvd_amt, clm_aprov_amt, clm_eff_dt) AS rn
  FROM claim_det
), u AS (SELECT *, coalesce(substr(upper(trim(diagnosis)), 1, 3) IN ('J06','A09','K35','S52') AND trim(diagnosis) <> '', false) AS acute FROM c WHERE rn = 1),
ch AS (SELECT cli_num, list_sort(list(DISTINCT submit_channel)) AS channels FROM claim_det WHERE submit_channel IS NOT NULL GROUP BY cli_num),
g AS (SELECT cli_num, count(*) FILTER (WHERE acute) AS acute_claims, count(*) FILTER (WHERE NOT acute) AS other_claims,
  CAST(coalesce(sum(clm_prvd_amt) FILTER (WHERE clm_recv_dt >= DATE '2024-07-01'), 0) AS DECIMAL(18,2)) AS recent_amt FROM u GROUP BY cli_num)
SELECT g.cli_num, acute_claims, other_claims, coalesce(ch.channels, []) AS channels, other_claims = 0 AS minor_only, recent_amt
FROM g LEFT JOIN ch USING (cli_num)
