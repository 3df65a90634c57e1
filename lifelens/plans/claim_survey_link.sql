-- Responses tied to claims by claim id, or by policy or client after receipt.
WITH c AS (
  SELECT *, row_number() OVER (PARTITION BY clm_id ORDER BY CASE WHEN clm_stat_code IN ('A','D') THEN 0 ELSE 1 END, clm_stat_code,
    clm_aprov_dt DESC NULLS LAST, clm_recv_dt DESC NULLS LAST, pol_num, cli_num, clm_code, diagnosis, submit_channel, payo_typ, direct_billing, clm_prvd_amt, clm_aprov_amt, clm_eff_dt) AS rn
  FROM claim_det
), u AS (SELECT clm_id, pol_num, cli_num, clm_recv_dt FROM c WHERE rn = 1),
r AS (SELECT * FROM survey_resp WHERE score IS NOT NULL),
m AS (
  SELECT DISTINCT u.clm_id, r.response_id, r.score, r.local_dt FROM r JOIN u
    ON r.clm_id = u.clm_id OR (r.pol_num = u.pol_num AND r.local_dt >= u.clm_recv_dt) OR (r.cli_num = u.cli_num AND r.local_dt >= u.clm_recv_dt)
)
SELECT clm_id, count(DISTINCT response_id) AS responses, CAST(arg_max(score, (local_dt, response_id)) AS INTEGER) AS last_score FROM m GROUP BY clm_id
