-- Payment date of each approved claim by payout route, from its latest approved row.
WITH a AS (
  SELECT *, row_number() OVER (PARTITION BY clm_id ORDER BY clm_aprov_dt DESC NULLS LAST, clm_recv_dt DESC NULLS LAST,
    pol_num, cli_num, clm_code, diagnosis, submit_channel, payo_typ, direct_billing, clm_prvd_amt, clm_aprov_amt, clm_eff_dt) AS rn
  FROM claim_det WHERE clm_stat_code = 'A'
)
SELECT clm_id,
  CASE WHEN direct_billing = 'Y' THEN clm_recv_dt WHEN payo_typ = 'CASH' THEN clm_aprov_dt
       WHEN payo_typ = 'BT' THEN CAST(clm_aprov_dt + INTERVAL 3 DAY AS DATE) ELSE clm_aprov_dt END AS pay_dt
FROM a WHERE rn = 1
