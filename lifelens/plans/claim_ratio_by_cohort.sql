-- Approved claims over APE and claims per customer by occupation class and issue year.
WITH pol AS (
  SELECT s.pol_num, s.po_num, year(s.pol_iss_dt) AS iss_year,
    CAST(round(coalesce(s.mode_prem, 0) * (12 // CAST(s.pmt_mode AS INTEGER)) * CASE WHEN p.sngl_prem_ind = 'Y' THEN 0.1 ELSE 1 END, 2) AS DECIMAL(18,2)) AS ape,
    (SELECT min(c.occp_clas) FROM cvg_dtl c WHERE c.pol_num = s.pol_num AND c.cvg_typ = 'B') AS occp_clas
  FROM pol_snap s LEFT JOIN plan_dim p ON p.plan_code = s.plan_code AND p.vers_num = s.vers_num
  WHERE s.image_date = DATE '2024-12-31' AND s.pol_iss_dt IS NOT NULL
), base AS (SELECT occp_clas, iss_year, count(DISTINCT po_num) AS customers, sum(ape) AS ape FROM pol GROUP BY ALL),
c AS (
  SELECT *, row_number() OVER (PARTITION BY clm_id ORDER BY CASE WHEN clm_stat_code IN ('A','D') THEN 0 ELSE 1 END, clm_stat_code,
    clm_aprov_dt DESC NULLS LAST, clm_recv_dt DESC NULLS LAST, pol_num, cli_num, clm_code, diagnosis, submit_channel, payo_typ, direct_billing, clm_prvd_amt, clm_aprov_amt, clm_eff_dt) AS rn
  FROM claim_det
), cl AS (
  SELECT pol.occp_clas, pol.iss_year, count(DISTINCT c.clm_id) AS claims, sum(c.clm_aprov_amt) AS approved_amt
  FROM c JOIN pol ON pol.pol_num = c.pol_num WHERE c.rn = 1 AND c.clm_stat_code = 'A' GROUP BY ALL
)
SELECT base.occp_clas, CAST(base.iss_year AS INTEGER) AS iss_year, base.customers, CAST(base.ape AS DECIMAL(18,2)) AS ape,
  coalesce(cl.claims, 0) AS claims, CAST(coalesce(cl.approved_amt, 0) AS DECIMAL(18,2)) AS approved_amt,
  CASE WHEN base.ape = 0 THEN NULL ELSE CAST(coalesce(cl.approved_amt, 0) AS DOUBLE) / CAST(base.ape AS DOUBLE) END AS claim_ratio,
  coalesce(cl.claims, 0) / base.customers AS claims_per_customer
FROM base LEFT JOIN cl ON cl.occp_clas IS NOT DISTINCT FROM base.occp_clas AND cl.iss_year = base.iss_year
