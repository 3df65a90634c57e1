-- Claims of a year per policy owner, with days to payment, portfolio and tied survey scores.
WITH c AS (
  SELECT * FROM claim_det QUALIFY row_number() OVER (PARTITION BY clm_id ORDER BY CASE clm_stat_code WHEN 'A' THEN 0 WHEN 'D' THEN 1 ELSE 2 END,
    clm_aprov_amt DESC NULLS LAST, clm_recv_dt DESC NULLS LAST, pol_num, clm_code, clm_aprov_dt, clm_eff_dt, clm_prvd_amt, clm_stat_code, cli_num, diagnosis, direct_billing, payo_typ, submit_channel) = 1
), o AS (
  SELECT c.*, po_num, clm_stat_code = 'A' AS yes, CASE WHEN direct_billing = 'Y' THEN clm_recv_dt WHEN payo_typ = 'BT' THEN clm_aprov_dt + 3 ELSE clm_aprov_dt END - clm_recv_dt AS days
  FROM c LEFT JOIN (SELECT pol_num, po_num FROM pol_snap WHERE image_date = DATE '2024-12-31') USING (pol_num) WHERE clm_recv_dt BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
), m AS (
  SELECT DISTINCT o.po_num, r.response_id, r.score, r.local_dt FROM survey_resp r JOIN o ON r.score IS NOT NULL
    AND (r.clm_id = o.clm_id OR (r.pol_num = o.pol_num AND r.local_dt >= o.clm_recv_dt) OR (r.cli_num = o.cli_num AND r.local_dt >= o.clm_recv_dt))
), s AS (SELECT po_num, list(score ORDER BY local_dt DESC, response_id DESC) AS scores FROM m GROUP BY po_num),
h AS (SELECT po_num, list_distinct(list(prod_cat)) AS f FROM pol_snap s LEFT JOIN (SELECT DISTINCT plan_code, vers_num, prod_cat FROM plan_dim) USING (plan_code, vers_num)
  WHERE image_date = DATE '2024-12-31' AND pol_stat_cd IN ('1','2','3','5') GROUP BY po_num),
g AS (SELECT po_num, count(*) AS claims, count(*) FILTER (WHERE yes) AS approved, CAST(coalesce(sum(clm_aprov_amt) FILTER (WHERE yes), 0) AS DECIMAL(18,2)) AS approved_amt,
  list_sort(list_distinct(list(clm_code))) AS benefits, avg(days) FILTER (WHERE yes) AS pay_days FROM o GROUP BY po_num)
SELECT g.*, CASE WHEN f IS NULL THEN NULL WHEN len(f) = 0 THEN 'UNKNOWN' WHEN len(f) = 1 THEN f[1] || ' only' ELSE 'MULTIPLE' END AS portfolio,
  CAST(scores[1] AS INTEGER) AS last_score, CAST(scores[2] AS INTEGER) AS prev_score
FROM g LEFT JOIN s ON s.po_num IS NOT DISTINCT FROM g.po_num LEFT JOIN h ON h.po_num = g.po_num
