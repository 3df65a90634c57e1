-- Target leads allocated to agents, at most ten each, youngest customers first.
WITH cli AS (SELECT DISTINCT ON (cli_num) cli_num, birth_dt FROM cli_dim ORDER BY cli_num),
r AS (
  SELECT l.tgt_id, l.tgt_agt_code, '***' || substr(l.tgt_cust_id, 4, 7) AS masked_id,
    row_number() OVER (PARTITION BY l.tgt_agt_code ORDER BY c.birth_dt DESC NULLS LAST, l.tgt_id) AS rk
  FROM lead_tgt l LEFT JOIN cli c ON c.cli_num = l.tgt_cust_id
  WHERE l.tgt_ctrl_ind = 'T' AND l.tgt_agt_code IS NOT NULL
)
SELECT tgt_id, tgt_agt_code, masked_id, CAST(rk AS INTEGER) AS rank, CASE WHEN rk <= 10 THEN 'ALLOCATED' ELSE 'REMAINING' END AS status FROM r
