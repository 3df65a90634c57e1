-- A campaign's target leads as export text.
SELECT tgt_id, tgt_cust_id, tgt_agt_code, strftime(batch_start_date, '%Y-%m-%d') AS batch_start_date
FROM lead_tgt WHERE cmpgn_id = 'CMP-2024-Q4-RET' AND tgt_ctrl_ind = 'T'
