-- Owner contacts and servicing agent phone for the listed policy numbers.
WITH ids AS (SELECT DISTINCT prev_pol_num AS pol_num FROM lead_tgt WHERE prev_pol_num IS NOT NULL),
cli AS (SELECT DISTINCT ON (cli_num) cli_num, email_addr, mobl_phon_num FROM cli_dim ORDER BY cli_num)
SELECT ids.pol_num, s.po_num, cli.email_addr, cli.mobl_phon_num, s.sa_code, a.mobl_phon_num AS agent_phone
FROM ids LEFT JOIN pol_snap s ON s.pol_num = ids.pol_num AND s.image_date = DATE '2024-12-31'
LEFT JOIN cli ON cli.cli_num = s.po_num LEFT JOIN agt_dim a ON a.agt_code = s.sa_code
