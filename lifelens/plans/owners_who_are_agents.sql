-- Owners whose identity number is also an agent's, with e-mail reach.
WITH cli AS (SELECT DISTINCT ON (cli_num) cli_num, trim(id_num) AS id, trim(email_addr) AS e FROM cli_dim ORDER BY cli_num),
o AS (SELECT DISTINCT po_num FROM pol_snap WHERE image_date = DATE '2024-12-31')
SELECT o.po_num, a.agt_code, coalesce(length(cli.e) > 5 AND regexp_matches(cli.e, '@.*\.'), false) AS has_email
FROM o JOIN cli ON cli.cli_num = o.po_num JOIN agt_dim a ON trim(a.id_num) = cli.id
WHERE cli.id IS NOT NULL AND cli.id <> ''
