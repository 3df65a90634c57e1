-- E-mail and phone validity per client.
WITH c AS (SELECT DISTINCT ON (cli_num) cli_num, trim(email_addr) AS e,
  regexp_replace(regexp_replace(mobl_phon_num, '\s', '', 'g'), '^\+84', '0') AS p FROM cli_dim ORDER BY cli_num)
SELECT cli_num,
  CASE WHEN e IS NULL OR e = '' THEN 'MISSING' WHEN length(e) > 5 AND regexp_matches(e, '@.*\.') THEN 'VALID' ELSE 'INVALID' END AS email_status,
  CASE WHEN p IS NULL OR p = '' THEN 'MISSING' WHEN regexp_full_match(p, '[0-9]{10}') THEN 'VALID' ELSE 'INVALID' END AS phone_status
FROM c
