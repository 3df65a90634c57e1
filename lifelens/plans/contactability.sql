-- How each in-force owner can be reached.
WITH c AS (SELECT DISTINCT ON (cli_num) cli_num, trim(email_addr) AS e, sms_ind,
  regexp_replace(regexp_replace(mobl_phon_num, '\s', '', 'g'), '^\+84', '0') AS p FROM cli_dim ORDER BY cli_num),
o AS (SELECT DISTINCT po_num FROM pol_snap WHERE image_date = DATE '2024-12-31' AND pol_stat_cd IN ('1','2','3','5')),
j AS (SELECT o.po_num, coalesce(length(c.e) > 5 AND regexp_matches(c.e, '@.*\.'), false) AS email_ok,
  coalesce(regexp_full_match(c.p, '[0-9]{10}'), false) AS phone_ok, c.sms_ind FROM o LEFT JOIN c ON c.cli_num = o.po_num)
SELECT po_num, email_ok, phone_ok, phone_ok AND coalesce(sms_ind = 'Y', false) AS sms_ok,
  CASE WHEN email_ok AND phone_ok THEN 'EMAIL+PHONE' WHEN email_ok THEN 'EMAIL' WHEN phone_ok THEN 'PHONE' ELSE 'NONE' END AS channel
FROM j
