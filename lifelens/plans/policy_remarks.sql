-- All remarks of a policy's audit texts, in order.
WITH t AS (SELECT DISTINCT ON (trxn_id) trxn_id, pol_num, trxn_dt, regexp_extract_all(trxn_desc, '(?is)<remark>(.*?)</remark>', 1) AS r FROM trxn_hist ORDER BY trxn_id),
e AS (SELECT trxn_id, pol_num, trxn_dt, i, regexp_replace(r[i], '^\s+|\s+$', '', 'g') AS remark FROM (SELECT *, unnest(range(1, len(r) + 1)) AS i FROM t))
SELECT pol_num, string_agg(remark, ' / ' ORDER BY trxn_dt, trxn_id, i) AS remarks, count(*) AS remark_count FROM e WHERE remark <> '' GROUP BY pol_num
