-- Portal accounts, clients active in twelve months, and event results per month, in local time.
WITH e AS (SELECT DISTINCT ON (event_id) *, date_trunc('month', event_ts + INTERVAL 7 HOUR) AS m,
    regexp_replace(rspns_stat, '\s', '', 'g') IN ('200', '{"$numberInt":"200"}') AS ok FROM login_audit ORDER BY event_id),
v AS (SELECT * FROM e WHERE m <= DATE '2024-12-01'),
c AS (SELECT user_id, min(cli_num) AS cli_num FROM v WHERE trxn_typ = 'register' AND cli_num IS NOT NULL GROUP BY user_id),
l AS (SELECT DISTINCT c.cli_num, m FROM v JOIN c USING (user_id) WHERE v.trxn_typ = 'login' AND v.event_typ = 'authenticate' AND ok),
k AS (SELECT unnest(generate_series((SELECT min(m) FROM v)::TIMESTAMP, TIMESTAMP '2024-12-01', INTERVAL 1 MONTH)) AS m)
SELECT last_day(k.m) AS month_end,
  (SELECT count(DISTINCT user_id) FROM v WHERE trxn_typ = 'register' AND v.m <= k.m) AS accounts,
  (SELECT count(DISTINCT cli_num) FROM l WHERE l.m <= k.m AND l.m > k.m - INTERVAL 12 MONTH) AS active_clients,
  (SELECT count(*) FROM v WHERE v.m = k.m AND ok) AS succeeded,
  (SELECT count(*) FROM v WHERE v.m = k.m AND NOT ok) AS failed
FROM k
