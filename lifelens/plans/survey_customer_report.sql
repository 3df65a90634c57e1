-- Surveyed clients with scores, earlier portal use, holdings, age, occupation and agent segment.
WITH r AS (SELECT cli_num, list({'s': score, 'd': local_dt} ORDER BY local_dt DESC, response_id DESC) AS l FROM survey_resp WHERE cli_num IS NOT NULL AND score IS NOT NULL GROUP BY cli_num),
e AS (SELECT DISTINCT ON (event_id) *, regexp_replace(rspns_stat, '\s', '', 'g') IN ('200', '{"$numberInt":"200"}') AS ok FROM login_audit ORDER BY event_id),
u AS (SELECT user_id, min(cli_num) AS cli FROM e WHERE trxn_typ = 'register' GROUP BY user_id),
n AS (SELECT cli, min(CAST(event_ts + INTERVAL 7 HOUR AS DATE)) AS first_login FROM e JOIN u USING (user_id) WHERE trxn_typ = 'login' AND event_typ = 'authenticate' AND ok GROUP BY cli),
p AS (SELECT * FROM pol_snap WHERE image_date = DATE '2024-12-31'), i AS (SELECT * FROM p WHERE pol_stat_cd IN ('1','2','3','5')),
d AS (SELECT DISTINCT plan_code, vers_num, prod_cat FROM plan_dim),
h AS (SELECT po_num, list_distinct(list(prod_cat)) AS f, bool_or(pol_num IN (SELECT pol_num FROM cvg_dtl WHERE cvg_typ = 'R' AND cvg_stat_cd = '1')) AS has_rider FROM i LEFT JOIN d USING (plan_code, vers_num) GROUP BY po_num),
a AS (SELECT po_num, sa_code FROM i QUALIFY row_number() OVER (PARTITION BY po_num ORDER BY pol_eff_dt DESC NULLS LAST, pol_num) = 1),
s AS (SELECT wa_code, max(pol_iss_dt) AS ls FROM p WHERE pol_iss_dt <= DATE '2024-12-31' GROUP BY wa_code),
g AS (SELECT agt_code, CASE WHEN stat_cd IS DISTINCT FROM '1' THEN 'INACTIVE' WHEN ls > DATE '2024-11-30' THEN 'ACTIVE_1M' WHEN ls > DATE '2024-09-30' THEN 'ACTIVE_3M' WHEN ls > DATE '2024-03-31' THEN 'ACTIVE_9M'
  WHEN agt_code IN (SELECT sa_code FROM i) THEN 'DORMANT' ELSE 'UNASSIGNED' END AS segment FROM agt_dim LEFT JOIN s ON wa_code = agt_code),
c AS (SELECT DISTINCT ON (cli_num) *, date_diff('year', birth_dt, DATE '2024-12-31') AS age FROM cli_dim ORDER BY cli_num)
SELECT r.cli_num, CAST(l[1].s AS INTEGER) AS last_score, l[1].d AS last_dt, CASE WHEN l[1].s <= 6 THEN 'DETRACTOR' WHEN l[1].s <= 8 THEN 'NEUTRAL' ELSE 'PROMOTER' END AS last_class,
  CAST(l[2].s AS INTEGER) AS prev_score, coalesce(first_login < l[1].d, false) AS prior_login,
  CASE WHEN f IS NULL THEN 'Lapsed/Surr/Expired' WHEN len(f) = 0 THEN 'UNKNOWN' WHEN len(f) = 1 THEN f[1] || ' only' ELSE 'MULTIPLE' END AS portfolio, coalesce(has_rider, false) AS has_rider,
  CASE WHEN age < 18 THEN '<18' WHEN age < 30 THEN '18-29' WHEN age < 35 THEN '30-34' WHEN age < 45 THEN '35-44' WHEN age < 55 THEN '45-54' WHEN age >= 55 THEN '55+' END AS age_band,
  nullif(trim(CASE WHEN occp_desc LIKE '% - %' THEN left(occp_desc, instr(occp_desc, ' - ') - 1) ELSE occp_desc END), '') AS industry,
  nullif(trim(CASE WHEN occp_desc LIKE '% - %' THEN substr(occp_desc, instr(occp_desc, ' - ') + 3) END), '') AS job, segment AS agt_segment
FROM r LEFT JOIN n ON n.cli = r.cli_num LEFT JOIN h ON h.po_num = r.cli_num LEFT JOIN a ON a.po_num = r.cli_num LEFT JOIN g ON agt_code = sa_code LEFT JOIN c ON c.cli_num = r.cli_num
