-- Registered users by whole months since the last login (else registration), with shares.
WITH h AS (SELECT * FROM web_hits WHERE exclude_hit = 0 AND hit_source = 1 AND customer_id IS NOT NULL),
r AS (SELECT customer_id, min(date_time) AS reg FROM h WHERE starts_with(pagename, 'web:portal:register:success') GROUP BY 1),
l AS (SELECT customer_id, max(date_time) AS login FROM h WHERE starts_with(pagename, 'web:portal:login') AND date_time < TIMESTAMP '2025-01-01 00:00:00' GROUP BY 1),
j AS (SELECT r.customer_id, CAST(coalesce(l.login, r.reg) AS DATE) AS d FROM r LEFT JOIN l USING (customer_id)),
m AS (SELECT *, (2024 - year(d)) * 12 + 12 - month(d) AS mm FROM j),
w AS (SELECT CASE WHEN mm > 0 AND d + to_months(CAST(mm AS INTEGER)) > DATE '2024-12-31' THEN mm - 1
                  WHEN mm < 0 AND d + to_months(CAST(mm AS INTEGER)) < DATE '2024-12-31' THEN mm + 1 ELSE mm END AS months FROM m)
SELECT CASE WHEN months < 1 THEN '<1' WHEN months < 3 THEN '1-3' WHEN months < 6 THEN '3-6' WHEN months < 12 THEN '6-12' ELSE '12+' END AS band,
  count(*) AS users, count(*) / sum(count(*)) OVER () AS share
FROM w GROUP BY 1
