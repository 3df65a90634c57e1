-- First registration per customer and the latest later login.
WITH h AS (SELECT * FROM web_hits WHERE exclude_hit = 0 AND hit_source = 1 AND customer_id IS NOT NULL),
r AS (SELECT customer_id, min(date_time) AS registered_at FROM h WHERE starts_with(pagename, 'web:portal:register:success') GROUP BY customer_id)
SELECT r.customer_id, r.registered_at,
  (SELECT max(l.date_time) FROM h l WHERE l.customer_id = r.customer_id AND starts_with(l.pagename, 'web:portal:login') AND l.date_time > r.registered_at) AS last_login
FROM r
