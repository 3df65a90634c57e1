-- Agent segment by status and recency of the last sale.
WITH snap AS (SELECT * FROM pol_snap WHERE image_date = DATE '2024-12-31'),
s AS (SELECT wa_code AS agt_code, max(pol_iss_dt) AS last_sale FROM snap WHERE pol_iss_dt IS NOT NULL AND pol_iss_dt <= DATE '2024-12-31' GROUP BY 1),
v AS (SELECT DISTINCT sa_code AS agt_code FROM snap WHERE pol_stat_cd IN ('1','2','3','5') AND sa_code IS NOT NULL)
SELECT a.agt_code, s.last_sale,
  CASE WHEN a.stat_cd <> '1' THEN 'INACTIVE'
       WHEN s.last_sale > DATE '2024-11-30' THEN 'ACTIVE_1M'
       WHEN s.last_sale > DATE '2024-09-30' THEN 'ACTIVE_3M'
       WHEN s.last_sale > DATE '2024-03-31' THEN 'ACTIVE_9M'
       WHEN v.agt_code IS NOT NULL THEN 'DORMANT' ELSE 'UNASSIGNED' END AS segment
FROM agt_dim a LEFT JOIN s USING (agt_code) LEFT JOIN v USING (agt_code)
