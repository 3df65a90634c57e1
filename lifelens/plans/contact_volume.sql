-- Closed cases per month and origin.
SELECT CAST(date_trunc('month', CAST(closed AS DATE)) AS DATE) AS month,
  upper(substr(trim(origin), 1, 1)) || lower(substr(trim(origin), 2)) AS origin,
  count(DISTINCT case_id) AS cases
FROM cs_case WHERE status = 'Closed' AND CAST(closed AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
GROUP BY ALL
