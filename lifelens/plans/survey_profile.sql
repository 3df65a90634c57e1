-- Latest and previous scored response per client.
WITH r AS (
  SELECT cli_num, score, local_dt,
    row_number() OVER (PARTITION BY cli_num ORDER BY local_dt DESC, response_id DESC) AS rn,
    lead(score) OVER (PARTITION BY cli_num ORDER BY local_dt DESC, response_id DESC) AS prev_score
  FROM survey_resp WHERE cli_num IS NOT NULL AND score IS NOT NULL
)
SELECT cli_num, CAST(score AS INTEGER) AS last_score, local_dt AS last_dt,
  CASE WHEN score <= 6 THEN 'DETRACTOR' WHEN score <= 8 THEN 'NEUTRAL' ELSE 'PROMOTER' END AS last_class,
  CAST(prev_score AS INTEGER) AS prev_score
FROM r WHERE rn = 1
