-- Topic of each survey comment by the first matching phrase rule.
SELECT response_id,
  CASE WHEN verbatim IS NULL OR verbatim = '' THEN ''
       WHEN contains(lower(verbatim), 'claim') THEN 'CLAIM'
       WHEN contains(lower(verbatim), 'agent') THEN 'AGENT'
       WHEN contains(lower(verbatim), 'app') OR contains(lower(verbatim), 'logging') OR contains(lower(verbatim), 'login') THEN 'DIGITAL'
       WHEN contains(lower(verbatim), 'slow') OR contains(lower(verbatim), 'chậm') OR contains(lower(verbatim), 'fast') THEN 'SPEED'
       ELSE 'OTHER' END AS topic
FROM survey_resp
