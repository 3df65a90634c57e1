-- Sales channel per policy from the writing agent's location and channel, else the channel code.
SELECT s.pol_num,
  CASE WHEN a.agt_code IS NULL OR a.loc_cd IS NULL THEN
         CASE s.dist_chnl_cd WHEN '01' THEN 'AGENCY' WHEN '02' THEN 'BANCA' WHEN '03' THEN 'DMTM'
                             WHEN '05' THEN 'DIGITAL' WHEN '07' THEN 'BROKER' ELSE 'UNKNOWN' END
       WHEN a.channel = '*' THEN 'AGENCY' ELSE a.channel END AS sales_channel
FROM pol_snap s LEFT JOIN agt_dim a ON a.agt_code = s.wa_code
WHERE s.image_date = DATE '2024-12-31'
