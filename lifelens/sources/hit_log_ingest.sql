-- Distinct valid hits of the hit log.
SELECT DISTINCT * FROM web_hits WHERE exclude_hit = 0 AND hit_source = 1
