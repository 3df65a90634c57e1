-- The snapshot table after rewriting 2024-12-31 with cleaned status codes.
SELECT pol_num, image_date, CASE WHEN image_date = DATE '2024-12-31' THEN upper(trim(pol_stat_cd)) ELSE pol_stat_cd END AS pol_stat_cd FROM pol_snap
