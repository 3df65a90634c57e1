-- Needs served, need and family counts per in-force owner.
WITH j AS (
  SELECT s.po_num, p.prod_cat, upper(trim(unnest(string_split(p.customer_needs, '|')))) AS need
  FROM cvg_dtl c JOIN pol_snap s ON s.pol_num = c.pol_num JOIN plan_dim p ON p.plan_code = c.plan_code AND p.vers_num = c.vers_num
  WHERE s.image_date = DATE '2024-12-31' AND s.pol_stat_cd IN ('1','2','3','5') AND c.cvg_stat_cd = '1'
), g AS (SELECT po_num, list_sort(list(DISTINCT need) FILTER (WHERE need <> '')) AS needs, CAST(count(DISTINCT prod_cat) AS INTEGER) AS product_count FROM j GROUP BY po_num)
SELECT po_num, needs, CAST(len(needs) AS INTEGER) AS need_count, product_count, CASE WHEN product_count = 1 THEN 'SINGLE' ELSE 'MULTIPLE' END AS holding FROM g
