-- Eligibility for pre-approved underwriting and the reasons that exclude an owner.
WITH snap AS (SELECT * FROM pol_snap WHERE image_date = DATE '2024-12-31'),
pop AS (SELECT DISTINCT po_num FROM snap WHERE pol_stat_cd IN ('1','2','3','5')),
hits AS (
  SELECT s.po_num, 'CLAIM' AS reason FROM snap s WHERE s.pol_num IN (SELECT pol_num FROM claim_det)
  UNION SELECT s.po_num, 'RATED' FROM snap s WHERE s.pol_num IN (SELECT pol_num FROM cvg_dtl WHERE face_ratg > 100)
  UNION SELECT s.po_num, 'RISKY_OCCUPATION' FROM snap s WHERE s.pol_num IN (SELECT pol_num FROM cvg_dtl WHERE occp_clas = '4')
  UNION SELECT po_num, 'DECLINED' FROM snap WHERE pol_stat_cd IN ('R', 'N')
  UNION SELECT po_num, 'NOT_INSURED' FROM snap GROUP BY po_num HAVING NOT bool_or(insrd_num = po_num)
), r AS (SELECT po_num, list_sort(list(reason)) AS reasons FROM hits GROUP BY po_num)
SELECT pop.po_num, r.reasons IS NULL AS eligible, coalesce(r.reasons, []) AS reasons FROM pop LEFT JOIN r USING (po_num)
