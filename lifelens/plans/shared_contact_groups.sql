-- Clients and agents tied by shared phones or identity numbers, however long the chain.
WITH RECURSIVE p AS (
  SELECT DISTINCT 'CLIENT:' || cli_num AS party, mobl_phon_num AS phone, trim(id_num) AS id FROM cli_dim
  UNION SELECT 'AGENT:' || agt_code, mobl_phon_num, trim(id_num) FROM agt_dim
), q AS (SELECT party, id, regexp_replace(regexp_replace(phone, '\s', '', 'g'), '^\+84', '0') AS phone FROM p),
v AS (
  SELECT party, 'p' || phone AS val FROM q WHERE regexp_full_match(phone, '[0-9]{10}')
  UNION SELECT party, 'i' || id FROM q WHERE id <> ''
), e AS (SELECT DISTINCT a.party AS a, b.party AS b FROM v a JOIN v b ON a.val = b.val),
r AS (SELECT a, b FROM e UNION SELECT r.a, e.b FROM r JOIN e ON e.a = r.b),
g AS (SELECT a AS party, min(b) AS group_id FROM r GROUP BY a HAVING count(DISTINCT b) > 1)
SELECT split_part(party, ':', 1) AS party_type, substr(party, instr(party, ':') + 1) AS party_id, group_id,
  count(*) FILTER (WHERE party LIKE 'CLIENT:%') OVER (PARTITION BY group_id) AS clients,
  count(*) FILTER (WHERE party LIKE 'AGENT:%') OVER (PARTITION BY group_id) AS agents
FROM g
