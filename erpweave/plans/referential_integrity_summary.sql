-- Child rows and keys that find no parent, per lookup.
WITH r(relation, child_key, found) AS (
  SELECT 'marc.MATNR→mara.MATNR', MATNR, MATNR IN (SELECT MATNR FROM mara WHERE MATNR IS NOT NULL) FROM marc WHERE MATNR IS NOT NULL
  UNION ALL SELECT 'marc.WERKS→t001w.WERKS', WERKS, WERKS IN (SELECT WERKS FROM t001w WHERE WERKS IS NOT NULL) FROM marc WHERE WERKS IS NOT NULL
  UNION ALL SELECT 'mbew.BWKEY→t001k.BWKEY', BWKEY, BWKEY IN (SELECT BWKEY FROM t001k WHERE BWKEY IS NOT NULL) FROM mbew WHERE BWKEY IS NOT NULL
  UNION ALL SELECT 't001k.BUKRS→t001.BUKRS', BUKRS, BUKRS IN (SELECT BUKRS FROM t001 WHERE BUKRS IS NOT NULL) FROM t001k WHERE BUKRS IS NOT NULL
  UNION ALL SELECT 'afpo.AUFNR→afko.AUFNR', AUFNR, AUFNR IN (SELECT AUFNR FROM afko WHERE AUFNR IS NOT NULL) FROM afpo WHERE AUFNR IS NOT NULL
  UNION ALL SELECT 'afko.AUFNR→aufk.AUFNR', AUFNR, AUFNR IN (SELECT AUFNR FROM aufk WHERE AUFNR IS NOT NULL) FROM afko WHERE AUFNR IS NOT NULL
  UNION ALL SELECT 'afpo.MATNR→mara.MATNR', MATNR, MATNR IN (SELECT MATNR FROM mara WHERE MATNR IS NOT NULL) FROM afpo WHERE MATNR IS NOT NULL
  UNION ALL SELECT 'cdpos.OBJNR→aufk.OBJNR', OBJNR, OBJNR IN (SELECT OBJNR FROM aufk WHERE OBJNR IS NOT NULL) FROM cdpos WHERE OBJNR IS NOT NULL
)
SELECT relation, count(*) AS child_rows, count(*) FILTER (WHERE NOT found) AS unmatched_rows,
  count(DISTINCT child_key) FILTER (WHERE NOT found) AS unmatched_keys
FROM r GROUP BY relation
