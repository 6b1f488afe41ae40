-- Checked and failing values per validated field.
WITH f(table_name, column_name, v, kind) AS (
  SELECT 'mara', 'NTGEW', NTGEW, 'n' FROM mara
  UNION ALL SELECT 'mbew', 'VERPR', VERPR, 'n' FROM mbew
  UNION ALL SELECT 'mbew', 'STPRS', STPRS, 'n' FROM mbew
  UNION ALL SELECT 'mbew', 'PEINH', PEINH, 'n' FROM mbew
  UNION ALL SELECT 'afko', 'GSTRP', GSTRP, 'd' FROM afko
  UNION ALL SELECT 'afko', 'GLTRP', GLTRP, 'd' FROM afko
  UNION ALL SELECT 'afko', 'GSTRI', GSTRI, 'd' FROM afko
  UNION ALL SELECT 'afpo', 'LTRMI', LTRMI, 'd' FROM afpo
  UNION ALL SELECT 'aufk', 'ERDAT', ERDAT, 'd' FROM aufk
  UNION ALL SELECT 'aufk', 'ZZGLTRP_ORIG', ZZGLTRP_ORIG, 'd' FROM aufk
)
SELECT table_name, column_name, count(v) AS checked,
  count(*) FILTER (WHERE v IS NOT NULL AND NOT (CASE WHEN kind = 'n'
    THEN regexp_full_match(v, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*')
    ELSE regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(v, '%Y-%m-%d') IS NOT NULL END)) AS failed
FROM f GROUP BY table_name, column_name
