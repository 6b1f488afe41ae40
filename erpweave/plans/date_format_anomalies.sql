-- Values of the order date fields per format kind.
WITH f(table_name, column_name, v) AS (
  SELECT 'afko', 'GSTRP', GSTRP FROM afko UNION ALL SELECT 'afko', 'GLTRP', GLTRP FROM afko
  UNION ALL SELECT 'afko', 'GSTRS', GSTRS FROM afko UNION ALL SELECT 'afko', 'GSTRI', GSTRI FROM afko
  UNION ALL SELECT 'afko', 'GLTRI', GLTRI FROM afko UNION ALL SELECT 'afko', 'FTRMI', FTRMI FROM afko
  UNION ALL SELECT 'afpo', 'DGLTP', DGLTP FROM afpo UNION ALL SELECT 'afpo', 'LTRMI', LTRMI FROM afpo
  UNION ALL SELECT 'aufk', 'ERDAT', ERDAT FROM aufk UNION ALL SELECT 'aufk', 'ZZGLTRP_ORIG', ZZGLTRP_ORIG FROM aufk
)
SELECT table_name, column_name,
  CASE WHEN v IS NULL THEN 'null'
       WHEN v = '00000000' THEN 'initial'
       WHEN regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(v, '%Y-%m-%d') IS NOT NULL THEN 'iso'
       WHEN regexp_full_match(v, '[0-9]{8}') AND try_strptime(v, '%Y%m%d') IS NOT NULL THEN 'compact'
       ELSE 'invalid' END AS kind,
  count(*) AS rows
FROM f GROUP BY ALL
