-- Materials added, removed and changed between two deliveries of the material master.
WITH a AS (SELECT DISTINCT * FROM mara), b AS (SELECT DISTINCT * FROM mara_next),
x AS (
  UNPIVOT (SELECT MANDT, MATNR, coalesce('=' || COLUMNS(* EXCLUDE (MANDT, MATNR)), '-') FROM a)
  ON COLUMNS(* EXCLUDE (MANDT, MATNR)) INTO NAME attribute VALUE value
), y AS (
  UNPIVOT (SELECT MANDT, MATNR, coalesce('=' || COLUMNS(* EXCLUDE (MANDT, MATNR)), '-') FROM b)
  ON COLUMNS(* EXCLUDE (MANDT, MATNR)) INTO NAME attribute VALUE value
)
SELECT MANDT AS client, MATNR AS material_number, 'changed' AS change, upper(attribute) AS attribute,
  CASE WHEN x.value <> '-' THEN substr(x.value, 2) END AS old_value, CASE WHEN y.value <> '-' THEN substr(y.value, 2) END AS new_value
FROM x JOIN y USING (MANDT, MATNR, attribute) WHERE x.value <> y.value
UNION ALL SELECT MANDT, MATNR, 'removed', NULL, NULL, NULL FROM a ANTI JOIN b USING (MANDT, MATNR)
UNION ALL SELECT MANDT, MATNR, 'added', NULL, NULL, NULL FROM b ANTI JOIN a USING (MANDT, MATNR)
