-- Every event of every production order.
WITH days AS (
  SELECT DISTINCT MANDT, AUFNR, 'created' AS event, ERDAT AS day, NULL AS POSNR FROM aufk
  UNION ALL SELECT DISTINCT MANDT, AUFNR, 'released', FTRMI, NULL FROM afko
  UNION ALL SELECT DISTINCT MANDT, AUFNR, 'started', GSTRI, NULL FROM afko
  UNION ALL SELECT DISTINCT MANDT, AUFNR, 'finished', GLTRI, NULL FROM afko
  UNION ALL SELECT DISTINCT MANDT, AUFNR, 'item finished', LTRMI, POSNR FROM afpo
)
SELECT MANDT AS client, AUFNR AS order_number, event, CAST(try_strptime(day, '%Y-%m-%d') AS TIMESTAMP) AS event_time,
  POSNR AS order_item_number, NULL AS detail
FROM days WHERE regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(day, '%Y-%m-%d') IS NOT NULL
UNION ALL
SELECT o.MANDT, o.AUFNR, 'changed', c.CHANGED_AT, NULL, c.TABNAME || '.' || c.FNAME
FROM (SELECT DISTINCT * FROM cdpos) c LEFT JOIN (SELECT DISTINCT MANDT, AUFNR, OBJNR FROM aufk) o ON o.OBJNR = c.OBJNR
