-- Planned and received quantity per plant, unit and week of planned finish, over distinct items.
WITH i AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY MANDT, AUFNR, POSNR) AS rn FROM afpo) WHERE rn = 1
)
SELECT DWERK AS plant, MEINS AS unit,
  CAST(date_trunc('week', CASE WHEN regexp_full_match(DGLTP, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    THEN CAST(try_strptime(DGLTP, '%Y-%m-%d') AS DATE) END) AS DATE) AS week_start,
  count(*) AS items,
  sum(CASE WHEN regexp_full_match(PSMNG, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN CAST(trim(PSMNG) AS DOUBLE) END) AS planned_qty,
  sum(CASE WHEN regexp_full_match(WEMNG, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN CAST(trim(WEMNG) AS DOUBLE) END) AS received_qty
FROM i GROUP BY ALL
