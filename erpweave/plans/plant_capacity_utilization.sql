-- Planned load against capacity per plant, unit and week, on exact sums.
WITH load AS (
  SELECT DWERK AS plant, MEINS AS unit,
    CAST(date_trunc('week', CASE WHEN regexp_full_match(DGLTP, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      THEN CAST(try_strptime(DGLTP, '%Y-%m-%d') AS DATE) END) AS DATE) AS week_start,
    coalesce(sum(CASE WHEN regexp_full_match(PSMNG, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*')
      THEN CAST(trim(PSMNG) AS DECIMAL(28,6)) END), 0) AS load
  FROM (SELECT DISTINCT * FROM afpo) GROUP BY ALL
), cap AS (
  SELECT WERKS AS plant, MEINS AS unit, CAST(date_trunc('week', CAST(try_strptime(DATUV, '%Y-%m-%d') AS DATE)) AS DATE) AS week_start,
    sum(CASE WHEN regexp_full_match(KAPAZ, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*')
      THEN CAST(trim(KAPAZ) AS DECIMAL(28,6)) END) AS capacity
  FROM (SELECT DISTINCT * FROM plant_capacity)
  WHERE regexp_full_match(DATUV, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(DATUV, '%Y-%m-%d') IS NOT NULL
  GROUP BY ALL
)
SELECT plant, unit, week_start, CAST(coalesce(load, 0) AS DOUBLE) AS planned_load, CAST(capacity AS DOUBLE) AS capacity,
  CASE WHEN capacity <> 0 THEN CAST(coalesce(load, 0) AS DOUBLE) / CAST(capacity AS DOUBLE) END AS utilization,
  coalesce(load, 0) > capacity AS overloaded
FROM load FULL JOIN cap USING (plant, unit, week_start)
