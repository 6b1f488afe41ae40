-- Load beyond capacity, carried from week to week, one week after the other.
WITH RECURSIVE utilization AS (SELECT * FROM {{plant_capacity_utilization}}),
weeks AS (
  SELECT plant, unit, week_start, CAST(planned_load AS DECIMAL(28,6)) AS load, CAST(coalesce(capacity, 0) AS DECIMAL(28,6)) AS cap,
    row_number() OVER (PARTITION BY plant, unit ORDER BY week_start) AS n
  FROM utilization WHERE week_start IS NOT NULL AND (plant, unit) IN (
    SELECT (plant, unit) FROM utilization WHERE capacity IS NOT NULL)
), carried AS (
  SELECT *, CAST(greatest(load - cap, 0) AS DECIMAL(28,6)) AS backlog FROM weeks WHERE n = 1
  UNION ALL
  SELECT w.*, CAST(greatest(c.backlog + w.load - w.cap, 0) AS DECIMAL(28,6))
  FROM carried c JOIN weeks w ON w.plant = c.plant AND w.unit = c.unit AND w.n = c.n + 1
)
SELECT plant, unit, week_start, CAST(load AS DOUBLE) AS planned_load, CAST(cap AS DOUBLE) AS capacity, CAST(backlog AS DOUBLE) AS backlog
FROM carried
