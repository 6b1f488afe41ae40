-- Bursts of change activity per order, split at quiet gaps of more than a day.
WITH c AS (SELECT DISTINCT * FROM cdpos),
l AS (SELECT *, lag(CHANGED_AT) OVER (PARTITION BY OBJNR ORDER BY CHANGED_AT) AS prev FROM c),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR CHANGED_AT - prev > INTERVAL 1 DAY THEN 1 ELSE 0 END)
  OVER (PARTITION BY OBJNR ORDER BY CHANGED_AT ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS burst FROM l)
SELECT OBJNR, min(CHANGED_AT) AS burst_start, max(CHANGED_AT) AS burst_end, count(*) AS changes,
  count(DISTINCT (TABNAME, FNAME)) AS fields
FROM s GROUP BY OBJNR, burst
