-- On-time rate of delivered items of rescheduled orders against never rescheduled ones.
-- uses: process_order
WITH r AS (SELECT DISTINCT OBJNR FROM cdpos WHERE TABNAME = 'AFKO' AND FNAME = 'GLTRP')
SELECT object_number IN (SELECT OBJNR FROM r) IS TRUE AS rescheduled, count(*) AS items,
  count(*) FILTER (WHERE on_time_flag = '1') AS on_time,
  (count(*) FILTER (WHERE on_time_flag = '1')) / count(*) AS on_time_rate
FROM process_order WHERE on_time_flag IS NOT NULL GROUP BY ALL
