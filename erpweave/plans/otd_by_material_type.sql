-- On-time rate and mean deviation per material type.
-- uses: process_order
SELECT material_type, count(*) AS items, count(*) FILTER (WHERE on_time_flag = '1') AS on_time,
  (count(*) FILTER (WHERE on_time_flag = '1')) / count(*) AS on_time_rate,
  avg(actual_on_time_deviation) AS avg_deviation
FROM process_order WHERE on_time_flag IS NOT NULL GROUP BY material_type
