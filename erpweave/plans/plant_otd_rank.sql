-- Plants ranked by on-time rate within each month of actual finish.
-- uses: process_order
WITH m AS (
  SELECT CAST(date_trunc('month', order_finish_timestamp) AS DATE) AS finish_month, plant,
    count(*) AS items, (count(*) FILTER (WHERE on_time_flag = '1')) / count(*) AS on_time_rate
  FROM process_order WHERE on_time_flag IS NOT NULL AND plant IS NOT NULL GROUP BY ALL
)
SELECT finish_month, plant, items, on_time_rate,
  CAST(dense_rank() OVER (PARTITION BY finish_month ORDER BY on_time_rate DESC) AS INTEGER) AS rank_in_month
FROM m
