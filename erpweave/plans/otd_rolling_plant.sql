-- Three-month rolling on-time rate per plant.
-- uses: process_order
WITH m AS (
  SELECT plant, CAST(date_trunc('month', order_finish_timestamp) AS DATE) AS finish_month,
    count(*) AS items, count(*) FILTER (WHERE on_time_flag = '1') AS on_time
  FROM process_order WHERE on_time_flag IS NOT NULL AND plant IS NOT NULL GROUP BY ALL
)
SELECT a.plant, a.finish_month, sum(b.items) AS items_3m, sum(b.on_time) AS on_time_3m,
  sum(b.on_time) / sum(b.items) AS on_time_rate_3m
FROM m a JOIN m b ON a.plant = b.plant AND b.finish_month BETWEEN a.finish_month - INTERVAL 2 MONTH AND a.finish_month
GROUP BY a.plant, a.finish_month
