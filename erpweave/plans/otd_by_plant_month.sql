-- On-time rate per plant and month of actual finish.
-- uses: process_order
SELECT plant, CAST(date_trunc('month', order_finish_timestamp) AS DATE) AS finish_month,
  count(*) AS items, count(*) FILTER (WHERE on_time_flag = '1') AS on_time,
  (count(*) FILTER (WHERE on_time_flag = '1')) / count(*) AS on_time_rate
FROM process_order WHERE on_time_flag IS NOT NULL GROUP BY ALL
