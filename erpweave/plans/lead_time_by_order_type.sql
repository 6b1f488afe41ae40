-- Days from actual start to actual finish per order type.
-- uses: process_order
WITH d AS (
  SELECT order_type, CAST(CAST(order_finish_timestamp AS DATE) - CAST(order_start_timestamp AS DATE) AS INTEGER) AS lead_days
  FROM process_order WHERE order_start_timestamp IS NOT NULL AND order_finish_timestamp IS NOT NULL
)
SELECT order_type, count(*) AS rows, min(lead_days) AS min_days,
  CAST(quantile_disc(lead_days, 0.5) AS INTEGER) AS median_days, max(lead_days) AS max_days,
  avg(lead_days) AS avg_days
FROM d GROUP BY order_type
