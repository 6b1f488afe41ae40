-- Delivered and on-time rows rolled up from system, plant and order type to the total.
-- uses: process_order
SELECT CAST(3 - bit_count(CAST(grouping(source_system_erp, plant, order_type) AS INTEGER)) AS INTEGER) AS level,
  source_system_erp, plant, order_type, count(*) AS items,
  count(*) FILTER (WHERE on_time_flag = '1') AS on_time
FROM process_order WHERE on_time_flag IS NOT NULL
GROUP BY ROLLUP (source_system_erp, plant, order_type)
