-- On-time fulfilment per customer sales order.
-- uses: process_order
SELECT sales_order_number, count(*) AS items, count(on_time_flag) AS delivered,
  count(*) FILTER (WHERE on_time_flag = '1') AS on_time,
  count(on_time_flag) = count(*) AND count(*) FILTER (WHERE on_time_flag = '1') = count(on_time_flag) AS all_on_time,
  max(order_finish_timestamp) AS last_finish
FROM process_order WHERE sales_order_number IS NOT NULL GROUP BY sales_order_number
