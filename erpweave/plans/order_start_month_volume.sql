-- Rows, orders and make-to-order rows per plant and start month.
-- uses: process_order
SELECT plant, start_date, count(*) AS rows, count(DISTINCT order_number) AS orders,
  count(*) FILTER (WHERE mto_vs_mts_flag = 'MTO') AS mto_rows
FROM process_order GROUP BY plant, start_date
