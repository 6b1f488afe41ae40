-- Open items per plant as of the reporting date.
-- uses: process_order
SELECT plant, count(*) AS open_items, count(DISTINCT order_number) AS open_orders,
  min(creation_date) AS oldest_creation, CAST(DATE '2024-12-15' - min(creation_date) AS INTEGER) AS max_age_days
FROM process_order
WHERE order_item_number IS NOT NULL AND order_finish_timestamp IS NULL AND creation_date <= DATE '2024-12-15'
GROUP BY plant
