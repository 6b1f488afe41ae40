-- Process-order rows that come from an order header matched to an item.
-- uses: process_order
SELECT * FROM process_order WHERE order_item_number IS NOT NULL
