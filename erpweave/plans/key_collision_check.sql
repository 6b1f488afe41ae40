-- Item keys that stand for more than one (order, item, plant) combination.
-- uses: process_order
SELECT primary_key_intra, count(DISTINCT (order_number, order_item_number, plant)) AS combinations, count(*) AS rows
FROM process_order GROUP BY primary_key_intra
HAVING count(DISTINCT (order_number, order_item_number, plant)) > 1
