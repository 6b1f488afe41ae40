-- Open order items that are overdue, lack a valid material or belong to an unknown plant.
-- uses: process_order, stage_order_material
WITH items AS (
  SELECT * FROM process_order WHERE order_item_number IS NOT NULL AND order_finish_timestamp IS NULL
), alerts AS (
  SELECT *, 'overdue' AS alert, date_diff('day', original_basic_finish_date, DATE '2024-12-15') AS days_overdue
  FROM items WHERE original_basic_finish_date < DATE '2024-12-15'
  UNION ALL SELECT *, 'no valid material', NULL FROM items
  WHERE NOT EXISTS (SELECT 1 FROM stage_order_material m WHERE m.MATNR = items.material_number)
  UNION ALL SELECT *, 'unknown plant', NULL FROM items WHERE NOT EXISTS (SELECT 1 FROM t001w p WHERE p.WERKS = items.plant)
)
SELECT DISTINCT source_system_erp, order_number, order_item_number, plant, material_number, alert, days_overdue FROM alerts
