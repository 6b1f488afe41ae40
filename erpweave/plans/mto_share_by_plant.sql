-- Share of make-to-order items per plant.
-- uses: process_order
SELECT plant, count(*) AS items, count(*) FILTER (WHERE mto_vs_mts_flag = 'MTO') AS mto_items,
  (count(*) FILTER (WHERE mto_vs_mts_flag = 'MTO')) / count(*) AS mto_share
FROM process_order WHERE order_item_number IS NOT NULL GROUP BY plant
