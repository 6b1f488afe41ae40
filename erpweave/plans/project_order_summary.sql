-- Orders, items and on-time items per normalized project text.
-- uses: process_order
WITH p AS (
  SELECT *, lower(trim(regexp_replace(nfc_normalize(project_text), '\s+', ' ', 'g'))) AS project FROM process_order
)
SELECT project, count(DISTINCT order_number) AS orders, count(order_item_number) AS items,
  count(*) FILTER (WHERE on_time_flag = '1') AS on_time
FROM p WHERE project IS NOT NULL AND project <> '' GROUP BY project
