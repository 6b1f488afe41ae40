-- The five latest items of each plant by days late.
-- uses: process_order
WITH d AS (
  SELECT DISTINCT plant, order_number, order_item_number, actual_on_time_deviation
  FROM process_order WHERE plant IS NOT NULL AND actual_on_time_deviation IS NOT NULL
), r AS (
  SELECT plant, order_number, order_item_number, CAST(-actual_on_time_deviation AS BIGINT) AS days_late,
    CAST(row_number() OVER (PARTITION BY plant ORDER BY -actual_on_time_deviation DESC,
      order_number ASC NULLS LAST, order_item_number ASC NULLS LAST) AS INTEGER) AS rank_in_plant
  FROM d
)
SELECT plant, rank_in_plant, order_number, order_item_number, days_late FROM r WHERE rank_in_plant <= 5
