-- Open items per plant by age since creation as of the reporting date.
-- uses: process_order
WITH o AS (
  SELECT plant, CAST(DATE '2024-12-15' - creation_date AS INTEGER) AS age, creation_date
  FROM process_order
  WHERE order_item_number IS NOT NULL AND order_finish_timestamp IS NULL
    AND (creation_date IS NULL OR creation_date <= DATE '2024-12-15')
)
SELECT plant, count(*) AS open_items,
  count(*) FILTER (WHERE age BETWEEN 0 AND 30) AS age_0_30,
  count(*) FILTER (WHERE age BETWEEN 31 AND 90) AS age_31_90,
  count(*) FILTER (WHERE age BETWEEN 91 AND 180) AS age_91_180,
  count(*) FILTER (WHERE age BETWEEN 181 AND 365) AS age_181_365,
  count(*) FILTER (WHERE age >= 366) AS age_over_365,
  count(*) FILTER (WHERE creation_date IS NULL) AS age_unknown
FROM o GROUP BY plant
