-- Basic finish date in force when each finished item finished.
-- uses: process_order
WITH c AS (
  SELECT DISTINCT * FROM cdpos WHERE TABNAME = 'AFKO' AND FNAME = 'GLTRP'
), f AS (
  SELECT primary_key_inter, order_number, order_item_number, object_number,
    CAST(order_finish_timestamp AS DATE) AS finish_date
  FROM process_order WHERE order_finish_timestamp IS NOT NULL AND object_number IS NOT NULL
), k AS (SELECT DISTINCT object_number, finish_date FROM f),
a AS (
  SELECT k.object_number, k.finish_date,
    arg_max_null(c.VALUE_NEW, (c.CHANGED_AT, c.CHANGENR)) AS planned_finish_at_completion
  FROM k JOIN c ON c.OBJNR = k.object_number AND CAST(timezone('UTC', c.CHANGED_AT) AS DATE) <= k.finish_date
  GROUP BY ALL
)
SELECT f.primary_key_inter, f.order_number, f.order_item_number, f.finish_date, a.planned_finish_at_completion
FROM f LEFT JOIN a ON f.object_number = a.object_number AND f.finish_date = a.finish_date
