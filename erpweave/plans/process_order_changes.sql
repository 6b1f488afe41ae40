-- Process-order product widened with the change documents of each order object.
-- uses: process_order
SELECT p.*, c.CHANGENR AS change_number, c.TABNAME AS changed_table, c.FNAME AS changed_field,
  c.CHNGIND AS change_indicator, c.VALUE_NEW AS value_new, c.VALUE_OLD AS value_old, c.CHANGED_AT AS changed_at
FROM process_order p LEFT JOIN cdpos c ON p.object_number = c.OBJNR
