-- Changes of each order's basic finish date.
WITH c AS (SELECT DISTINCT * FROM cdpos WHERE TABNAME = 'AFKO' AND FNAME = 'GLTRP')
SELECT OBJNR, count(*) AS reschedules, min(CHANGED_AT) AS first_change_at, max(CHANGED_AT) AS last_change_at,
  arg_max_null(VALUE_NEW, (CHANGED_AT, CHANGENR)) AS last_value
FROM c GROUP BY OBJNR
