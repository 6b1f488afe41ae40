-- Change documents per UTC day and changed table: all rows, and distinct objects.
SELECT CAST(timezone('UTC', CHANGED_AT) AS DATE) AS day, TABNAME, count(*) AS rows, count(DISTINCT OBJNR) AS objects
FROM cdpos GROUP BY ALL
