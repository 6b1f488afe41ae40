-- Distinct change documents per changed table and field, with the latest change time.
SELECT TABNAME, FNAME, count(*) AS changes, max(CHANGED_AT) AS last_change_at
FROM (SELECT DISTINCT * FROM cdpos) GROUP BY TABNAME, FNAME
