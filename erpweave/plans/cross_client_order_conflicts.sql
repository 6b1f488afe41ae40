-- Order numbers under more than one client.
SELECT AUFNR AS order_number, list_sort(list(DISTINCT MANDT) FILTER (WHERE MANDT IS NOT NULL)) AS clients,
  count(*) AS header_rows
FROM afko GROUP BY AUFNR HAVING count(DISTINCT MANDT) >= 2
