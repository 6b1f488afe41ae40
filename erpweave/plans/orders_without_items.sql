-- Order headers that have no items.
SELECT MANDT AS client, AUFNR AS order_number, count(*) AS header_rows
FROM afko WHERE NOT EXISTS (SELECT 1 FROM afpo WHERE afpo.AUFNR = afko.AUFNR)
GROUP BY ALL
