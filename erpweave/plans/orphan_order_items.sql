-- Order items whose order has no header.
SELECT MANDT AS client, AUFNR AS order_number, POSNR AS order_item_number, count(*) AS copies
FROM afpo WHERE NOT EXISTS (SELECT 1 FROM afko WHERE afko.AUFNR = afpo.AUFNR)
GROUP BY ALL
