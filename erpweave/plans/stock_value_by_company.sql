-- Valuated stock quantity and value per client and company code.
WITH v AS (SELECT DISTINCT * FROM mbew WHERE LVORM IS NULL),
k AS (SELECT DISTINCT MANDT, BWKEY, BUKRS FROM t001k)
SELECT v.MANDT AS client, k.BUKRS AS company_code, count(*) AS valuation_rows,
  coalesce(sum(CASE WHEN regexp_full_match(LBKUM, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN CAST(trim(LBKUM) AS DOUBLE) END), 0) AS stock_qty,
  coalesce(sum(CASE WHEN regexp_full_match(SALK3, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN CAST(trim(SALK3) AS DOUBLE) END), 0) AS stock_value
FROM v LEFT JOIN k ON v.MANDT = k.MANDT AND v.BWKEY = k.BWKEY
GROUP BY v.MANDT, k.BUKRS
