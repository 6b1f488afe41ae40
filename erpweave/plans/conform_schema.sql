-- Valuation rows conformed to the staged valuation layout: prices parsed as numbers.
SELECT MANDT, MATNR, BWKEY, VPRSV,
  CASE WHEN regexp_full_match(VERPR, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN CAST(trim(VERPR) AS DOUBLE) END AS VERPR,
  CASE WHEN regexp_full_match(STPRS, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN CAST(trim(STPRS) AS DOUBLE) END AS STPRS,
  CASE WHEN regexp_full_match(PEINH, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN CAST(trim(PEINH) AS DOUBLE) END AS PEINH,
  BKLAS
FROM mbew
