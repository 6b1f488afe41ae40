-- One valid valuation per material and valuation area: latest LAEPR text, then least row.
WITH p AS (
  SELECT MANDT, MATNR, BWKEY, VPRSV,
    CASE WHEN regexp_full_match(VERPR, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN CAST(trim(VERPR) AS DOUBLE) END AS VERPR,
    CASE WHEN regexp_full_match(STPRS, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN CAST(trim(STPRS) AS DOUBLE) END AS STPRS,
    CASE WHEN regexp_full_match(PEINH, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN CAST(trim(PEINH) AS DOUBLE) END AS PEINH,
    BKLAS, LAEPR
  FROM mbew WHERE LVORM IS NULL AND BWTAR IS NULL
)
SELECT MANDT, MATNR, BWKEY, VPRSV, VERPR, STPRS, PEINH, BKLAS FROM (
  SELECT *, row_number() OVER (PARTITION BY MATNR, BWKEY ORDER BY LAEPR DESC NULLS LAST,
    MANDT NULLS LAST, MATNR NULLS LAST, BWKEY NULLS LAST, VPRSV NULLS LAST, VERPR NULLS LAST,
    STPRS NULLS LAST, PEINH NULLS LAST, BKLAS NULLS LAST) AS rn
  FROM p) WHERE rn = 1
