-- Distinct valuation-area to company assignments.
SELECT DISTINCT MANDT, BUKRS, BWKEY FROM t001k
