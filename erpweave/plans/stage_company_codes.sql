-- Company codes with currency.
SELECT MANDT, BUKRS, WAERS FROM t001
