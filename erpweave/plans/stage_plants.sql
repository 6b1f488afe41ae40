-- Plants: client, plant, valuation area, name.
SELECT MANDT, WERKS, BWKEY, NAME1 FROM t001w
