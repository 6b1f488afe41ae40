-- Plant fields renamed to the shared schema.
SELECT WERKS AS plant, MANDT AS client, NAME1 AS name_of_plant, BWKEY AS valuation_area FROM t001w
