-- Staged valuations whose price control indicator lacks its price.
-- uses: stage_material_valuation
SELECT MANDT AS client, MATNR AS material, BWKEY AS valuation_area, VPRSV AS price_control_indicator,
  CASE WHEN VPRSV = 'S' AND coalesce(STPRS <= 0, true) THEN 'no standard price' ELSE 'no moving price' END AS issue
FROM stage_material_valuation
WHERE (VPRSV = 'S' AND coalesce(STPRS <= 0, true)) OR (VPRSV = 'V' AND coalesce(VERPR <= 0, true))
