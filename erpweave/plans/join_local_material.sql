-- Staged plant materials chained to their lookups, before deduplication.
-- uses: stage_plant_material, stage_material_master, stage_material_valuation, stage_valuation_areas
SELECT c.SOURCE_SYSTEM_ERP AS source_system_erp, c.MATNR AS material_number, c.WERKS AS plant,
  a.MANDT AS client, w.BWKEY AS valuation_area, k.BUKRS AS company_code, t.WAERS AS currency_key,
  v.STPRS AS standard_price
FROM stage_plant_material c
LEFT JOIN stage_material_master a ON c.MATNR = a.MATNR
LEFT JOIN t001w w ON a.MANDT = w.MANDT AND c.WERKS = w.WERKS
LEFT JOIN stage_material_valuation v ON a.MANDT = v.MANDT AND c.MATNR = v.MATNR AND w.BWKEY = v.BWKEY
LEFT JOIN stage_valuation_areas k ON a.MANDT = k.MANDT AND w.BWKEY = k.BWKEY
LEFT JOIN t001 t ON a.MANDT = t.MANDT AND k.BUKRS = t.BUKRS
