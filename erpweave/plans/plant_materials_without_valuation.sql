-- Plant materials that cannot be valued: unknown plant, or no valid valuation in its areas.
WITH c AS (SELECT DISTINCT SOURCE_SYSTEM_ERP, MATNR, WERKS FROM marc WHERE LVORM IS NULL),
pa AS (SELECT DISTINCT WERKS, BWKEY FROM t001w WHERE BWKEY IS NOT NULL),
v AS (SELECT DISTINCT MATNR, BWKEY FROM mbew WHERE LVORM IS NULL AND BWTAR IS NULL)
SELECT SOURCE_SYSTEM_ERP AS source_system_erp, MATNR AS material_number, WERKS AS plant,
  CASE WHEN NOT EXISTS (SELECT 1 FROM pa WHERE pa.WERKS = c.WERKS) THEN 'no plant' ELSE 'no valuation' END AS reason
FROM c
WHERE NOT EXISTS (SELECT 1 FROM pa WHERE pa.WERKS = c.WERKS)
   OR NOT EXISTS (SELECT 1 FROM pa JOIN v ON pa.BWKEY = v.BWKEY WHERE pa.WERKS = c.WERKS AND v.MATNR = c.MATNR)
