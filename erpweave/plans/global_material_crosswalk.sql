-- Local materials and clients carrying each global material number.
-- uses: stage_material_master
SELECT global_material_number, list_sort(list(DISTINCT MATNR)) AS local_materials,
  list_sort(list(DISTINCT MANDT) FILTER (WHERE MANDT IS NOT NULL)) AS clients, count(*) AS rows
FROM stage_material_master WHERE global_material_number IS NOT NULL GROUP BY global_material_number
