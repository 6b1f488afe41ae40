-- Material product keys that stood for more than one joined row.
-- uses: local_material
SELECT source_system_erp, material_number, plant, CAST(no_of_duplicates AS BIGINT) AS no_of_duplicates
FROM local_material WHERE no_of_duplicates > 1
