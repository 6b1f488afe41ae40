-- Valid material master rows for orders: material, type, net weight text and global number.
SELECT MATNR, MTART, NTGEW, ZZMDGM AS global_material_number FROM mara
WHERE (BISMT IS NULL OR BISMT NOT IN ('ARCHIVE', 'DUPLICATE', 'RENUMBERED'))
  AND (LVORM IS NULL OR LVORM = '')
