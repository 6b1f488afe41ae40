-- Valid general material master rows: client, material, unit and global number.
SELECT MANDT, MATNR, MEINS, ZZMDGM AS global_material_number FROM mara
WHERE (BISMT IS NULL OR BISMT NOT IN ('ARCHIVE', 'DUPLICATE', 'RENUMBERED'))
  AND (LVORM IS NULL OR LVORM = '')
