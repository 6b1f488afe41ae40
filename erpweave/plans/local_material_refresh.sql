-- The material product built anew from the next delivery of the material master.
WITH mara AS (SELECT * FROM mara_next)
SELECT * FROM {{local_material}}
