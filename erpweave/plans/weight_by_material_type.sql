-- Net-weight statistics of valid materials per material type.
-- uses: stage_order_material
WITH w AS (
  SELECT MTART, CASE WHEN regexp_full_match(NTGEW, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN CAST(trim(NTGEW) AS DOUBLE) END AS nw
  FROM stage_order_material
)
SELECT MTART AS material_type, count(*) AS materials, count(nw) AS weighed, avg(nw) AS avg_net_weight,
  max(nw) AS max_net_weight
FROM w GROUP BY MTART
