-- Local-material product with the alternative global number (ZZA_TEXT4) and repeated staged
-- plant rows kept once before joining.
WITH marc_s AS (
  SELECT DISTINCT SOURCE_SYSTEM_ERP, MATNR, WERKS, PLIFZ, DZEIT, DISLS FROM marc WHERE LVORM IS NULL
),
mara_s AS (
  SELECT MANDT, MATNR, MEINS, ZZA_TEXT4 AS global_material_number FROM mara
  WHERE (BISMT IS NULL OR BISMT NOT IN ('ARCHIVE', 'DUPLICATE', 'RENUMBERED'))
    AND (LVORM IS NULL OR LVORM = '')
),
mbew_p AS (
  SELECT MANDT, MATNR, BWKEY, VPRSV,
    CASE WHEN regexp_full_match(VERPR, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN CAST(trim(VERPR) AS DOUBLE) END AS VERPR,
    CASE WHEN regexp_full_match(STPRS, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN CAST(trim(STPRS) AS DOUBLE) END AS STPRS,
    CASE WHEN regexp_full_match(PEINH, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN CAST(trim(PEINH) AS DOUBLE) END AS PEINH,
    BKLAS, LAEPR
  FROM mbew WHERE LVORM IS NULL AND BWTAR IS NULL
),
mbew_s AS (
  SELECT MANDT, MATNR, BWKEY, VPRSV, VERPR, STPRS, PEINH, BKLAS FROM (
    SELECT *, row_number() OVER (PARTITION BY MATNR, BWKEY ORDER BY LAEPR DESC NULLS LAST,
      MANDT NULLS LAST, MATNR NULLS LAST, BWKEY NULLS LAST, VPRSV NULLS LAST, VERPR NULLS LAST,
      STPRS NULLS LAST, PEINH NULLS LAST, BKLAS NULLS LAST) AS rn
    FROM mbew_p) WHERE rn = 1
),
t001k_s AS (SELECT DISTINCT MANDT, BUKRS, BWKEY FROM t001k),
j AS (
  SELECT c.SOURCE_SYSTEM_ERP, c.MATNR, c.WERKS, c.PLIFZ, c.DZEIT, c.DISLS,
         a.MANDT, a.MEINS, a.global_material_number,
         w.BWKEY, w.NAME1,
         v.VPRSV, v.VERPR, v.STPRS, v.PEINH, v.BKLAS,
         k.BUKRS, t.WAERS
  FROM marc_s c
  LEFT JOIN mara_s a ON c.MATNR = a.MATNR
  LEFT JOIN t001w w ON a.MANDT = w.MANDT AND c.WERKS = w.WERKS
  LEFT JOIN mbew_s v ON a.MANDT = v.MANDT AND c.MATNR = v.MATNR AND w.BWKEY = v.BWKEY
  LEFT JOIN t001k_s k ON a.MANDT = k.MANDT AND w.BWKEY = k.BWKEY
  LEFT JOIN t001 t ON a.MANDT = t.MANDT AND k.BUKRS = t.BUKRS
),
p AS (
  SELECT
    MATNR AS material_number, MANDT AS client,
    concat_ws('-', MATNR, WERKS) AS primary_key_intra,
    concat_ws('-', SOURCE_SYSTEM_ERP, MATNR, WERKS) AS primary_key_inter,
    BUKRS AS company_code, BWKEY AS valuation_area, PLIFZ AS planned_delivery_time,
    DZEIT AS decoupling_time, DISLS AS discontinuation_indicator, MEINS AS unit_of_measure,
    NAME1 AS name_of_plant, VPRSV AS price_control_indicator, VERPR AS moving_average_price,
    STPRS AS standard_price, PEINH AS unit_price, BKLAS AS valuation_class, WAERS AS currency_key,
    concat_ws('-', WERKS, NAME1) AS mtl_plant_emd,
    coalesce(MATNR, global_material_number) AS global_mtl_id,
    SOURCE_SYSTEM_ERP AS source_system_erp, WERKS AS plant, global_material_number
  FROM j
),
r AS (
  SELECT *,
    CAST(count(*) OVER (PARTITION BY source_system_erp, material_number, plant) AS INTEGER) AS no_of_duplicates,
    row_number() OVER (PARTITION BY source_system_erp, material_number, plant ORDER BY
      client NULLS LAST, primary_key_intra NULLS LAST, primary_key_inter NULLS LAST,
      company_code NULLS LAST, valuation_area NULLS LAST, planned_delivery_time NULLS LAST,
      decoupling_time NULLS LAST, discontinuation_indicator NULLS LAST, unit_of_measure NULLS LAST,
      name_of_plant NULLS LAST, price_control_indicator NULLS LAST, moving_average_price NULLS LAST,
      standard_price NULLS LAST, unit_price NULLS LAST, valuation_class NULLS LAST,
      currency_key NULLS LAST, mtl_plant_emd NULLS LAST, global_mtl_id NULLS LAST,
      global_material_number NULLS LAST) AS rn
  FROM p
)
SELECT material_number, client, primary_key_intra, primary_key_inter, company_code, valuation_area,
  planned_delivery_time, decoupling_time, discontinuation_indicator, unit_of_measure, name_of_plant,
  price_control_indicator, moving_average_price, standard_price, unit_price, valuation_class,
  currency_key, mtl_plant_emd, global_mtl_id, no_of_duplicates,
  CAST(NULL AS VARCHAR) AS order_number, source_system_erp,
  CAST(NULL AS VARCHAR) AS start_date_source, CAST(NULL AS DATE) AS start_date,
  CAST(NULL AS VARCHAR) AS order_start_timestamp_source, CAST(NULL AS VARCHAR) AS order_item_number,
  plant, CAST(NULL AS VARCHAR) AS sales_order_number,
  CAST(NULL AS VARCHAR) AS order_finish_timestamp_source, CAST(NULL AS VARCHAR) AS object_number,
  CAST(NULL AS DATE) AS creation_date, CAST(NULL AS VARCHAR) AS created_by,
  CAST(NULL AS VARCHAR) AS order_type, CAST(NULL AS DATE) AS original_basic_finish_date,
  CAST(NULL AS VARCHAR) AS project_text, CAST(NULL AS VARCHAR) AS material_type,
  CAST(NULL AS DOUBLE) AS net_weight, global_material_number,
  CAST(NULL AS VARCHAR) AS on_time_flag, CAST(NULL AS DOUBLE) AS actual_on_time_deviation,
  CAST(NULL AS VARCHAR) AS late_delivery_bucket, CAST(NULL AS VARCHAR) AS mto_vs_mts_flag,
  CAST(NULL AS TIMESTAMP) AS order_finish_timestamp, CAST(NULL AS TIMESTAMP) AS order_start_timestamp,
  'ERP1' AS system_name
FROM r WHERE rn = 1
