"""Column layouts: the shared product schema and the staging schema of every entity.

The shared schema is the one table layout that both data products (local material and process
order) publish, so outputs of several ERP systems and both products can be stacked by name.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

S = StringType()
D = DoubleType()


def _struct(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# The 45 columns of the shared product schema, in publication order, with their types.
PRODUCT_SCHEMA = _struct(
    ("material_number", S),
    ("client", S),
    ("primary_key_intra", S),
    ("primary_key_inter", S),
    ("company_code", S),
    ("valuation_area", S),
    ("planned_delivery_time", S),
    ("decoupling_time", S),
    ("discontinuation_indicator", S),
    ("unit_of_measure", S),
    ("name_of_plant", S),
    ("price_control_indicator", S),
    ("moving_average_price", D),
    ("standard_price", D),
    ("unit_price", D),
    ("valuation_class", S),
    ("currency_key", S),
    ("mtl_plant_emd", S),
    ("global_mtl_id", S),
    ("no_of_duplicates", IntegerType()),
    ("order_number", S),
    ("source_system_erp", S),
    ("start_date_source", S),
    ("start_date", DateType()),
    ("order_start_timestamp_source", S),
    ("order_item_number", S),
    ("plant", S),
    ("sales_order_number", S),
    ("order_finish_timestamp_source", S),
    ("object_number", S),
    ("creation_date", DateType()),
    ("created_by", S),
    ("order_type", S),
    ("original_basic_finish_date", DateType()),
    ("project_text", S),
    ("material_type", S),
    ("net_weight", D),
    ("global_material_number", S),
    ("on_time_flag", S),
    ("actual_on_time_deviation", D),
    ("late_delivery_bucket", S),
    ("mto_vs_mts_flag", S),
    ("order_finish_timestamp", TimestampType()),
    ("order_start_timestamp", TimestampType()),
    ("system_name", S),
)

PRODUCT_COLUMNS: list[str] = PRODUCT_SCHEMA.fieldNames()

# Staging layouts: the columns each entity keeps, in order, with their staged types.
MATERIAL_MASTER_SCHEMA = _struct(("MANDT", S), ("MATNR", S), ("MEINS", S), ("global_material_number", S))
ORDER_MATERIAL_SCHEMA = _struct(("MATNR", S), ("MTART", S), ("NTGEW", S), ("global_material_number", S))
VALUATION_SCHEMA = _struct(
    ("MANDT", S), ("MATNR", S), ("BWKEY", S), ("VPRSV", S),
    ("VERPR", D), ("STPRS", D), ("PEINH", D), ("BKLAS", S),
)
PLANT_MATERIAL_SCHEMA = _struct(
    ("SOURCE_SYSTEM_ERP", S), ("MATNR", S), ("WERKS", S), ("PLIFZ", S), ("DZEIT", S), ("DISLS", S)
)
PLANT_SCHEMA = _struct(("MANDT", S), ("WERKS", S), ("BWKEY", S), ("NAME1", S))
VALUATION_AREA_SCHEMA = _struct(("MANDT", S), ("BUKRS", S), ("BWKEY", S))
COMPANY_CODE_SCHEMA = _struct(("MANDT", S), ("BUKRS", S), ("WAERS", S))
ORDER_HEADER_SCHEMA = _struct(
    ("SOURCE_SYSTEM_ERP", S), ("MANDT", S), ("AUFNR", S), ("start_date", DateType()), ("GLTRP", S), ("GSTRI", S)
)
ORDER_ITEM_SCHEMA = _struct(("AUFNR", S), ("POSNR", S), ("DWERK", S), ("MATNR", S), ("KDAUF", S), ("LTRMI", S))
ORDER_MASTER_SCHEMA = _struct(
    ("AUFNR", S), ("OBJNR", S), ("ERDAT", S), ("ERNAM", S), ("AUART", S), ("ZZGLTRP_ORIG", S), ("ZZPRO_TEXT", S)
)

# Field renames from the joined material rows to the shared schema.
MATERIAL_RENAMES: dict[str, str] = {
    "MATNR": "material_number",
    "MANDT": "client",
    "BUKRS": "company_code",
    "BWKEY": "valuation_area",
    "PLIFZ": "planned_delivery_time",
    "DZEIT": "decoupling_time",
    "DISLS": "discontinuation_indicator",
    "MEINS": "unit_of_measure",
    "NAME1": "name_of_plant",
    "VPRSV": "price_control_indicator",
    "VERPR": "moving_average_price",
    "STPRS": "standard_price",
    "PEINH": "unit_price",
    "BKLAS": "valuation_class",
    "WAERS": "currency_key",
    "SOURCE_SYSTEM_ERP": "source_system_erp",
    "WERKS": "plant",
}

# Field renames from the joined order rows to the shared schema.
ORDER_RENAMES: dict[str, str] = {
    "MATNR": "material_number",
    "MANDT": "client",
    "AUFNR": "order_number",
    "SOURCE_SYSTEM_ERP": "source_system_erp",
    "GLTRP": "start_date_source",
    "GSTRI": "order_start_timestamp_source",
    "POSNR": "order_item_number",
    "DWERK": "plant",
    "KDAUF": "sales_order_number",
    "LTRMI": "order_finish_timestamp_source",
    "OBJNR": "object_number",
    "ERDAT": "creation_date",
    "ERNAM": "created_by",
    "AUART": "order_type",
    "ZZGLTRP_ORIG": "original_basic_finish_date",
    "ZZPRO_TEXT": "project_text",
    "MTART": "material_type",
    "NTGEW": "net_weight",
}

# Every raw extract table the products and checks read.
EXTRACT_TABLES = ("mara", "marc", "mbew", "t001w", "t001k", "t001", "afko", "afpo", "aufk", "cdpos")
MATERIAL_TABLES = ("marc", "mara", "mbew", "t001w", "t001k", "t001")
ORDER_TABLES = ("afko", "afpo", "aufk", "mara")
