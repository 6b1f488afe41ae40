"""The local-material product: one row per source system, material and plant, with plant name,
prices, company and currency.

Plan shape: the three large inputs (plant materials, material master, valuation) are joined on
``MATNR`` alone. Valuations are first reduced to their survivors and folded into one row per
material, a map by client and valuation area, so that the exchange of the plant materials for the
join with the master also serves the valuations and the final grouping on (system, material,
plant). The plant, valuation-area and company tables are small, fixed-size lookups that Spark
broadcasts under its size threshold (a check on plan statistics, re-checked at run time by adaptive
execution); above it they are sort-merge joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from erpweave.functions import rules
from erpweave.operators.conform import harmonize
from erpweave.operators.dedup import collapse_by_key
from erpweave.plans import staging
from erpweave.schema import MATERIAL_RENAMES, PRODUCT_SCHEMA

DEFAULT_SYSTEM = "ERP1"

# Business key of the local-material product.
MATERIAL_KEY = ("source_system_erp", "material_number", "plant")


def stage_material_inputs(
    marc: DataFrame,
    mara: DataFrame,
    mbew: DataFrame,
    t001w: DataFrame,
    t001k: DataFrame,
    t001: DataFrame,
    global_number_column: str = "ZZMDGM",
    drop_repeated_plant_rows: bool = False,
) -> dict[str, DataFrame]:
    """Stage all six entities of the material product before any join."""
    return {
        "marc": staging.stage_plant_material(marc, drop_repeats=drop_repeated_plant_rows),
        "mara": staging.stage_material_master(mara, global_number_column),
        "mbew": staging.stage_material_valuation(mbew),
        "t001w": staging.stage_plants(t001w),
        "t001k": staging.stage_valuation_areas(t001k),
        "t001": staging.stage_company_codes(t001),
    }


def valuations_by_material(valuation: DataFrame) -> DataFrame:
    """One row per material with ``__valuations``, its staged valuations by client and area.

    The map holds at most one entry per valuation area, of which there is a fixed number. A
    second valuation for the same client, material and area is an error.
    """
    values = [c for c in valuation.columns if c not in ("MANDT", "MATNR", "BWKEY")]
    entry = F.struct(F.struct("MANDT", "BWKEY"), F.struct(*values))
    complete = valuation.dropna(subset=["MANDT", "MATNR", "BWKEY"])
    return complete.groupBy("MATNR").agg(F.map_from_entries(F.collect_list(entry)).alias("__valuations"))


def join_local_material(staged: dict[str, DataFrame]) -> DataFrame:
    """Chain each staged plant-material row to its lookups, all left joins in key order:
    material (``MATNR``), plant (client from the material, ``WERKS``), valuation (client,
    material, valuation area from the plant), company (client, area) and currency (client,
    company). Null keys never match; repeated lookup keys multiply rows, but for valuations, which
    are unique."""
    valuation = F.try_element_at("__valuations", F.struct("MANDT", "BWKEY"))
    values = [c for c in staged["mbew"].columns if c not in ("MANDT", "MATNR", "BWKEY")]
    return (
        staged["marc"]
        .join(staged["mara"], on="MATNR", how="left")
        .join(staged["t001w"], on=["MANDT", "WERKS"], how="left")
        .join(valuations_by_material(staged["mbew"]), on="MATNR", how="left")
        .withColumn("__valuation", valuation)
        .withColumns({c: F.col(f"__valuation.{c}") for c in values})
        .drop("__valuations", "__valuation")
        .join(staged["t001k"], on=["MANDT", "BWKEY"], how="left")
        .join(staged["t001"], on=["MANDT", "BUKRS"], how="left")
    )


def enrich_local_material(joined: DataFrame, system_name: str = DEFAULT_SYSTEM) -> DataFrame:
    """Derive labels and keys, keep one row per system, material and plant with
    ``no_of_duplicates``, the number of joined rows it stood for, and map it onto the shared
    schema. The survivor is the least row by the product columns in order, nulls last; columns
    that the joined rows don't fill take no part."""
    derived = {
        "mtl_plant_emd": rules.joined_key("-", "WERKS", "NAME1"),
        "global_mtl_id": rules.global_material_id("MATNR", "global_material_number"),
        "primary_key_intra": rules.joined_key("-", "MATNR", "WERKS"),
        "primary_key_inter": rules.joined_key("-", "SOURCE_SYSTEM_ERP", "MATNR", "WERKS"),
    }
    filled = {MATERIAL_RENAMES.get(c, c) for c in joined.columns} | derived.keys()
    rows = harmonize(joined, StructType([f for f in PRODUCT_SCHEMA if f.name in filled]), MATERIAL_RENAMES, derived=derived)
    order = [c for c in rows.columns if c not in MATERIAL_KEY]
    survivors = collapse_by_key(rows, MATERIAL_KEY, order, "no_of_duplicates")
    return harmonize(survivors, PRODUCT_SCHEMA, constants={"system_name": system_name})


def local_material(
    marc: DataFrame,
    mara: DataFrame,
    mbew: DataFrame,
    t001w: DataFrame,
    t001k: DataFrame,
    t001: DataFrame,
    system_name: str = DEFAULT_SYSTEM,
    global_number_column: str = "ZZMDGM",
    drop_repeated_plant_rows: bool = False,
) -> DataFrame:
    """Six raw material extracts to the local-material product in the shared schema.

    ``global_number_column`` and ``drop_repeated_plant_rows`` are per-system settings: some
    systems carry the global number in another field, and some deliver repeated plant rows
    that should count once.
    """
    staged = stage_material_inputs(
        marc, mara, mbew, t001w, t001k, t001, global_number_column, drop_repeated_plant_rows
    )
    return enrich_local_material(join_local_material(staged), system_name)


def joined_material_summary(staged: dict[str, DataFrame]) -> DataFrame:
    """The joined material rows, before deduplication, in a narrow report layout."""
    return join_local_material(staged).select(
        F.col("SOURCE_SYSTEM_ERP").alias("source_system_erp"),
        F.col("MATNR").alias("material_number"),
        F.col("WERKS").alias("plant"),
        F.col("MANDT").alias("client"),
        F.col("BWKEY").alias("valuation_area"),
        F.col("BUKRS").alias("company_code"),
        F.col("WAERS").alias("currency_key"),
        F.col("STPRS").cast("double").alias("standard_price"),
    )
