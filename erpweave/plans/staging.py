"""Entity staging: turn each raw extract table into the validated, narrow rows the products use.

Every stage filters before it projects, so Catalyst pushes the flag predicates into the scan and
reads only the kept columns. Values stay as delivered text unless the staging layout types them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erpweave.functions import rules
from erpweave.functions.parsing import parse_decimal
from erpweave.operators.conform import conform_schema
from erpweave.operators.dedup import top_per_key
from erpweave.schema import (
    COMPANY_CODE_SCHEMA,
    MATERIAL_MASTER_SCHEMA,
    ORDER_ITEM_SCHEMA,
    ORDER_MASTER_SCHEMA,
    ORDER_MATERIAL_SCHEMA,
    PLANT_MATERIAL_SCHEMA,
    PLANT_SCHEMA,
    VALUATION_AREA_SCHEMA,
    VALUATION_SCHEMA,
)


def _valid_materials(mara: DataFrame, global_number_column: str, check_old_number: bool, check_deleted: bool) -> DataFrame:
    if check_old_number:
        mara = mara.where(rules.valid_old_number("BISMT"))
    if check_deleted:
        mara = mara.where(rules.deletion_flag_blank("LVORM"))
    return mara.withColumn("global_material_number", F.col(global_number_column))


def stage_material_master(
    mara: DataFrame,
    global_number_column: str = "ZZMDGM",
    check_old_number: bool = True,
    check_deleted: bool = True,
) -> DataFrame:
    """General material master for the material product: retired (old number ARCHIVE,
    DUPLICATE or RENUMBERED) and deleted materials dropped; client, material, unit and the
    system's global number kept. No deduplication: a material under two clients stays twice."""
    staged = _valid_materials(mara, global_number_column, check_old_number, check_deleted)
    return conform_schema(staged, MATERIAL_MASTER_SCHEMA)


def stage_order_material(
    mara: DataFrame,
    global_number_column: str = "ZZMDGM",
    check_old_number: bool = True,
    check_deleted: bool = True,
) -> DataFrame:
    """Material master for the order product: the same validity rules, keeping material type,
    net weight (as delivered text) and the global number."""
    staged = _valid_materials(mara, global_number_column, check_old_number, check_deleted)
    return conform_schema(staged, ORDER_MATERIAL_SCHEMA)


# Survivor keys of the valuation: one row per material and valuation area, across clients.
VALUATION_KEYS = ("MATNR", "BWKEY")


def stage_material_valuation(mbew: DataFrame, keys: tuple[str, ...] = VALUATION_KEYS) -> DataFrame:
    """Material valuation: deleted ('' counts as deleted) and split-valuation rows dropped, then
    one row per ``keys``: the latest last price change ``LAEPR`` compared as text, nulls last;
    ties go to the least row by the staged columns in order, prices as numbers, nulls last."""
    valid = mbew.where(rules.deletion_flag_null("LVORM") & rules.unsplit_valuation("BWTAR"))
    priced = valid.select(
        "MANDT", "MATNR", "BWKEY", "VPRSV",
        parse_decimal("VERPR").alias("VERPR"),
        parse_decimal("STPRS").alias("STPRS"),
        parse_decimal("PEINH").alias("PEINH"),
        "BKLAS", "LAEPR",
    )
    order = [F.col("LAEPR").desc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in VALUATION_SCHEMA.fieldNames()
    ]
    return conform_schema(top_per_key(priced, keys, order), VALUATION_SCHEMA)


def stage_plant_material(marc: DataFrame, check_deleted: bool = True, drop_repeats: bool = False) -> DataFrame:
    """Plant-level material data: rows with a deletion flag ('' included) dropped; system,
    material, plant and planning fields kept as text. ``drop_repeats`` keeps exact repeats once."""
    if check_deleted:
        marc = marc.where(rules.deletion_flag_null("LVORM"))
    staged = conform_schema(marc, PLANT_MATERIAL_SCHEMA)
    return staged.distinct() if drop_repeats else staged


def stage_plants(t001w: DataFrame) -> DataFrame:
    """Plants and branches: client, plant, valuation area and name, unchanged."""
    return conform_schema(t001w, PLANT_SCHEMA)


def stage_valuation_areas(t001k: DataFrame) -> DataFrame:
    """Valuation area to company assignment as distinct rows; an area assigned to two
    companies keeps both."""
    return conform_schema(t001k, VALUATION_AREA_SCHEMA).distinct()


def stage_company_codes(t001: DataFrame) -> DataFrame:
    """Company codes with their currency."""
    return conform_schema(t001, COMPANY_CODE_SCHEMA)


def stage_order_headers(afko: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Production order headers with ``start_date``, the first day of the basic start month
    (the month of ``as_of`` when the start date is missing, null when it is malformed)."""
    return afko.select(
        "SOURCE_SYSTEM_ERP", "MANDT", "AUFNR",
        rules.start_month("GSTRP", as_of).alias("start_date"),
        "GLTRP", "GSTRI",
    )


def stage_order_items(afpo: DataFrame) -> DataFrame:
    """Production order items: order, item, plant, material, sales order, actual finish text."""
    return conform_schema(afpo, ORDER_ITEM_SCHEMA)


def stage_order_master(aufk: DataFrame) -> DataFrame:
    """Order master: object number, creation, type, original planned finish and project text.
    An extract without ``ZZGLTRP_ORIG`` gets the column as null, so later rules still apply."""
    present = {c.lower() for c in aufk.columns}
    if "zzgltrp_orig" not in present:
        aufk = aufk.withColumn("ZZGLTRP_ORIG", F.lit(None).cast("string"))
    return conform_schema(aufk, ORDER_MASTER_SCHEMA)
