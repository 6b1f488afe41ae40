"""The process-order product: one row per production-order item with on-time-delivery measures.

Plan shape: order items are joined to their material first (on ``MATNR``), then order headers,
items and the order master meet on ``AUFNR``. Because a null ``MATNR`` never matches, joining
the items to the material before the header gives the same rows as the header-first chain, but
the exchange on ``MATNR`` carries only the narrow item rows instead of the widened header rows.
No join is hinted: Spark broadcasts a side only when its measured size is under the broadcast
threshold (adaptive execution re-checks this at run time) and otherwise sort-merges, splitting
skewed partitions such as a material that holds a large share of all items.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from erpweave.functions import rules
from erpweave.functions.parsing import parse_iso_date
from erpweave.operators.conform import harmonize
from erpweave.plans import staging
from erpweave.schema import ORDER_RENAMES, PRODUCT_SCHEMA

DEFAULT_SYSTEM = "ERP1"


def join_process_order(
    headers: DataFrame,
    items: DataFrame,
    master: DataFrame,
    materials: DataFrame,
    changes: DataFrame | None = None,
) -> DataFrame:
    """Every header row left-joined to its items and order master on ``AUFNR`` and each item to
    its material on ``MATNR``, ignoring clients; repeated keys multiply rows. With ``changes``
    each row also meets the change documents of its object number."""
    items_with_material = items.join(materials, on="MATNR", how="left")
    joined = headers.join(items_with_material, on="AUFNR", how="left").join(master, on="AUFNR", how="left")
    if changes is not None:
        joined = joined.join(changes, on="OBJNR", how="left")
    return joined


def enrich_process_order(joined: DataFrame) -> DataFrame:
    """Derive keys, dates and on-time-delivery measures of the joined order rows.

    The planned date is the original basic finish ``ZZGLTRP_ORIG``, the actual one the item's
    finish ``LTRMI``; both count only when they are valid yyyy-MM-dd dates. The published
    ``start_date_source`` is the original finish text, else the basic finish text ``GLTRP``.
    """
    planned = parse_iso_date("ZZGLTRP_ORIG")
    actual = parse_iso_date("LTRMI")
    deviation = rules.on_time_deviation(planned, actual)
    return joined.withColumns(
        {
            "primary_key_intra": rules.joined_key("_", "AUFNR", "POSNR", "DWERK"),
            "primary_key_inter": rules.joined_key("_", "SOURCE_SYSTEM_ERP", "AUFNR", "POSNR", "DWERK"),
            "on_time_flag": rules.on_time_flag(planned, actual),
            "actual_on_time_deviation": deviation,
            "late_delivery_bucket": rules.late_delivery_bucket(deviation),
            "mto_vs_mts_flag": rules.make_to_order_flag("KDAUF"),
            "order_finish_timestamp": rules.midnight_timestamp("LTRMI"),
            "order_start_timestamp": rules.midnight_timestamp("GSTRI"),
            "GLTRP": rules.effective_finish_text("ZZGLTRP_ORIG", "GLTRP"),
        }
    )


def stage_order_inputs(
    afko: DataFrame,
    afpo: DataFrame,
    aufk: DataFrame,
    mara: DataFrame,
    as_of: dt.date | str | None = None,
    global_number_column: str = "ZZMDGM",
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    return (
        staging.stage_order_headers(afko, as_of),
        staging.stage_order_items(afpo),
        staging.stage_order_master(aufk),
        staging.stage_order_material(mara, global_number_column),
    )


def order_rows(
    afko: DataFrame,
    afpo: DataFrame,
    aufk: DataFrame,
    mara: DataFrame,
    as_of: dt.date | str | None = None,
    cdpos: DataFrame | None = None,
    global_number_column: str = "ZZMDGM",
) -> DataFrame:
    """Staged, joined and enriched order rows, before mapping onto the shared schema."""
    headers, items, master, materials = stage_order_inputs(afko, afpo, aufk, mara, as_of, global_number_column)
    return enrich_process_order(join_process_order(headers, items, master, materials, cdpos))


def process_order(
    afko: DataFrame,
    afpo: DataFrame,
    aufk: DataFrame,
    mara: DataFrame,
    system_name: str = DEFAULT_SYSTEM,
    as_of: dt.date | str | None = None,
    global_number_column: str = "ZZMDGM",
) -> DataFrame:
    """Raw order header, item, master and material extracts to the process-order product in
    the shared 45-column schema. Material-only columns are null. ``global_number_column`` is the
    field in which this system carries the global material number."""
    rows = order_rows(afko, afpo, aufk, mara, as_of, global_number_column=global_number_column)
    return harmonize(rows, PRODUCT_SCHEMA, ORDER_RENAMES, {"system_name": system_name})


# Change-document columns appended by ``process_order_changes``.
CHANGE_COLUMNS = {
    "CHANGENR": "change_number",
    "TABNAME": "changed_table",
    "FNAME": "changed_field",
    "CHNGIND": "change_indicator",
    "VALUE_NEW": "value_new",
    "VALUE_OLD": "value_old",
    "CHANGED_AT": "changed_at",
}


def process_order_changes(
    afko: DataFrame,
    afpo: DataFrame,
    aufk: DataFrame,
    mara: DataFrame,
    cdpos: DataFrame,
    system_name: str = DEFAULT_SYSTEM,
    as_of: dt.date | str | None = None,
) -> DataFrame:
    """The process-order product widened with the change documents of each order: one row per
    product row and matching change (on the order master's object number), or one row with
    null change columns when none matches."""
    changes = cdpos.select("OBJNR", *[F.col(k).alias(v) for k, v in CHANGE_COLUMNS.items()])
    rows = order_rows(afko, afpo, aufk, mara, as_of, changes)
    wide = StructType(list(PRODUCT_SCHEMA.fields) + list(changes.drop("OBJNR").schema.fields))
    return harmonize(rows, wide, ORDER_RENAMES, {"system_name": system_name})
