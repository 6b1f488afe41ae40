"""Planned production load against plant capacity, week by week.

Quantities are summed as exact decimals, so that a comparison or a backlog doesn't depend on the
order in which rows arrive. Load and capacity are stacked and summed in one aggregate rather than
joined: each task sends at most one row per plant, unit and week, however many items a plant has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erpweave.functions.parsing import parse_exact_decimal, parse_iso_date, week_monday

PLANT_UNIT = ("plant", "unit")
ITEM_KEY = ("MANDT", "AUFNR", "POSNR")


def planned_load(afpo: DataFrame) -> DataFrame:
    """Exact planned quantity of every distinct order item with its plant, unit and week of planned
    finish. What an item lacks, or gives in another form than a yyyy-MM-dd date, stays null."""
    items = afpo.select(*ITEM_KEY, "DWERK", "MEINS", "DGLTP", "PSMNG").distinct()
    return items.select(
        F.col("DWERK").alias("plant"), F.col("MEINS").alias("unit"), week_monday(parse_iso_date("DGLTP")).alias("week_start"),
        parse_exact_decimal("PSMNG").alias("load"),
    )


def weekly_capacity(plant_capacity: DataFrame) -> DataFrame:
    """Exact capacity of every distinct work-centre row. Rows without a valid week, plant or unit are
    nobody's capacity and are left out."""
    rows = plant_capacity.select("WERKS", "ARBPL", "DATUV", "MEINS", "KAPAZ").distinct()
    return rows.select(
        F.col("WERKS").alias("plant"), F.col("MEINS").alias("unit"), week_monday(parse_iso_date("DATUV")).alias("week_start"),
        parse_exact_decimal("KAPAZ").alias("capacity"),
    ).dropna(subset=["plant", "unit", "week_start"])


def load_and_capacity(afpo: DataFrame, plant_capacity: DataFrame) -> DataFrame:
    """``load`` (0 if none) and ``capacity`` (null if none) per plant, unit and week found in either."""
    both = planned_load(afpo).unionByName(weekly_capacity(plant_capacity), allowMissingColumns=True)
    return both.groupBy(*PLANT_UNIT, "week_start").agg(
        F.coalesce(F.sum("load"), F.lit(0)).alias("load"), F.sum("capacity").alias("capacity")
    )


def plant_capacity_utilization(afpo: DataFrame, plant_capacity: DataFrame) -> DataFrame:
    """Planned load of each plant, unit and week against its capacity, with the overloaded weeks marked.
    Without capacity, utilization and mark are null; a capacity of 0 has no utilization, but can be
    overloaded."""
    load, capacity = F.col("load").cast("double"), F.col("capacity").cast("double")
    return load_and_capacity(afpo, plant_capacity).select(
        *PLANT_UNIT, "week_start", load.alias("planned_load"), capacity.alias("capacity"),
        F.when(F.col("capacity") != 0, load / capacity).alias("utilization"),
        (F.col("load") > F.col("capacity")).alias("overloaded"),
    )


def plant_backlog(afpo: DataFrame, plant_capacity: DataFrame) -> DataFrame:
    """Load that exceeds the weekly capacity, carried into the following weeks of each plant and unit
    with any known capacity. Unused capacity isn't saved; an unknown one counts as 0.

    The backlog equals the running sum of load less capacity, minus the lowest value of that sum so far
    (or 0), so two window functions replace a loop over the weeks. A window holds the weeks of one plant
    and unit, not its items."""
    weeks = load_and_capacity(afpo, plant_capacity).dropna(subset=["week_start"])
    plant = Window.partitionBy(*PLANT_UNIT)
    so_far = plant.orderBy("week_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = weeks.withColumn("known", F.max("capacity").over(plant).isNotNull()).where("known")
    excess = known.withColumn("capacity", F.coalesce("capacity", F.lit(0)))
    summed = excess.withColumn("total", F.sum(F.col("load") - F.col("capacity")).over(so_far))
    lowest = F.least(F.min("total").over(so_far), F.lit(0))
    return summed.select(
        *PLANT_UNIT, "week_start", F.col("load").cast("double").alias("planned_load"),
        F.col("capacity").cast("double").alias("capacity"), (F.col("total") - lowest).cast("double").alias("backlog"),
    )
