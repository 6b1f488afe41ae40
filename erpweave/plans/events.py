"""What happened to each production order: one time line of events, and the ways orders take.

An order is a client and an order number. Every source table is reduced to distinct rows first, so
re-delivered copies add no events while equal events of different source rows all stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erpweave.functions.parsing import parse_iso_date, utc_midnight
from erpweave.plans.changes import CHANGE_KEY

# Milestones that an order has at most once, in the order in which equal times are told apart.
MILESTONES = ("created", "released", "started", "finished")


def milestone_dates(afko: DataFrame, aufk: DataFrame) -> DataFrame:
    """One row per distinct row of the order master (with its ``created`` date) and of the order headers
    (with the other milestones). Dates that aren't valid yyyy-MM-dd dates are null."""
    order = [F.col("MANDT").alias("client"), F.col("AUFNR").alias("order_number")]
    master = aufk.select(*order, parse_iso_date("ERDAT").alias("created"))
    headers = afko.select(
        *order, parse_iso_date("FTRMI").alias("released"), parse_iso_date("GSTRI").alias("started"),
        parse_iso_date("GLTRI").alias("finished"),
    )
    return master.distinct().unionByName(headers.distinct(), allowMissingColumns=True)


def _event(name: str, at: Column) -> Column:
    return F.struct(F.lit(name).alias("event"), at.alias("event_time"))


def order_event_log(afko: DataFrame, afpo: DataFrame, aufk: DataFrame, cdpos: DataFrame) -> DataFrame:
    """One row per event of an order: its milestones, every finished item and every change of its data.

    A change belongs to each order whose master row carries its object number; a change without such an
    order stays, with null client and order number. Changes of one order may be many: the join on the
    object number is left to adaptive execution, which splits a skewed one."""
    order = ("client", "order_number")
    dates = milestone_dates(afko, aufk)
    happened = F.filter(F.array(*[_event(m, utc_midnight(m)) for m in MILESTONES]), lambda e: e.event_time.isNotNull())
    milestones = dates.select(*order, F.inline(happened))

    items = afpo.select("MANDT", "AUFNR", "POSNR", utc_midnight(parse_iso_date("LTRMI")).alias("event_time")).distinct()
    finished = items.dropna(subset=["event_time"]).select(
        F.col("MANDT").alias("client"), F.col("AUFNR").alias("order_number"), F.lit("item finished").alias("event"),
        "event_time", F.col("POSNR").alias("order_item_number"),
    )

    orders = aufk.select("OBJNR", F.col("MANDT").alias("client"), F.col("AUFNR").alias("order_number")).distinct()
    changes = cdpos.select(*CHANGE_KEY, "CHANGED_AT").distinct().join(orders, "OBJNR", "left")
    changed = changes.select(
        *order, F.lit("changed").alias("event"), F.col("CHANGED_AT").alias("event_time"),
        F.concat_ws(".", "TABNAME", "FNAME").alias("detail"),
    )
    log = milestones.unionByName(finished, allowMissingColumns=True).unionByName(changed, allowMissingColumns=True)
    return log.select(*order, "event", "event_time", "order_item_number", "detail")


def order_paths(afko: DataFrame, aufk: DataFrame) -> DataFrame:
    """The ways orders take from creation to finish: the milestones of an order by date, equal dates in
    the order of ``MILESTONES``, with the number and share of orders that took the way and the exact
    median of days from first to last milestone. Orders without any milestone have no way.

    Milestones make at most 64 ways, so the total is taken over a handful of rows."""
    orders = milestone_dates(afko, aufk).groupBy("client", "order_number").agg(*[F.min(m).alias(m) for m in MILESTONES])
    steps = [F.struct(F.col(m).alias("at"), F.lit(i).alias("rank"), F.lit(m).alias("name")) for i, m in enumerate(MILESTONES)]
    taken = F.array_sort(F.filter(F.array(*steps), lambda s: s.at.isNotNull()))
    walked = orders.select(taken.alias("steps")).where(F.size("steps") > 0).select(
        F.array_join("steps.name", " > ").alias("path"),
        F.datediff(F.element_at("steps", -1).at, F.element_at("steps", 1).at).alias("days"),
    )
    paths = walked.groupBy("path").agg(F.count(F.lit(1)).alias("orders"), F.percentile("days", 0.5).alias("median_days"))
    share = F.col("orders") / F.sum("orders").over(Window.partitionBy())
    return paths.select("path", "orders", share.alias("share"), "median_days")
