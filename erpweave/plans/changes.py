"""Change-document analytics: reschedules, bursts of activity, user activity and the planned
finish date in force when an item finished.

Change documents arrive with exact re-deliveries; every analysis here first keeps one copy of
each document row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erpweave.functions.parsing import SECONDS_PER_DAY, utc_date, utc_month

# Columns that identify one change-document row; rows equal on them are copies.
CHANGE_KEY = ("OBJECTCLAS", "OBJNR", "CHANGENR", "TABNAME", "TABKEY", "FNAME", "CHNGIND")

# Fields that carry the basic and actual dates of an order.
DATE_FIELDS = ("GLTRP", "GSTRP", "LTRMI")


def distinct_changes(cdpos: DataFrame) -> DataFrame:
    """One copy of every change-document row (exact re-deliveries removed)."""
    return cdpos.dropDuplicates()


def basic_finish_changes(cdpos: DataFrame) -> DataFrame:
    """Distinct changes of the order header's basic finish date (table AFKO, field GLTRP)."""
    return distinct_changes(cdpos.where((F.col("TABNAME") == "AFKO") & (F.col("FNAME") == "GLTRP")))


def _latest(value: str) -> Column:
    """Value of the change with the greatest CHANGED_AT, ties to the greatest CHANGENR."""
    return F.max_by(F.col(value), F.struct("CHANGED_AT", "CHANGENR"))


def order_reschedule_count(cdpos: DataFrame) -> DataFrame:
    """Per order object: how often its basic finish date changed, first and last change time,
    and the latest new value."""
    return (
        basic_finish_changes(cdpos)
        .groupBy("OBJNR")
        .agg(
            F.count(F.lit(1)).alias("reschedules"),
            F.min("CHANGED_AT").alias("first_change_at"),
            F.max("CHANGED_AT").alias("last_change_at"),
            _latest("VALUE_NEW").alias("last_value"),
        )
    )


def user_change_activity(cdpos: DataFrame) -> DataFrame:
    """Per user and UTC month: changes, distinct orders touched and changes of date fields."""
    return (
        distinct_changes(cdpos)
        .groupBy("USERNAME", utc_month("CHANGED_AT").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("changes"),
            F.count_distinct("OBJNR").alias("orders"),
            F.count_if(F.col("FNAME").isin(*DATE_FIELDS)).alias("date_changes"),
        )
    )


def sessionize(events: DataFrame, key: str, ts: str, gap_seconds: int) -> DataFrame:
    """Assign each event its burst: a new burst of a ``key`` starts at its first event and at
    every event more than ``gap_seconds`` after the preceding one. Events of equal time share a
    burst whatever their order, as the frame goes by time. Adds ``burst_start``, the time of the
    burst's first event."""
    in_time = Window.partitionBy(key).orderBy(ts)
    previous = F.lag(ts).over(in_time)
    gap = F.unix_micros(F.col(ts)) - F.unix_micros(previous)
    starts = events.withColumn("__start", F.when(previous.isNull() | (gap > gap_seconds * 1_000_000), F.col(ts)))
    so_far = in_time.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return starts.withColumn("burst_start", F.max("__start").over(so_far)).drop("__start")


def change_bursts(cdpos: DataFrame, gap_seconds: int = SECONDS_PER_DAY) -> DataFrame:
    """Each order's distinct changes grouped into bursts separated by quiet gaps of more than
    a day: start, end, changes and distinct (table, field) pairs per burst."""
    events = distinct_changes(cdpos).select("OBJNR", "CHANGED_AT", "TABNAME", "FNAME")
    bursts = sessionize(events, "OBJNR", "CHANGED_AT", gap_seconds)
    return bursts.groupBy("OBJNR", "burst_start").agg(
        F.max("CHANGED_AT").alias("burst_end"),
        F.count(F.lit(1)).alias("changes"),
        F.count_distinct("TABNAME", "FNAME").alias("fields"),
    )


def finish_date_as_of_completion(product: DataFrame, cdpos: DataFrame) -> DataFrame:
    """For each finished product row with an object number: the basic finish date in force when
    the item finished, i.e. the newest basic-finish change dated (UTC) on or before the finish
    date, ties to the greatest change number; null when there is none.

    Changes are first reduced to the last one per object and UTC day (a grouped aggregate,
    combined on the map side). Each of them is in force until the day before the next, so every
    product row meets at most one of these spans.
    """
    finished = product.where(
        F.col("order_finish_timestamp").isNotNull() & F.col("object_number").isNotNull()
    ).withColumn("finish_date", utc_date("order_finish_timestamp"))
    in_force = (
        basic_finish_changes(cdpos.where(F.col("CHANGED_AT").isNotNull()))
        .groupBy(F.col("OBJNR").alias("object_number"), utc_date("CHANGED_AT").alias("from_date"))
        .agg(_latest("VALUE_NEW").alias("planned_finish_at_completion"))
        .withColumn("until_date", F.lead("from_date").over(Window.partitionBy("object_number").orderBy("from_date")))
    )
    matches = (
        (finished["object_number"] == in_force["object_number"])
        & (F.col("finish_date") >= F.col("from_date"))
        & (F.col("until_date").isNull() | (F.col("finish_date") < F.col("until_date")))
    )
    return finished.join(in_force, matches, "left").select(
        "primary_key_inter", "order_number", "order_item_number", "finish_date", "planned_finish_at_completion"
    )


def reschedule_impact_on_otd(product: DataFrame, cdpos: DataFrame) -> DataFrame:
    """On-time rate of delivered items whose order's basic finish date was changed at least once,
    against items of orders never rescheduled. The rescheduled objects are a distinct key set,
    so the lookup is a join on distinct keys, not on change rows."""
    rescheduled = basic_finish_changes(cdpos).select(F.col("OBJNR").alias("object_number")).distinct()
    marked = product.where(F.col("on_time_flag").isNotNull()).join(
        rescheduled.withColumn("__hit", F.lit(True)), on="object_number", how="left"
    )
    return (
        marked.groupBy(F.coalesce(F.col("__hit"), F.lit(False)).alias("rescheduled"))
        .agg(F.count(F.lit(1)).alias("items"), F.count_if(F.col("on_time_flag") == "1").alias("on_time"))
        .withColumn("on_time_rate", F.col("on_time") / F.col("items"))
    )
