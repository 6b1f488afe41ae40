"""On-time-delivery reports over the process-order product.

All reports are grouped aggregates or windows over product rows (repeats counted). Grouped
aggregates combine partially on the map side, so a plant or material holding a large share of
the rows is pre-aggregated in every task before anything is exchanged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erpweave.functions.parsing import normalize_text, parse_decimal, parse_iso_date, utc_date, utc_month
from erpweave.functions.rules import LATE_BUCKETS, MAKE_TO_ORDER


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def delivered(product: DataFrame) -> DataFrame:
    """Product rows whose on-time flag is known."""
    return product.where(F.col("on_time_flag").isNotNull())


def otd_by_plant_month(product: DataFrame) -> DataFrame:
    """On-time rate per plant and UTC month of actual finish, over delivered rows."""
    return (
        delivered(product)
        .groupBy("plant", utc_month("order_finish_timestamp").alias("finish_month"))
        .agg(F.count(F.lit(1)).alias("items"), _count_if(F.col("on_time_flag") == "1").alias("on_time"))
        .withColumn("on_time_rate", F.col("on_time") / F.col("items"))
    )


# Output column per late-delivery bucket, in bucket order.
BUCKET_COLUMNS = dict(zip(LATE_BUCKETS, ("on_time", "slightly_late", "moderately_late", "severely_late")))


def late_bucket_by_plant(product: DataFrame) -> DataFrame:
    """Rows per plant in each late-delivery bucket, one column per bucket (absent buckets 0)."""
    return product.groupBy("plant").agg(
        *[_count_if(F.col("late_delivery_bucket") == b).alias(c) for b, c in BUCKET_COLUMNS.items()]
    )


def otd_rollup(product: DataFrame) -> DataFrame:
    """Delivered and on-time counts rolled up from (system, plant, order type) to (system,
    plant), system and the grand total. ``level`` is the number of grouped columns; a column
    not grouped at a level is null, while a null value inside a grouped column is its own group."""
    keys = ["source_system_erp", "plant", "order_type"]
    rolled = (
        delivered(product)
        .rollup(*keys)
        .agg(
            F.grouping_id(*keys).alias("__gid"),
            F.count(F.lit(1)).alias("items"),
            _count_if(F.col("on_time_flag") == "1").alias("on_time"),
        )
    )
    # grouping_id has one bit per column, set when the column is rolled up
    level = F.lit(3) - F.bit_count(F.col("__gid")).cast("int")
    return rolled.select(level.alias("level"), *keys, "items", "on_time")


def _month_index(month: Column) -> Column:
    return F.year(month) * 12 + F.month(month)


def otd_rolling_plant(product: DataFrame, months: int = 3) -> DataFrame:
    """Per plant and finish month with deliveries: delivered and on-time rows of that month and
    the ``months - 1`` calendar months before it, and their rate."""
    monthly = (
        delivered(product)
        .where(F.col("plant").isNotNull())
        .groupBy("plant", utc_month("order_finish_timestamp").alias("finish_month"))
        .agg(F.count(F.lit(1)).alias("items"), _count_if(F.col("on_time_flag") == "1").alias("on_time"))
    )
    w = Window.partitionBy("plant").orderBy(_month_index(F.col("finish_month"))).rangeBetween(-(months - 1), 0)
    return monthly.select(
        "plant",
        "finish_month",
        F.sum("items").over(w).alias("items_3m"),
        F.sum("on_time").over(w).alias("on_time_3m"),
    ).withColumn("on_time_rate_3m", F.col("on_time_3m") / F.col("items_3m"))


def plant_otd_rank(product: DataFrame) -> DataFrame:
    """Plants ranked by on-time rate within each finish month (dense rank, best first)."""
    monthly = (
        delivered(product)
        .where(F.col("plant").isNotNull())
        .groupBy(utc_month("order_finish_timestamp").alias("finish_month"), "plant")
        .agg(F.count(F.lit(1)).alias("items"), _count_if(F.col("on_time_flag") == "1").alias("on_time"))
        .withColumn("on_time_rate", F.col("on_time") / F.col("items"))
    )
    w = Window.partitionBy("finish_month").orderBy(F.col("on_time_rate").desc())
    return monthly.select(
        "finish_month", "plant", "items", "on_time_rate", F.dense_rank().over(w).cast("int").alias("rank_in_month")
    )


def top_late_orders(product: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` latest-finishing items of each plant by days late against the original planned
    finish; distinct (plant, order, item, deviation) tuples, ties by order and item number."""
    items = (
        product.where(F.col("plant").isNotNull() & F.col("actual_on_time_deviation").isNotNull())
        .select("plant", "order_number", "order_item_number", "actual_on_time_deviation")
        .distinct()
        .withColumn("days_late", (-F.col("actual_on_time_deviation")).cast("long"))
    )
    w = Window.partitionBy("plant").orderBy(
        F.col("days_late").desc(), F.col("order_number").asc_nulls_last(), F.col("order_item_number").asc_nulls_last()
    )
    ranked = items.withColumn("rank_in_plant", F.row_number().over(w).cast("int")).where(F.col("rank_in_plant") <= k)
    return ranked.select("plant", "rank_in_plant", "order_number", "order_item_number", "days_late")


def mto_share_by_plant(product: DataFrame) -> DataFrame:
    """Share of make-to-order items per plant, over rows that carry an item."""
    return (
        product.where(F.col("order_item_number").isNotNull())
        .groupBy("plant")
        .agg(F.count(F.lit(1)).alias("items"), _count_if(F.col("mto_vs_mts_flag") == MAKE_TO_ORDER).alias("mto_items"))
        .withColumn("mto_share", F.col("mto_items") / F.col("items"))
    )


def deviation_quantiles_approx(product: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of the on-time deviation per plant.

    ``percentile_approx`` keeps a bounded sketch per plant and merges sketches across tasks;
    with ``accuracy`` 10000 the rank error is at most 0.01% of the plant's values, and each
    result is one of the plant's own values.
    """
    return (
        product.where(F.col("plant").isNotNull() & F.col("actual_on_time_deviation").isNotNull())
        .groupBy("plant")
        .agg(
            F.count(F.lit(1)).alias("values"),
            F.percentile_approx("actual_on_time_deviation", 0.5, accuracy).alias("p50"),
            F.percentile_approx("actual_on_time_deviation", 0.9, accuracy).alias("p90"),
        )
    )


def lead_time_by_order_type(product: DataFrame) -> DataFrame:
    """Days from actual start to actual finish per order type: count, min, exact lower median,
    max and mean. The median is exact: a count per distinct day value, aggregated partially."""
    lead = product.where(
        F.col("order_start_timestamp").isNotNull() & F.col("order_finish_timestamp").isNotNull()
    ).select(
        "order_type",
        F.datediff(utc_date("order_finish_timestamp"), utc_date("order_start_timestamp")).alias("lead_days"),
    )
    return lead.groupBy("order_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("lead_days").cast("int").alias("min_days"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY lead_days)").cast("int").alias("median_days"),
        F.max("lead_days").cast("int").alias("max_days"),
        F.avg("lead_days").alias("avg_days"),
    )


def otd_by_material_type(product: DataFrame) -> DataFrame:
    """On-time rate and mean deviation per material type, over delivered rows."""
    return (
        delivered(product)
        .groupBy("material_type")
        .agg(
            F.count(F.lit(1)).alias("items"),
            _count_if(F.col("on_time_flag") == "1").alias("on_time"),
            F.avg("actual_on_time_deviation").alias("avg_deviation"),
        )
        .withColumn("on_time_rate", F.col("on_time") / F.col("items"))
        .select("material_type", "items", "on_time", "on_time_rate", "avg_deviation")
    )


def sales_order_fulfilment(product: DataFrame) -> DataFrame:
    """On-time fulfilment of make-to-order production per customer sales order."""
    return (
        product.where(F.col("sales_order_number").isNotNull())
        .groupBy("sales_order_number")
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.count("on_time_flag").alias("delivered"),
            _count_if(F.col("on_time_flag") == "1").alias("on_time"),
            F.max("order_finish_timestamp").alias("last_finish"),
        )
        .withColumn(
            "all_on_time", (F.col("delivered") == F.col("items")) & (F.col("on_time") == F.col("delivered"))
        )
        .select("sales_order_number", "items", "delivered", "on_time", "all_on_time", "last_finish")
    )


def project_order_summary(product: DataFrame) -> DataFrame:
    """Orders, items and on-time items per project; project texts that differ only in case,
    padding, inner spacing or Unicode composition fall in one project. Items are counted per text
    as written and order first, so a text is normalized once per order and not once per item."""
    written = (
        product.where(F.col("project_text").rlike(r"(?U)\S"))
        .groupBy("project_text", "order_number")
        .agg(
            F.count("order_item_number").alias("items"),
            _count_if(F.col("on_time_flag") == "1").alias("on_time"),
        )
    )
    return (
        written.groupBy(normalize_text("project_text").alias("project"))
        .agg(
            F.count_distinct("order_number").alias("orders"),
            F.sum("items").alias("items"),
            F.sum("on_time").alias("on_time"),
        )
    )


def open_orders_as_of(product: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Open items per plant as of ``as_of``: items without actual finish created on or before
    that date, with the oldest creation date and its age in days."""
    ref = F.lit(str(as_of)).cast("date")
    return (
        product.where(
            F.col("order_item_number").isNotNull()
            & F.col("order_finish_timestamp").isNull()
            & (F.col("creation_date") <= ref)
        )
        .groupBy("plant")
        .agg(
            F.count(F.lit(1)).alias("open_items"),
            F.count_distinct("order_number").alias("open_orders"),
            F.min("creation_date").alias("oldest_creation"),
        )
        .withColumn("max_age_days", F.datediff(ref, F.col("oldest_creation")).cast("int"))
    )


def order_start_month_volume(product: DataFrame) -> DataFrame:
    """Rows, orders and make-to-order rows per plant and start month."""
    return product.groupBy("plant", "start_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("order_number").alias("orders"),
        _count_if(F.col("mto_vs_mts_flag") == MAKE_TO_ORDER).alias("mto_rows"),
    )


def key_collision_check(product: DataFrame) -> DataFrame:
    """Derived item keys that stand for more than one (order, item, plant) combination,
    because null parts are skipped and separators are not escaped. Null parts count as values."""
    parts = F.struct("order_number", "order_item_number", "plant")
    return (
        product.groupBy("primary_key_intra")
        .agg(F.count_distinct(parts).alias("combinations"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("combinations") > 1)
    )


# Age buckets of open items, as (label, lowest age in days, highest age in days or None).
AGE_BUCKETS = (
    ("age_0_30", 0, 30),
    ("age_31_90", 31, 90),
    ("age_91_180", 91, 180),
    ("age_181_365", 181, 365),
    ("age_over_365", 366, None),
)


def open_items_aging(product: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Open items per plant by age since creation as of ``as_of``, one column per age bucket,
    plus items whose creation date is unknown; items created after ``as_of`` are not open yet."""
    ref = F.lit(str(as_of)).cast("date")
    open_rows = product.where(F.col("order_item_number").isNotNull() & F.col("order_finish_timestamp").isNull())
    age = F.datediff(ref, F.col("creation_date"))
    open_rows = open_rows.where(F.col("creation_date").isNull() | (age >= 0))
    cols = []
    for label, low, high in AGE_BUCKETS:
        cond = age >= low if high is None else age.between(low, high)
        cols.append(_count_if(cond).alias(label))
    return open_rows.groupBy("plant").agg(
        F.count(F.lit(1)).alias("open_items"), *cols, _count_if(F.col("creation_date").isNull()).alias("age_unknown")
    )


def plant_weekly_load(afpo: DataFrame) -> DataFrame:
    """Planned and received quantity per plant, unit and week (Monday) of planned finish, over
    distinct order items (client, order, item); quantities that are not plain decimal numbers
    count as missing."""
    items = afpo.dropDuplicates(["MANDT", "AUFNR", "POSNR"])
    week = F.date_trunc("week", parse_iso_date("DGLTP")).cast("date")
    return items.groupBy(F.col("DWERK").alias("plant"), F.col("MEINS").alias("unit"), week.alias("week_start")).agg(
        F.count(F.lit(1)).alias("items"),
        F.sum(parse_decimal("PSMNG")).alias("planned_qty"),
        F.sum(parse_decimal("WEMNG")).alias("received_qty"),
    )
