"""Runnable jobs: each takes a Spark session and a folder of extract tables (one
``<table>.parquet`` per table) and returns the lazy result of one named job.

The jobs fix the business parameters the products are published with: the system label
``ERP1`` and the reporting date 2024-12-15 for order start months.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from erpweave.operators import conform, merge
from erpweave.operators.setops import multiset_difference, union_by_name
from erpweave.plans import (
    capacity,
    changes,
    delivery,
    events,
    identity,
    landscape,
    learning,
    masterdata,
    material,
    orders,
    quality,
    refresh,
    sampling,
    staging,
    unified,
    valuation,
)
from erpweave.schema import EXTRACT_TABLES, MATERIAL_TABLES, ORDER_TABLES, PRODUCT_SCHEMA, VALUATION_SCHEMA
from erpweave.session import new_work_folder
from erpweave.sources import files, publications, sinks
from erpweave.sources.tables import read_table, read_tables, table_path
from erpweave.streaming import changes as stream_changes
from erpweave.streaming import orders as stream_orders

SYSTEM_LABEL = "ERP1"
REPORTING_DATE = dt.date(2024, 12, 15)


# ------------------------------------------------------------------ products


def local_material_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The local-material product: one row per system, material and plant."""
    t = read_tables(spark, data_dir, MATERIAL_TABLES)
    return material.local_material(t["marc"], t["mara"], t["mbew"], t["t001w"], t["t001k"], t["t001"], SYSTEM_LABEL)


def local_material_alt_global_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The local-material product with the alternative global number and repeated plant rows counted once."""
    t = read_tables(spark, data_dir, MATERIAL_TABLES)
    return material.local_material(
        t["marc"], t["mara"], t["mbew"], t["t001w"], t["t001k"], t["t001"], SYSTEM_LABEL,
        global_number_column="ZZA_TEXT4", drop_repeated_plant_rows=True,
    )


def process_order_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The process-order product: one row per order item with on-time measures."""
    t = read_tables(spark, data_dir, ORDER_TABLES)
    return orders.process_order(t["afko"], t["afpo"], t["aufk"], t["mara"], SYSTEM_LABEL, REPORTING_DATE)


def union_systems_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both products stacked by column name into the shared schema, duplicates kept."""
    return union_by_name(
        [local_material_job(spark, data_dir), process_order_job(spark, data_dir)], PRODUCT_SCHEMA
    )


def process_order_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process-order rows widened with every matching change document."""
    t = read_tables(spark, data_dir, ORDER_TABLES + ("cdpos",))
    return orders.process_order_changes(
        t["afko"], t["afpo"], t["aufk"], t["mara"], t["cdpos"], SYSTEM_LABEL, REPORTING_DATE
    )


def join_local_material_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plant-material rows chained to their lookups, before deduplication."""
    t = read_tables(spark, data_dir, MATERIAL_TABLES)
    staged = material.stage_material_inputs(t["marc"], t["mara"], t["mbew"], t["t001w"], t["t001k"], t["t001"])
    return material.joined_material_summary(staged)


# ------------------------------------------------------------------ staging


def stage_material_master_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid general material master rows for the material product."""
    return staging.stage_material_master(read_table(spark, data_dir, "mara"))


def stage_order_material_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid material master rows for the order product."""
    return staging.stage_order_material(read_table(spark, data_dir, "mara"))


def stage_material_valuation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One valid valuation per material and valuation area."""
    return staging.stage_material_valuation(read_table(spark, data_dir, "mbew"))


def stage_plant_material_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plant materials without a deletion flag."""
    return staging.stage_plant_material(read_table(spark, data_dir, "marc"))


def stage_plants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plants: client, plant, valuation area and name."""
    return staging.stage_plants(read_table(spark, data_dir, "t001w"))


def stage_valuation_areas_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valuation-area to company assignments."""
    return staging.stage_valuation_areas(read_table(spark, data_dir, "t001k"))


def stage_company_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company codes with their currency."""
    return staging.stage_company_codes(read_table(spark, data_dir, "t001"))


def stage_order_headers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order headers with their start month."""
    return staging.stage_order_headers(read_table(spark, data_dir, "afko"), REPORTING_DATE)


def stage_order_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order items as delivered."""
    return staging.stage_order_items(read_table(spark, data_dir, "afpo"))


def stage_order_master_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order master fields as delivered."""
    return staging.stage_order_master(read_table(spark, data_dir, "aufk"))


# ------------------------------------------------------------------ schema operators

# A valuation layout with one field (XYZ) that the valuation extract lacks.
VALUATION_WITH_EXTRA = StructType(
    list(VALUATION_SCHEMA.fields) + [StructField("XYZ", StringType(), True)]
)

# Plant fields renamed to the shared schema, in output order.
PLANT_RENAMES = {"WERKS": "plant", "MANDT": "client", "NAME1": "name_of_plant", "BWKEY": "valuation_area"}

# Order item fields renamed to the shared schema.
ORDER_ITEM_RENAMES = {
    "AUFNR": "order_number",
    "POSNR": "order_item_number",
    "DWERK": "plant",
    "MATNR": "material_number",
    "KDAUF": "sales_order_number",
    "LTRMI": "order_finish_timestamp_source",
}


def conform_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valuations conformed to the staged valuation layout plus one absent field."""
    return conform.conform_schema(read_table(spark, data_dir, "mbew"), VALUATION_WITH_EXTRA)


def rename_select_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plant fields renamed to the shared schema and selected."""
    return conform.rename_select(read_table(spark, data_dir, "t001w"), PLANT_RENAMES)


def pad_missing_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order items renamed and padded with every missing shared-schema column."""
    renamed = conform.rename_keep(read_table(spark, data_dir, "afpo"), ORDER_ITEM_RENAMES)
    return conform.pad_missing_columns(renamed, PRODUCT_SCHEMA)


# ------------------------------------------------------------------ reports over products


def _order_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return process_order_job(spark, data_dir)


def otd_by_plant_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time rate per plant and month of actual finish."""
    return delivery.otd_by_plant_month(_order_product(spark, data_dir))


def late_bucket_by_plant_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per plant in each late-delivery bucket."""
    return delivery.late_bucket_by_plant(_order_product(spark, data_dir))


def otd_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time counts rolled up from system, plant and order type to the total."""
    return delivery.otd_rollup(_order_product(spark, data_dir))


def otd_rolling_plant_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-month rolling on-time rate per plant."""
    return delivery.otd_rolling_plant(_order_product(spark, data_dir))


def plant_otd_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plants ranked by on-time rate within each finish month."""
    return delivery.plant_otd_rank(_order_product(spark, data_dir))


def top_late_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five latest-finishing items of each plant."""
    return delivery.top_late_orders(_order_product(spark, data_dir))


def mto_share_by_plant_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of make-to-order items per plant."""
    return delivery.mto_share_by_plant(_order_product(spark, data_dir))


def deviation_quantiles_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of the deviation per plant."""
    return delivery.deviation_quantiles_approx(_order_product(spark, data_dir))


def lead_time_by_order_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from actual start to actual finish per order type."""
    return delivery.lead_time_by_order_type(_order_product(spark, data_dir))


def otd_by_material_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time rate and mean deviation per material type."""
    return delivery.otd_by_material_type(_order_product(spark, data_dir))


def sales_order_fulfilment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time fulfilment per customer sales order."""
    return delivery.sales_order_fulfilment(_order_product(spark, data_dir))


def project_order_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, items and on-time items per normalized project text."""
    return delivery.project_order_summary(_order_product(spark, data_dir))


def open_orders_as_of_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open items per plant as of the reporting date, with the oldest one's age."""
    return delivery.open_orders_as_of(_order_product(spark, data_dir), REPORTING_DATE)


def order_start_month_volume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, orders and make-to-order rows per plant and start month."""
    return delivery.order_start_month_volume(_order_product(spark, data_dir))


def key_collision_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item keys that stand for more than one (order, item, plant) combination."""
    return delivery.key_collision_check(_order_product(spark, data_dir))


def finish_date_as_of_completion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The basic finish date in force when each finished item finished."""
    return changes.finish_date_as_of_completion(_order_product(spark, data_dir), read_table(spark, data_dir, "cdpos"))


def material_duplicate_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Material product keys that stood for more than one joined row."""
    lm = local_material_job(spark, data_dir)
    return lm.where(F.col("no_of_duplicates") > 1).select(
        "source_system_erp", "material_number", "plant", F.col("no_of_duplicates").cast("long")
    )


def standard_price_by_company_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard prices of plant materials per company code and currency."""
    return valuation.standard_price_by_company(local_material_job(spark, data_dir))


def price_spread_by_global_material_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-cost spread of one global material across plants and systems."""
    return valuation.price_spread_by_global_material(local_material_job(spark, data_dir))


def plant_material_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plant: product rows with a client, a price and a currency."""
    return valuation.plant_material_coverage(local_material_job(spark, data_dir))


# ------------------------------------------------------------------ reports over raw extracts


def valuation_price_outliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valuations whose moving average price strays far from the standard price."""
    return valuation.valuation_price_outliers(read_table(spark, data_dir, "mbew"))


def price_control_mismatch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valuations whose price control lacks the price it relies on."""
    return valuation.price_control_mismatch(read_table(spark, data_dir, "mbew"))


def stock_value_by_company_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valuated stock quantity and value per client and company code."""
    return valuation.stock_value_by_company(read_table(spark, data_dir, "mbew"), read_table(spark, data_dir, "t001k"))


def weight_by_material_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net-weight statistics of valid materials per material type."""
    return valuation.weight_by_material_type(read_table(spark, data_dir, "mara"))


def global_material_crosswalk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local materials and clients carrying each global material number."""
    return identity.global_material_crosswalk(read_table(spark, data_dir, "mara"))


def material_identity_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materials linked through chains of shared global numbers."""
    return identity.material_identity_clusters(read_table(spark, data_dir, "mara"))


def materials_per_plant_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct materials per plant."""
    return identity.materials_per_plant_approx(read_table(spark, data_dir, "marc"))


def plant_name_matching_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plants of different clients or codes that are the same site."""
    return identity.plant_name_matching(read_table(spark, data_dir, "t001w"))


def orphan_order_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order items whose order has no header."""
    return quality.orphan_order_items(read_table(spark, data_dir, "afpo"), read_table(spark, data_dir, "afko"))


def orders_without_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order headers without items."""
    return quality.orders_without_items(read_table(spark, data_dir, "afko"), read_table(spark, data_dir, "afpo"))


def cross_client_order_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order numbers used under more than one client."""
    return quality.cross_client_order_conflicts(read_table(spark, data_dir, "afko"))


def referential_integrity_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child rows and keys without a parent, per lookup."""
    return quality.referential_integrity_summary(read_tables(spark, data_dir, EXTRACT_TABLES))


def plant_materials_without_valuation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plant materials that cannot be valued, with the reason."""
    t = read_tables(spark, data_dir, ("marc", "t001w", "mbew"))
    return quality.plant_materials_without_valuation(t["marc"], t["t001w"], t["mbew"])


def extract_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checked and failing values per validated field; failing rows go to a quarantine table and
    the tables with failing values nulled are written beside it."""
    tables = read_tables(spark, data_dir, ("mara", "mbew", "afko", "afpo", "aufk"))
    return quality.write_validated(tables, new_work_folder(spark, "validation"))


def date_format_anomalies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of the order date fields per format kind."""
    return quality.date_format_anomalies(read_tables(spark, data_dir, ("afko", "afpo", "aufk")))


def column_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact profile of every extract column."""
    return quality.column_profile(read_tables(spark, data_dir, EXTRACT_TABLES))


def column_profile_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every extract column with approximate distinct counts."""
    return quality.column_profile(read_tables(spark, data_dir, EXTRACT_TABLES), approximate=True)


# ------------------------------------------------------------------ change documents


def order_reschedule_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes of each order's basic finish date."""
    return changes.order_reschedule_count(read_table(spark, data_dir, "cdpos"))


def change_bursts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of change activity per order."""
    return changes.change_bursts(read_table(spark, data_dir, "cdpos"))


def user_change_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly change activity per user."""
    return changes.user_change_activity(read_table(spark, data_dir, "cdpos"))


# ------------------------------------------------------------------ files, merges, comparisons


def read_extract_parquet_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change-document extract read as stored."""
    return files.read_file(spark, table_path(data_dir, "cdpos"), "parquet")


def write_product_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The material product published as CSV and read back with its schema."""
    folder = new_work_folder(spark, "local_material.v1.csv")
    sinks.write_csv(local_material_job(spark, data_dir), folder)
    return sinks.read_csv_product(spark, folder, PRODUCT_SCHEMA)


def extract_to_columnar_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw extracts written as columnar folders partitioned by system, counted back."""
    root = new_work_folder(spark, "columnar-extracts")
    parts = []
    for name in ("marc", "afko"):
        raw = read_table(spark, data_dir, name)
        # the folder is this run's own; overwrite is what a rerun into it would do
        folder = sinks.write_partitioned(raw, f"{root}/{name}", ["SOURCE_SYSTEM_ERP"], mode="overwrite", whole=True)
        back = sinks.read_partitioned(spark, folder, raw.schema)
        parts.append(
            back.groupBy(F.col("SOURCE_SYSTEM_ERP").alias("source_system_erp"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("table_name"), "source_system_erp", "rows")
        )
    return parts[0].unionByName(parts[1])


def local_material_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The material product merged twice into a keyed target."""
    target = new_work_folder(spark, "local-material-target")
    for _ in range(2):
        merge.merge_into(spark, local_material_job(spark, data_dir), target, material.MATERIAL_KEY)
    return merge.read_latest(spark, target, material.MATERIAL_KEY).select(*PRODUCT_SCHEMA.fieldNames())


# Business key of process-order rows in a merged target.
ORDER_ITEM_KEY = ("source_system_erp", "order_number", "order_item_number", "plant")


def process_order_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order product merged twice into a target keyed by system, order, item and plant."""
    target = new_work_folder(spark, "process-order-target")
    for _ in range(2):
        merge.merge_into(spark, process_order_job(spark, data_dir), target, ORDER_ITEM_KEY, collapse_repeats=True)
    return merge.read_latest(spark, target, ORDER_ITEM_KEY).select(*PRODUCT_SCHEMA.fieldNames())


def product_compare_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose copies differ between the order product and a run without repeated items."""
    t = read_tables(spark, data_dir, ORDER_TABLES)
    left = orders.process_order(t["afko"], t["afpo"], t["aufk"], t["mara"], SYSTEM_LABEL, REPORTING_DATE)
    right = orders.process_order(t["afko"], t["afpo"].distinct(), t["aufk"], t["mara"], SYSTEM_LABEL, REPORTING_DATE)
    return multiset_difference(left, right)


def stratified_order_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """At most 50 order items per plant, reproducibly."""
    product = _order_product(spark, data_dir).where(F.col("order_item_number").isNotNull())
    return sampling.stratified_sample(product, "plant", k=50, seed=7)


# ------------------------------------------------------------------ streams


def _stream_source(data_dir: str, name: str) -> str:
    """A file-stream source path for one table file (streams read folders or globs)."""
    return f"{data_dir.rstrip('/')}/{name}[.]parquet"


def change_dedup_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change documents streamed and kept once each."""
    output, checkpoint = stream_changes.stream_folders(new_work_folder(spark, "change-dedup"))
    schema = read_table(spark, data_dir, "cdpos").schema
    stream_changes.change_dedup_stream(spark, _stream_source(data_dir, "cdpos"), schema, output, checkpoint)
    return spark.read.schema(schema).parquet(output)


def order_changes_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change documents streamed and counted per changed table and field."""
    target, checkpoint = stream_changes.stream_folders(new_work_folder(spark, "order-changes"))
    schema = read_table(spark, data_dir, "cdpos").schema
    stream_changes.order_changes_stream(spark, _stream_source(data_dir, "cdpos"), schema, target, checkpoint)
    counts = stream_changes.current_counts(spark, target, ["TABNAME", "FNAME"])
    return counts.select("TABNAME", "FNAME", "changes", "last_change_at")


def changes_daily_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change documents streamed and counted per UTC day and changed table."""
    target, checkpoint = stream_changes.stream_folders(new_work_folder(spark, "changes-daily"))
    schema = read_table(spark, data_dir, "cdpos").schema
    stream_changes.changes_daily_stream(spark, _stream_source(data_dir, "cdpos"), schema, target, checkpoint)
    return stream_changes.daily_counts(stream_changes.current_counts(spark, target, ["day", "TABNAME", "OBJNR"]))


def latest_field_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest value of every changed field, upserted from the change stream."""
    target, checkpoint = stream_changes.stream_folders(new_work_folder(spark, "latest-field-values"))
    schema = read_table(spark, data_dir, "cdpos").schema
    stream_changes.latest_field_values(spark, _stream_source(data_dir, "cdpos"), schema, target, checkpoint)
    return stream_changes.latest_values(spark, target)


def order_items_stream_enrich_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arriving order items enriched into the order product."""
    output, checkpoint = stream_changes.stream_folders(new_work_folder(spark, "order-items-stream"))
    t = read_tables(spark, data_dir, ORDER_TABLES)
    lookups = stream_orders.store_order_lookups(t, new_work_folder(spark, "order-lookups"))
    stream_orders.order_items_stream_enrich(
        spark, _stream_source(data_dir, "afpo"), t["afpo"].schema, lookups, output, checkpoint, SYSTEM_LABEL, REPORTING_DATE
    )
    return stream_orders.enriched_items(spark, output)


# ------------------------------------------------------------------ capacity, events, master data


def plant_capacity_utilization_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned load against capacity per plant, unit and week."""
    t = read_tables(spark, data_dir, ("afpo", "plant_capacity"))
    return capacity.plant_capacity_utilization(t["afpo"], t["plant_capacity"])


def plant_backlog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load beyond capacity, carried from week to week until each plant catches up."""
    t = read_tables(spark, data_dir, ("afpo", "plant_capacity"))
    return capacity.plant_backlog(t["afpo"], t["plant_capacity"])


def order_event_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everything that happened to each production order, one row per event."""
    t = read_tables(spark, data_dir, ("afko", "afpo", "aufk", "cdpos"))
    return events.order_event_log(t["afko"], t["afpo"], t["aufk"], t["cdpos"])


def order_paths_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ways orders take from creation to finish, with their frequency and duration."""
    return events.order_paths(read_table(spark, data_dir, "afko"), read_table(spark, data_dir, "aufk"))


def material_master_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What changed between two deliveries of the material master."""
    return masterdata.material_master_drift(read_table(spark, data_dir, "mara"), read_table(spark, data_dir, "mara_next"))


def order_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open items that are overdue, lack a valid material or belong to an unknown plant."""
    t = read_tables(spark, data_dir, ORDER_TABLES + ("t001w",))
    return unified.order_alerts(t["afko"], t["afpo"], t["aufk"], t["mara"], t["t001w"], REPORTING_DATE)


def unified_order_view_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order item with the plant name, company and prices of its material at its plant."""
    return unified.unified_order_view(process_order_job(spark, data_dir), local_material_job(spark, data_dir))


def local_material_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published material product after the next delivery of the material master."""
    target = new_work_folder(spark, "local-material-published")
    tables = read_tables(spark, data_dir, MATERIAL_TABLES)
    refresh.publish_local_material(spark, target, tables, SYSTEM_LABEL)
    delivered = {**tables, "mara": read_table(spark, data_dir, "mara_next")}
    refresh.refresh_local_material(spark, target, delivered, SYSTEM_LABEL)
    return refresh.published_local_material(spark, target)


# Two systems in one set of extracts, told apart by client: the condition on their rows and their settings.
LANDSCAPE = (
    ("MANDT IS DISTINCT FROM '200'", landscape.SystemSettings("system_1")),
    ("MANDT = '200'", landscape.SystemSettings("system_2", global_number_column="ZZA_TEXT4")),
)


def publish_landscape_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both products of two systems published side by side, the first system twice, and read back. Each
    product is also written as one CSV file, or as several when it is large."""
    place = new_work_folder(spark, "landscape")
    tables = read_tables(spark, data_dir, dict.fromkeys(MATERIAL_TABLES + ORDER_TABLES))
    for condition, settings in (*LANDSCAPE, LANDSCAPE[0]):
        own = {name: table.where(condition) for name, table in tables.items()}
        landscape.publish_system(own, settings, place, REPORTING_DATE)
    for product in (landscape.LOCAL_MATERIAL, landscape.PROCESS_ORDER):
        publications.export_csv(spark, place, PRODUCT_SCHEMA, product, f"{place}/csv/{product}")
    return publications.published(spark, place, PRODUCT_SCHEMA)


# ------------------------------------------------------------------ learning


def _item_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.item_examples(_order_product(spark, data_dir), read_table(spark, data_dir, "afko"))


def late_delivery_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of finishing on time for items of the test period."""
    return learning.late_delivery_classifier(_item_examples(spark, data_dir))


def finish_deviation_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted deviation for items of the test period."""
    return learning.finish_deviation_regression(_item_examples(spark, data_dir))


def open_items_aging_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open items per plant by age since creation."""
    return delivery.open_items_aging(_order_product(spark, data_dir), REPORTING_DATE)


def plant_weekly_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned and received quantity per plant, unit and week of planned finish."""
    return delivery.plant_weekly_load(read_table(spark, data_dir, "afpo"))


def reschedule_impact_on_otd_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time rate of items of rescheduled orders against the others."""
    return changes.reschedule_impact_on_otd(_order_product(spark, data_dir), read_table(spark, data_dir, "cdpos"))
