"""Data-quality checks on raw extracts: referential integrity, orphans, key conflicts, field
validation with quarantine, date-format classification and column profiles.

Existence checks are semi- and anti-joins on the key alone (Spark never materializes pairs for
them), and every count is a grouped aggregate with map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from erpweave.functions import rules
from erpweave.functions.parsing import INITIAL_DATE, is_decimal, parse_compact_date, parse_iso_date


def _keys(df: DataFrame, column: str) -> DataFrame:
    return df.select(F.col(column).alias("__key")).where(F.col("__key").isNotNull()).distinct()


def orphan_order_items(afpo: DataFrame, afko: DataFrame) -> DataFrame:
    """Order items whose order number has no header (any client), with their copy counts."""
    orphans = afpo.join(_keys(afko, "AUFNR"), afpo["AUFNR"] == F.col("__key"), "left_anti")
    return orphans.groupBy(
        F.col("MANDT").alias("client"), F.col("AUFNR").alias("order_number"), F.col("POSNR").alias("order_item_number")
    ).agg(F.count(F.lit(1)).alias("copies"))


def orders_without_items(afko: DataFrame, afpo: DataFrame) -> DataFrame:
    """Order headers whose order number has no item (any client), with their row counts."""
    lonely = afko.join(_keys(afpo, "AUFNR"), afko["AUFNR"] == F.col("__key"), "left_anti")
    return lonely.groupBy(F.col("MANDT").alias("client"), F.col("AUFNR").alias("order_number")).agg(
        F.count(F.lit(1)).alias("header_rows")
    )


def cross_client_order_conflicts(afko: DataFrame) -> DataFrame:
    """Order numbers that occur under two or more clients, which client-blind joins merge."""
    return (
        afko.groupBy(F.col("AUFNR").alias("order_number"))
        .agg(
            F.array_sort(F.collect_set("MANDT")).alias("clients"),
            F.count(F.lit(1)).alias("header_rows"),
        )
        .where(F.size("clients") >= 2)
    )


# Lookups the products rely on, written child -> parent as (child table, key, parent table, key).
RELATIONS = (
    ("marc", "MATNR", "mara", "MATNR"),
    ("marc", "WERKS", "t001w", "WERKS"),
    ("mbew", "BWKEY", "t001k", "BWKEY"),
    ("t001k", "BUKRS", "t001", "BUKRS"),
    ("afpo", "AUFNR", "afko", "AUFNR"),
    ("afko", "AUFNR", "aufk", "AUFNR"),
    ("afpo", "MATNR", "mara", "MATNR"),
    ("cdpos", "OBJNR", "aufk", "OBJNR"),
)


def referential_integrity_summary(tables: Mapping[str, DataFrame], relations=RELATIONS) -> DataFrame:
    """Per relation: child rows with a key, those whose key finds no parent (any client, exact
    text), and the distinct unmatched keys. Child keys are counted per key first, so the
    lookup of parent keys sees each distinct child key once."""
    parts = []
    for child, ck, parent, pk in relations:
        counts = (
            tables[child].where(F.col(ck).isNotNull()).groupBy(F.col(ck).alias("__key")).agg(F.count(F.lit(1)).alias("__n"))
        )
        found = _keys(tables[parent], pk).withColumn("__found", F.lit(True))
        parts.append(
            counts.join(found, on="__key", how="left").agg(
                F.lit(f"{child}.{ck}→{parent}.{pk}").alias("relation"),
                F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("child_rows"),
                F.coalesce(F.sum(F.when(F.col("__found").isNull(), F.col("__n"))), F.lit(0)).cast("long").alias("unmatched_rows"),
                F.count_if(F.col("__found").isNull()).cast("long").alias("unmatched_keys"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def plant_materials_without_valuation(marc: DataFrame, t001w: DataFrame, mbew: DataFrame) -> DataFrame:
    """Plant-material records that cannot be valued: the plant is unknown ('no plant'), or no
    valid valuation exists for the material in any valuation area the plant maps to ('no
    valuation'). Plants and valuations of every client count."""
    candidates = (
        marc.where(rules.deletion_flag_null("LVORM")).select("SOURCE_SYSTEM_ERP", "MATNR", "WERKS").distinct()
    )
    plant_areas = t001w.where(F.col("BWKEY").isNotNull()).select("WERKS", "BWKEY").distinct()
    known_plants = plant_areas.select("WERKS").distinct()
    valuations = (
        mbew.where(rules.deletion_flag_null("LVORM") & rules.unsplit_valuation("BWTAR"))
        .select("MATNR", "BWKEY")
        .distinct()
    )
    valued = (
        candidates.select("MATNR", "WERKS").distinct()
        .join(plant_areas, on="WERKS")
        .join(valuations, on=["MATNR", "BWKEY"], how="left_semi")
        .select("MATNR", "WERKS")
        .distinct()
    )
    no_plant = candidates.join(known_plants, on="WERKS", how="left_anti").withColumn("reason", F.lit("no plant"))
    no_valuation = (
        candidates.join(known_plants, on="WERKS", how="left_semi")
        .join(valued, on=["MATNR", "WERKS"], how="left_anti")
        .withColumn("reason", F.lit("no valuation"))
    )
    return no_plant.unionByName(no_valuation).select(
        F.col("SOURCE_SYSTEM_ERP").alias("source_system_erp"),
        F.col("MATNR").alias("material_number"),
        F.col("WERKS").alias("plant"),
        "reason",
    )


# Raw fields checked against their staging types: (table, field, rule).
NUMBER_FIELDS = (("mara", "NTGEW"), ("mbew", "VERPR"), ("mbew", "STPRS"), ("mbew", "PEINH"))
DATE_FIELDS = (
    ("afko", "GSTRP"), ("afko", "GLTRP"), ("afko", "GSTRI"),
    ("afpo", "LTRMI"), ("aufk", "ERDAT"), ("aufk", "ZZGLTRP_ORIG"),
)


def _field_checks() -> dict[str, list[tuple[str, str]]]:
    checks: dict[str, list[tuple[str, str]]] = {}
    for t, c in NUMBER_FIELDS:
        checks.setdefault(t, []).append((c, "number"))
    for t, c in DATE_FIELDS:
        checks.setdefault(t, []).append((c, "date"))
    return checks


def _is_valid(column: str, kind: str) -> Column:
    return is_decimal(column) if kind == "number" else parse_iso_date(column).isNotNull()


def _field_counts(fields: list[tuple[str, str]]) -> list[Column]:
    """Checked and failing values of each field, as aggregates over its table."""
    counts = []
    for col, kind in fields:
        counts += [
            F.count(col).alias(f"{col}__checked"),
            F.count_if(F.col(col).isNotNull() & ~_is_valid(col, kind)).alias(f"{col}__failed"),
        ]
    return counts


def extract_validation(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per checked field: non-null values checked and values failing their rule (a decimal
    number, or a valid yyyy-MM-dd date). One pass per table computes all its fields."""
    parts = []
    for table, fields in _field_checks().items():
        wide = tables[table].agg(*_field_counts(fields))
        stacked = F.stack(
            F.lit(len(fields)),
            *[e for col, _ in fields for e in (F.lit(col), F.col(f"{col}__checked"), F.col(f"{col}__failed"))],
        ).alias("column_name", "checked", "failed")
        parts.append(wide.select(F.lit(table).alias("table_name"), stacked))
    return reduce(DataFrame.unionByName, parts)


def quarantine(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every failing value: table, field, the raw value and its whole row as JSON. Each table is
    read once for all its fields."""
    parts = []
    for table, fields in _field_checks().items():
        df = tables[table]
        value = lambda col: F.struct(F.lit(col).alias("column_name"), F.col(col).cast(StringType()).alias("raw_value"))
        values = [F.when(F.col(col).isNotNull() & ~_is_valid(col, kind), value(col)) for col, kind in fields]
        failed = df.select(
            F.explode(F.array_compact(F.array(*values))).alias("value"), F.to_json(F.struct(*df.columns)).alias("row")
        )
        parts.append(failed.select(F.lit(table).alias("table_name"), "value.*", "row"))
    return reduce(DataFrame.unionByName, parts)


def validated(df: DataFrame, table: str) -> DataFrame:
    """The table with failing checked values set to null, so only valid values pass onward."""
    fields = _field_checks().get(table, [])
    return df.withColumns({c: F.when(_is_valid(c, k), F.col(c)) for c, k in fields})


def write_validated(tables: Mapping[str, DataFrame], folder: str, mode: str = "errorifexists") -> DataFrame:
    """Write what validation finds under ``folder`` and return the counts of ``extract_validation``.

    ``quarantine`` holds every failing value with its row, ``field_checks`` the counts, and
    ``validated/<table>`` each table with failing values nulled, for the jobs that come after.
    Values are counted while the validated table is written; only tables with failures are read
    once more, for the quarantine.
    """
    spark = next(iter(tables.values())).sparkSession
    checks, suspect = [], {}
    for name, df in tables.items():
        fields = _field_checks().get(name, [])
        seen = Observation()
        counted = df.observe(seen, *_field_counts(fields)) if fields else df
        validated(counted, name).write.mode(mode).parquet(f"{folder}/validated/{name}")
        if fields:
            found = seen.get
            checks += [(name, col, found[f"{col}__checked"], found[f"{col}__failed"]) for col, _ in fields]
            suspect[name] = df if any(found[f"{col}__failed"] for col, _ in fields) else df.limit(0)
    quarantine(suspect).write.mode(mode).parquet(f"{folder}/quarantine")
    counts = spark.createDataFrame(checks, "table_name string, column_name string, checked long, failed long")
    counts.coalesce(1).write.mode(mode).parquet(f"{folder}/field_checks")
    return spark.read.parquet(f"{folder}/field_checks")


# Order date fields classified by format.
ORDER_DATE_FIELDS = (
    ("afko", ("GSTRP", "GLTRP", "GSTRS", "GSTRI", "GLTRI", "FTRMI")),
    ("afpo", ("DGLTP", "LTRMI")),
    ("aufk", ("ERDAT", "ZZGLTRP_ORIG")),
)


def date_kind(c: str) -> Column:
    """'null', 'initial' (00000000), 'iso' (valid yyyy-MM-dd), 'compact' (valid yyyyMMdd) or
    'invalid'."""
    col = F.col(c)
    return (
        F.when(col.isNull(), "null")
        .when(col == INITIAL_DATE, "initial")
        .when(parse_iso_date(col).isNotNull(), "iso")
        .when(parse_compact_date(col).isNotNull(), "compact")
        .otherwise("invalid")
    )


def date_format_anomalies(tables: Mapping[str, DataFrame], fields=ORDER_DATE_FIELDS) -> DataFrame:
    """Rows per table, date field and format kind."""
    parts = []
    for table, cols in fields:
        kinds = tables[table].select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), date_kind(c).alias("kind")) for c in cols])).alias("k")
        )
        parts.append(
            kinds.groupBy(F.col("k.column_name").alias("column_name"), F.col("k.kind").alias("kind"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table_name"), "column_name", "kind", "rows")
        )
    return reduce(DataFrame.unionByName, parts)


def _column_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One (table, column, value) row per cell of every table, values as text."""
    parts = []
    for table, df in tables.items():
        cells = [F.struct(F.lit(f.name).alias("c"), F.col(f"`{f.name}`").cast("string").alias("v")) for f in df.schema.fields]
        parts.append(df.select(F.lit(table).alias("t"), F.explode(F.array(*cells)).alias("x")).select("t", "x.c", "x.v"))
    return reduce(DataFrame.unionByName, parts)


def column_profile(tables: Mapping[str, DataFrame], approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Per table and column: rows, non-null values, distinct non-null values (exact, or a
    HyperLogLog estimate with relative standard deviation ``rsd``) and, for text columns, the
    longest value in characters.

    All tables feed one stream of (table, column, value) cells. The exact profile first counts
    each distinct value per column (combined on the map side, so a value repeated in a large
    share of the rows is reduced before the exchange), then sums per column; the approximate one
    merges HyperLogLog sketches per column. The list of columns comes from the schemas, so a
    column that is entirely null still gets its row.
    """
    spark = next(iter(tables.values())).sparkSession
    cells = _column_values(tables)
    if approximate:
        stats = cells.groupBy("t", "c").agg(
            F.count(F.lit(1)).alias("__cells"),
            F.count("v").alias("non_null"),
            F.approx_count_distinct("v", rsd).alias("distinct"),
            F.max(F.char_length("v")).alias("__len"),
        )
    else:
        per_value = cells.groupBy("t", "c", "v").agg(F.count(F.lit(1)).alias("n"))
        stats = per_value.groupBy("t", "c").agg(
            F.sum("n").alias("__cells"),
            F.coalesce(F.sum(F.when(F.col("v").isNotNull(), F.col("n"))), F.lit(0)).alias("non_null"),
            F.count("v").alias("distinct"),
            F.max(F.char_length("v")).alias("__len"),
        )
    layout = spark.createDataFrame(
        [(t, f.name, isinstance(f.dataType, StringType)) for t, df in tables.items() for f in df.schema.fields],
        "t string, c string, is_text boolean",
    )
    out = (
        layout.join(stats, on=["t", "c"], how="left")
        .select(
            F.col("t").alias("table_name"),
            F.col("c").alias("column_name"),
            F.coalesce("__cells", F.lit(0)).cast("long").alias("row_count"),
            F.coalesce("non_null", F.lit(0)).cast("long").alias("non_null"),
            F.coalesce("distinct", F.lit(0)).cast("long").alias("distinct"),
            F.when(F.col("is_text"), F.col("__len")).cast("int").alias("max_length"),
        )
    )
    if approximate:
        return out.select("table_name", "column_name", "row_count", "non_null", F.col("distinct").alias("approx_distinct"))
    return out.withColumnRenamed("distinct", "distinct_values")
