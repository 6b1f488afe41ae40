"""Material and plant identity: global-number crosswalk, identity clusters across chains of
shared numbers, distinct materials per plant, and matching of plants that are the same site."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erpweave.functions.parsing import normalize_text
from erpweave.operators.components import connected_components
from erpweave.plans import staging


def global_material_crosswalk(mara: DataFrame) -> DataFrame:
    """Per global material number of the staged master: sorted distinct local materials,
    sorted distinct clients and staged rows. Sets are built with map-side deduplication."""
    staged = staging.stage_material_master(mara).where(F.col("global_material_number").isNotNull())
    return staged.groupBy("global_material_number").agg(
        F.array_sort(F.collect_set("MATNR")).alias("local_materials"),
        F.array_sort(F.collect_set("MANDT")).alias("clients"),
        F.count(F.lit(1)).alias("rows"),
    )


def material_identity_clusters(mara: DataFrame, number_columns=("ZZMDGM", "ZZA_TEXT4")) -> DataFrame:
    """Materials linked directly or through chains of shared global or alternative global
    numbers (any client, flags ignored): cluster id (least material of the cluster) and size."""
    nodes = mara.select(F.col("MATNR").alias("node")).where(F.col("node").isNotNull())
    memberships = None
    for c in number_columns:
        m = mara.where(F.col(c).isNotNull() & F.col("MATNR").isNotNull()).select(
            F.col("MATNR").alias("node"), F.concat(F.lit(f"{c}:"), F.col(c)).alias("group")
        )
        memberships = m if memberships is None else memberships.unionByName(m)
    labels = connected_components(nodes, memberships)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, on="component").select(
        F.col("node").alias("material"), F.col("component").alias("cluster_id"), "cluster_size"
    )


def materials_per_plant_approx(marc: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per plant: exact plant-material rows and an estimate of its distinct materials
    (HyperLogLog++ with relative standard deviation ``rsd``; mergeable across tasks)."""
    return marc.groupBy(F.col("WERKS").alias("plant")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("MATNR", rsd).alias("approx_materials"),
    )


# Generic words for "plant" or "factory" that open plant names in the extracts' languages;
# they say nothing about which site is meant.
PLANT_WORDS = ("werk", "plant", "planta", "usine", "fabrik", "zakład", "stabilimento", "工場", "공장", "factory", "fábrica")


def site_key(name_column: str = "NAME1"):
    """The site part of a plant name: normalized (NFC, trimmed, single spaces, lower case) with a
    leading generic plant word removed."""
    norm = normalize_text(name_column)
    words = "|".join(PLANT_WORDS)
    stripped = F.regexp_replace(norm, f"^({words}) ", "")
    return F.when(stripped != "", stripped)


def plant_name_matching(t001w: DataFrame, max_difference: float = 0.25) -> DataFrame:
    """Pairs of plants of different clients that are the same site despite other codes or spelling.

    Both lie in the same country and city, where case and accents don't count, and their site names
    differ in at most ``max_difference`` of the longer one's letters. A plant without country, city
    or name matches nothing. Returns each pair once, the lesser client first, with ``difference``.
    Plants are a table of fixed size, and only those of one city are compared.
    """
    plants = (
        t001w.select(
            F.col("MANDT").alias("client"), F.col("WERKS").alias("plant"), F.col("NAME1").alias("name"),
            F.col("LAND1").alias("country"), F.trim("ORT01").alias("city"), site_key("NAME1").alias("site"),
        )
        .where(F.col("city") != "")
        .distinct()
    )
    one, other = plants.alias("one"), plants.alias("other")
    same_city = F.collate("one.city", "UNICODE_CI_AI") == F.collate("other.city", "UNICODE_CI_AI")
    longer = F.greatest(F.length("one.site"), F.length("other.site"))
    return (
        one.join(other, (F.col("one.country") == F.col("other.country")) & same_city & (F.col("one.client") < F.col("other.client")))
        .withColumn("difference", F.levenshtein("one.site", "other.site") / longer)
        .where(F.col("difference") <= max_difference)
        .select(
            "one.country", "one.city", "one.client", "one.plant", "one.name",
            F.col("other.client").alias("other_client"), F.col("other.plant").alias("other_plant"),
            F.col("other.name").alias("other_name"), "difference",
        )
    )
