"""Keep the published local-material product up to date without rebuilding it.

The product is a keyed log (``erpweave.operators.merge``): one complete batch when it is published, and
one batch of changed rows per refresh, each committed in one step, so readers see the old or the new
product and never a mix. Beside it lies a ledger of the material master that the product was built
from, as counted rows: every delivery adds its differences with a sign, so the sum over the ledger is
the last delivery, and comparing a new one with it reads both once.

The ledger is committed after the product, under the same version. Where a stop left them apart, it no
longer tells what the product was built from, and the next refresh builds the whole product.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpweave.operators import merge
from erpweave.plans import material, staging
from erpweave.schema import PRODUCT_SCHEMA
from erpweave.session import shared_folder


def _places(target: str) -> tuple[str, str]:
    return os.path.join(target, "product"), os.path.join(target, "master")


def _counted(master: DataFrame) -> DataFrame:
    """Distinct rows of the valid material master with how often each occurs, which decides how many
    joined rows a product row stands for."""
    staged = staging.stage_material_master(master)
    return staged.groupBy(*staged.columns).agg(F.count(F.lit(1)).alias("copies"))


def _build(tables: Mapping[str, DataFrame], system_name: str) -> DataFrame:
    return material.local_material(*[tables[t] for t in ("marc", "mara", "mbew", "t001w", "t001k", "t001")], system_name)


def publish_local_material(
    spark: SparkSession, target: str, tables: Mapping[str, DataFrame], system_name: str = material.DEFAULT_SYSTEM
) -> None:
    """Build the whole product from the extract tables (by lower-case name) and commit it."""
    product, master = _places(target)
    version = (merge.latest_version(spark, product) or 0) + 1
    merge.append_batch(spark, _build(tables, system_name), product, version, complete=True)
    merge.append_batch(spark, _counted(tables["mara"]), master, version, complete=True)


def refresh_local_material(
    spark: SparkSession, target: str, tables: Mapping[str, DataFrame], system_name: str = material.DEFAULT_SYSTEM
) -> bool:
    """Take in a new delivery of the material master (``tables["mara"]``; the other tables as they were
    published); returns whether it changed the valid master data.

    Product rows come from plant materials, so a changed master row changes rows but never adds or
    removes a key. Only materials with other valid master rows than before are built again; a delivery
    that was taken in already changes none and commits nothing."""
    shared_folder(spark)
    product, master = _places(target)
    version = merge.latest_version(spark, product)
    if version is None or version != merge.latest_version(spark, master):
        publish_local_material(spark, target, tables, system_name)
        return True
    before = merge.read_log(spark, master).drop("__version")
    names = [c for c in before.columns if c != "copies"]
    signed = _counted(tables["mara"]).unionByName(before.withColumn("copies", -F.col("copies")))
    changes = signed.groupBy(*names).agg(F.sum("copies").alias("copies")).where("copies != 0").checkpoint()
    changed = changes.select("MATNR").distinct()
    if changes.isEmpty():
        return False
    affected = {t: tables[t].join(changed, "MATNR", "left_semi") for t in ("marc", "mara", "mbew")}
    merge.append_batch(spark, _build({**tables, **affected}, system_name), product, version + 1)
    merge.append_batch(spark, changes, master, version + 1)
    return True


def published_local_material(spark: SparkSession, target: str) -> DataFrame:
    """The product as last published or refreshed."""
    return merge.read_latest(spark, _places(target)[0], material.MATERIAL_KEY).select(*PRODUCT_SCHEMA.fieldNames())
