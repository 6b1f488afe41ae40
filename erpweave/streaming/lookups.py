"""Large lookup tables stored by key, so that a small batch reads only the parts it needs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Parts of a stored lookup: a batch of a few keys reads a few of them. Raise it with the table's size.
PARTS = 64


def _part(key: str, parts: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


def store_lookup(table: DataFrame, folder: str, key: str, parts: int = PARTS) -> str:
    """Write ``table`` into ``folder`` in ``parts`` parts by a hash of ``key``; rows without a key can't
    be looked up and are left out. Returns the folder."""
    placed = table.where(F.col(key).isNotNull()).withColumn("__part", _part(key, parts))
    placed.repartition(parts, "__part").write.partitionBy("__part").parquet(folder)
    return folder


def lookup(spark: SparkSession, folder: str, batch: DataFrame, key: str, parts: int = PARTS) -> DataFrame:
    """Rows of a stored lookup whose key occurs in ``batch``. The parts that the batch touches, at most
    ``parts`` numbers, are found first, so that only their files are listed in the scan."""
    keys = batch.select(key).where(F.col(key).isNotNull()).distinct()
    touched = [r[0] for r in keys.select(_part(key, parts)).distinct().collect()]
    stored = spark.read.parquet(folder)
    return stored.where(F.col("__part").isin(touched)).drop("__part").join(keys, key, "left_semi")
