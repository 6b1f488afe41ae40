"""Reproducible stratified samples of product rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stratified_sample(df: DataFrame, stratum: str, k: int, seed: int) -> DataFrame:
    """At most ``k`` rows of every ``stratum`` value (null is a value): the rows with the
    smallest seeded hash of their content, ties broken on the content itself, so the same seed
    and input always give the same sample. Written as ``row_number() <= k`` so each task keeps
    only its local best ``k`` per stratum before the exchange, however large a stratum is."""
    cols = [F.col(f"`{c}`") for c in df.columns]
    w = Window.partitionBy(F.col(f"`{stratum}`")).orderBy(F.xxhash64(F.lit(seed), *cols), *[c.asc_nulls_last() for c in cols])
    return df.withColumn("__pick", F.row_number().over(w)).where(F.col("__pick") <= k).drop("__pick")
