"""Access to a folder of extract tables stored as Parquet, one ``<name>.parquet`` per table."""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One extract table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, names: Iterable[str]) -> dict[str, DataFrame]:
    return {n: read_table(spark, data_dir, n) for n in names}
