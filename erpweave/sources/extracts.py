"""Loading a folder of per-table CSV extracts, one entry named ``<PREFIX>_<TABLE>.csv`` per table.

The folder listing is a Spark ``binaryFile`` scan that selects only file paths (contents are
never read), so it works the same on local disks and distributed stores. An entry may be a single
CSV file or a folder of CSV part files, as Spark writes them. Each table is then read on its own,
so different column orders in different files never mix.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpweave.sources.files import read_text_extract


class ExtractFolderError(ValueError):
    """The folder does not bind cleanly to tables."""


def table_name_of(entry: str) -> str | None:
    """Table bound to a folder entry: the text after the last '_' and before '.csv', in upper
    case; None for entries that are not CSV."""
    if not entry.lower().endswith(".csv"):
        return None
    stem = entry[: -len(".csv")]
    return stem.rsplit("_", 1)[-1].upper()


def list_extract_entries(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """Top-level entries of ``folder`` with the data files under each."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    root = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString().rstrip("/")
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path")
        .collect()
    )
    entries: dict[str, list[str]] = {}
    for (path,) in listing:
        top = path.removeprefix(root).lstrip("/").split("/", 1)[0]
        entries.setdefault(top, []).append(path)
    return entries


def bind_tables(entries: Iterable[str]) -> dict[str, str]:
    """Table name for each CSV entry; raises when two entries bind to one table."""
    bound: dict[str, str] = {}
    for entry in sorted(entries):
        table = table_name_of(entry)
        if table is None:
            continue
        if table in bound:
            raise ExtractFolderError(f"both {bound[table]!r} and {entry!r} bind to table {table}")
        bound[table] = entry
    return bound


def load_extract_folder(
    spark: SparkSession,
    folder: str,
    needed: Iterable[str] | None = None,
    options: Mapping[str, object] | None = None,
) -> dict[str, DataFrame]:
    """Tables of an extract folder by upper-case name, every column read as text by header.

    Entries that are not CSV are ignored. Raises ``ExtractFolderError`` when two entries bind to
    one table or a ``needed`` table is missing.
    """
    entries = list_extract_entries(spark, folder)
    bound = bind_tables(entries)
    missing = sorted({n.upper() for n in (needed or [])} - set(bound))
    if missing:
        raise ExtractFolderError(f"missing tables {missing} in {folder}")
    # part files whose headers differ are an error, not read by position
    opts = {"encoding": "UTF-8", "enforceSchema": "false", **dict(options or {})}
    return {
        table: read_text_extract(spark, sorted(entries[entry]), "csv", options=opts)
        for table, entry in bound.items()
    }


def extract_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per loaded table: name, rows read and number of columns."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count")
        )
        for name, df in sorted(tables.items())
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
