"""Keyed tables that are only ever appended to: upserts, streaming results and their readers.

A target folder holds ``deltas/<batch>/`` folders and a ``commits`` table. Writers put the rows of a
batch in a new, uniquely named folder and only then append a commit row naming it, so a run stopped
at any point leaves the previous state readable and nothing already written is rewritten. Readers
take the newest row per key over all committed batches. A complete batch holds every row of the
table; readers start from the latest one.

Nothing is ever deleted: folders from before a complete batch are no longer read and can be removed
by whoever owns the storage.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from erpweave.operators.dedup import asc_nulls_last, top_per_key

COMMITS = StructType(
    [
        StructField("version", LongType(), False),
        StructField("snapshot", StringType(), False),
        StructField("committed_at", TimestampType(), False),
    ]
)

# First letter of the folder of a batch that holds the whole table, and of one that holds changes.
COMPLETE, CHANGES = "c", "v"


def _commits(spark: SparkSession, target: str) -> DataFrame | None:
    path = os.path.join(target, "commits")
    try:
        return spark.read.schema(COMMITS).parquet(path)
    except AnalysisException:
        return None


def latest_version(spark: SparkSession, target: str) -> int | None:
    """The highest committed version, or None for an empty target."""
    commits = _commits(spark, target)
    return None if commits is None else commits.agg(F.max("version")).first()[0]


def append_batch(spark: SparkSession, rows: DataFrame, target: str, version: int, complete: bool = False) -> None:
    """Commit ``rows`` as the batch ``version``; with ``complete`` they replace everything before."""
    folder = f"{COMPLETE if complete else CHANGES}{version:012d}-{uuid.uuid4().hex[:8]}"
    rows.withColumn("__version", F.lit(version).cast("long")).write.mode("errorifexists").parquet(
        os.path.join(target, "deltas", folder)
    )
    commit = spark.createDataFrame(
        [(version, folder, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))], COMMITS
    )
    commit.coalesce(1).write.mode("append").parquet(os.path.join(target, "commits"))


def _live_folders(spark: SparkSession, target: str) -> tuple[str | None, list[str]]:
    """The latest complete batch, if any, and the batches after it. A batch committed again under the
    same version (a replayed micro-batch) holds the same rows, so one folder per version is read."""
    commits = _commits(spark, target)
    if commits is None:
        return None, []
    complete = F.col("snapshot").startswith(COMPLETE)
    base = commits.where(complete).agg(F.max(F.struct("version", "snapshot")).alias("b")).first().b
    later = commits.where(~complete & (F.col("version") > (base.version if base else -1)))
    folders = later.groupBy("version").agg(F.min("snapshot").alias("snapshot")).orderBy("version").collect()
    return (base.snapshot if base else None), [r.snapshot for r in folders]


def _read(spark: SparkSession, target: str, folders: Sequence[str]) -> DataFrame | None:
    return spark.read.parquet(*[os.path.join(target, "deltas", f) for f in folders]) if folders else None


def read_log(spark: SparkSession, target: str) -> DataFrame | None:
    """Every live committed row, with its batch in ``__version``; an append-only output reads as
    this, without the ``__version`` column."""
    base, later = _live_folders(spark, target)
    return _read(spark, target, [*([base] if base else []), *later])


def _newest(log: DataFrame, keys: Sequence[str], newest_by: Sequence[str]) -> DataFrame:
    """The greatest row per key, by a grouped ``max`` over a struct, which combines partially on the
    map side."""
    by = [c for c in newest_by if c != "__version"]
    values = [c for c in log.columns if c not in keys and c not in by and c != "__version"]
    order = by + ["__version"] + values
    best = F.max(F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)])).alias("__best")
    return log.groupBy(*keys).agg(best).select(*keys, *[F.col(f"__best.o{order.index(c)}").alias(c) for c in values + by])


def read_latest(
    spark: SparkSession, target: str, keys: Sequence[str], newest_by: Sequence[str] = ("__version",)
) -> DataFrame | None:
    """One row per key: the row greatest by ``newest_by``, then by batch, then by its values.

    Where the batch alone decides, only the batches after the latest complete one are grouped; the
    complete one is read as it is, less the keys that came again, so a large table with few changes
    isn't exchanged."""
    base, later = _live_folders(spark, target)
    if base is None or tuple(newest_by) != ("__version",):
        log = read_log(spark, target)
        return None if log is None else _newest(log, keys, newest_by)
    whole = _read(spark, target, [base]).drop("__version")
    if not later:
        return whole
    changed = _newest(_read(spark, target, later), keys, newest_by)
    again = changed.select(*[F.col(k).alias(f"__k_{k}") for k in keys])
    same_key = [whole[k].eqNullSafe(again[f"__k_{k}"]) for k in keys]
    return whole.join(again, same_key, "left_anti").unionByName(changed)


def compact_log(
    spark: SparkSession, target: str, keys: Sequence[str], newest_by: Sequence[str] = ("__version",)
) -> int | None:
    """Commit the newest row per key as a complete batch, from which later readers start. Returns
    the version it covers, or None for an empty log."""
    version = latest_version(spark, target)
    if version is not None:
        append_batch(spark, read_latest(spark, target, keys, newest_by), target, version, complete=True)
    return version


def changed_rows(incoming: DataFrame, current: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows of ``incoming`` that ``current`` lacks or holds with other values.

    Rows meet on their keys alone. ``least`` compares the other columns within the join, since a plain
    conjunction would make Spark hash and sort both tables by every column."""
    now = current.select(*[F.col(c).alias(f"__now_{c}") for c in incoming.columns])
    same = {c: incoming[c].eqNullSafe(now[f"__now_{c}"]) for c in incoming.columns}
    values = [same[c] for c in incoming.columns if c not in keys]
    same_values = [F.least(F.lit(True), *values)] if values else []
    return incoming.join(now, [same[k] for k in keys] + same_values, "left_anti")


def merge_into(
    spark: SparkSession,
    incoming: DataFrame,
    target: str,
    keys: Sequence[str],
    collapse_repeats: bool = False,
) -> int:
    """Upsert ``incoming`` into ``target`` by ``keys``; returns the committed version. Keys compare
    null-safely. Only rows that are new or differ from the current ones are written, so merging the
    same rows again adds none.

    ``incoming`` must hold at most one row per key unless ``collapse_repeats`` is set, which keeps
    the least row per key (by all other columns, ascending, nulls last).
    """
    if collapse_repeats:
        others = [c for c in incoming.columns if c not in keys]
        incoming = top_per_key(incoming, keys, asc_nulls_last(others))
    current = read_latest(spark, target, keys)
    if current is None:
        append_batch(spark, incoming, target, 1, complete=True)
        return 1
    version = latest_version(spark, target) + 1
    append_batch(spark, changed_rows(incoming, current, keys), target, version)
    return version
