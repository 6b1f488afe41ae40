"""Structured Streaming jobs over arriving change documents.

Each job reads change documents as a file stream (files in arrival order), keeps its progress
in a checkpoint folder and writes to an exactly-once sink: the file sink's commit log for
append-only outputs, or, for values that change per key, an append-only keyed log where each
micro-batch commits only its own rows and readers take the newest row per key. A job stopped at any point and started again with the same checkpoint neither loses
nor doubles rows.

Exact results over rows that may arrive arbitrarily late need state for every group ever seen;
that state lives in the configured state store (RocksDB keeps it on executor disks and
checkpoints it incrementally).
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from erpweave.functions.parsing import utc_date
from erpweave.operators import merge
from erpweave.plans.changes import CHANGE_KEY


def read_stream(
    spark: SparkSession, source: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files under ``source`` (a folder or glob) as a stream, oldest files first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _run(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _finish(query: StreamingQuery, available_now: bool) -> StreamingQuery:
    if available_now:
        query.awaitTermination()
    return query


# After so many micro-batches the newest row per key is written anew, so that readers and the list of
# live folders stay bounded however long a stream runs.
COMPACT_EVERY = 100


def _log_batches(
    spark: SparkSession, target: str, keys: Sequence[str], newest_by: Sequence[str] = ("__version",),
    prepare: Callable[[DataFrame], DataFrame] | None = None, compact_every: int = COMPACT_EVERY,
) -> Callable[[DataFrame, int], None]:
    """A micro-batch handler that commits the batch's rows to the append-only keyed log at
    ``target``; only the batch's own rows are written. Readers resolve the newest row per key
    (``merge.read_latest``), so a replayed batch changes nothing."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge.append_batch(spark, prepare(batch) if prepare else batch, target, batch_id)
        if batch_id % compact_every == compact_every - 1:
            merge.compact_log(spark, target, keys, newest_by)

    return handle


def dedupe_changes(stream: DataFrame) -> DataFrame:
    """Keep the first copy of every change-document row, however late it comes. Copies agree in
    all columns, so the key columns decide."""
    return stream.dropDuplicates(list(CHANGE_KEY))


def change_dedup_stream(
    spark: SparkSession, source: str, schema: StructType, output: str, checkpoint: str,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append each distinct change-document row once to the Parquet table at ``output``."""
    kept = dedupe_changes(read_stream(spark, source, schema, max_files_per_trigger))
    writer = kept.writeStream.format("parquet").outputMode("append").option("path", output)
    return _finish(_run(writer, checkpoint, available_now), available_now)


def order_changes_stream(
    spark: SparkSession, source: str, schema: StructType, target: str, checkpoint: str,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Distinct change documents counted per changed table and field with the latest change
    time; each micro-batch upserts the groups it changed into the keyed ``target``."""
    counts = (
        dedupe_changes(read_stream(spark, source, schema, max_files_per_trigger))
        .groupBy("TABNAME", "FNAME")
        .agg(F.count(F.lit(1)).alias("changes"), F.max("CHANGED_AT").alias("last_change_at"))
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(_log_batches(spark, target, ("TABNAME", "FNAME")))
    return _finish(_run(writer, checkpoint, available_now), available_now)


def changes_daily_stream(
    spark: SparkSession, source: str, schema: StructType, target: str, checkpoint: str,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Change documents per UTC day, changed table and object, every row counted in its own day
    however late it arrives. Each micro-batch upserts the (day, table, object) counts it
    changed; ``daily_counts`` rolls them up to rows and distinct objects per day and table."""
    counts = (
        read_stream(spark, source, schema, max_files_per_trigger)
        .groupBy(utc_date("CHANGED_AT").alias("day"), "TABNAME", "OBJNR")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(_log_batches(spark, target, ("day", "TABNAME", "OBJNR")))
    return _finish(_run(writer, checkpoint, available_now), available_now)


def daily_counts(per_object: DataFrame) -> DataFrame:
    """Rows and distinct objects per day and changed table from the per-object counts."""
    return per_object.groupBy("day", "TABNAME").agg(
        F.sum("rows").cast("long").alias("rows"), F.count(F.lit(1)).alias("objects")
    )


HOUR_KEY = ("hour_start", "TABNAME")


@contextmanager
def small_state(spark: SparkSession) -> Iterator[None]:
    """A stream started here keeps its state in one partition per core at most. Every partition writes
    files in every micro-batch, which for a few groups takes far longer than counting. A stream that
    goes on from a checkpoint keeps the number it began with."""
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(min(int(before), spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def _hourly(changes: DataFrame) -> DataFrame:
    """Change rows per hour and changed table; rows without a change time belong to no hour."""
    return changes.groupBy(F.window("CHANGED_AT", "1 hour"), "TABNAME").agg(F.count(F.lit(1)).alias("changes")).select(
        F.col("window.start").alias("hour_start"), F.col("window.end").alias("hour_end"), "TABNAME", "changes"
    )


def changes_late_dropped(
    spark: SparkSession, source: str, schema: StructType, target: str, checkpoint: str,
    lateness: str = "1 day", available_now: bool = True, max_files_per_trigger: int | None = 1,
) -> StreamingQuery:
    """Hourly change counts per changed table under an event-time watermark of ``lateness``.

    A row whose hour already lies behind the watermark when it arrives is discarded. Each
    micro-batch upserts the hours it changed into the keyed ``target``, so hours that may still
    grow are there too; ``hourly_arrivals`` tells them apart and counts the discarded rows."""
    counts = _hourly(read_stream(spark, source, schema, max_files_per_trigger).withWatermark("CHANGED_AT", lateness))
    writer = counts.writeStream.outputMode("update").foreachBatch(_log_batches(spark, target, HOUR_KEY))
    with small_state(spark):  # only hours that the watermark hasn't passed are kept
        query = _run(writer, checkpoint, available_now)
    return _finish(query, available_now)


def hourly_arrivals(arrived: DataFrame, counted: DataFrame | None, lateness: str = "1 day") -> DataFrame:
    """Per hour and changed table the ``changes`` that the stream counted, the rows it ``discarded``
    as too late, and whether the hour is still ``open``, that is, not yet behind the watermark.

    ``arrived`` holds the change rows delivered so far and ``counted`` the stream's current counts.
    Compare them when the stream has read all deliveries: rows it hasn't read look discarded."""
    everything = _hourly(arrived).withColumnRenamed("changes", "arrived").withColumn("changes", F.lit(0).cast("long"))
    if counted is not None:
        everything = everything.unionByName(counted.select("hour_start", "hour_end", "TABNAME", "changes", F.lit(0).cast("long").alias("arrived")))
    watermark = arrived.agg((F.max("CHANGED_AT") - F.expr(f"INTERVAL {lateness}")).alias("watermark"))
    hours = everything.groupBy("hour_start", "hour_end", "TABNAME").agg(
        F.sum("changes").alias("changes"), (F.sum("arrived") - F.sum("changes")).alias("discarded")
    )
    return hours.withColumn("open", F.col("hour_end") > watermark.scalar())


# Key of the latest-value table: one row per changed field of a changed row of an order.
FIELD_KEY = ("OBJNR", "TABNAME", "TABKEY", "FNAME")
FIELD_ORDER = ("CHANGED_AT", "CHANGENR")


def _newest_per_field(rows: DataFrame) -> DataFrame:
    newest = F.max(F.struct("CHANGED_AT", "CHANGENR", "CHNGIND", "VALUE_NEW")).alias("v")
    return rows.groupBy(*FIELD_KEY).agg(newest).select(
        *FIELD_KEY, "v.CHANGENR", "v.CHNGIND", "v.VALUE_NEW", "v.CHANGED_AT"
    )


def latest_field_values(
    spark: SparkSession, source: str, schema: StructType, target: str, checkpoint: str,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """The latest change of every changed field, by change time then change number.

    Each micro-batch commits its newest change per key to the keyed log; ``latest_values``
    resolves the newest per key over all batches by change time and number, so a late, older
    row never replaces a newer one and a replayed batch changes nothing. No state is kept in
    the stream and no earlier batch is rewritten."""
    stream = read_stream(spark, source, schema, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(_log_batches(spark, target, FIELD_KEY, FIELD_ORDER, _newest_per_field))
    return _finish(_run(writer, checkpoint, available_now), available_now)


def latest_values(spark: SparkSession, target: str) -> DataFrame | None:
    """The latest-value table: newest change per field over every committed batch."""
    latest = merge.read_latest(spark, target, FIELD_KEY, newest_by=FIELD_ORDER)
    if latest is None:
        return None
    return latest.select(*FIELD_KEY, "CHANGENR", "CHNGIND", "VALUE_NEW", "CHANGED_AT")


def current_counts(spark: SparkSession, target: str, keys: Sequence[str]) -> DataFrame | None:
    """Current value of every group an update-mode aggregate has emitted: its newest row."""
    return merge.read_latest(spark, target, keys)


def stream_folders(root: str) -> tuple[str, str]:
    """(output, checkpoint) folders of one streaming job under ``root``."""
    return os.path.join(root, "output"), os.path.join(root, "checkpoint")
