"""Dealing documents to shards by jump consistent hashing, and writing the shards as files."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def jump_shard(key: Column, shards: int) -> Column:
    """Shard of a key, from 0 to ``shards`` - 1, by jump consistent hashing.

    The key alone fixes a sequence of pseudo-random jumps through growing shard numbers; the
    shard is the last one reached below ``shards``. With one more shard, a key therefore either
    stays or moves to the new one. No ring or table is kept. Each jump goes at least one shard
    further, so ``shards`` steps always suffice. A null key is a key like any other.
    """
    jumped = lambda state, step: F.floor(
        (state["next"] + 1) * (F.lit(float(1 << 31)) / (F.shiftrightunsigned(F.xxhash64(key, step), 33) + 1))
    )
    last = F.aggregate(
        F.sequence(F.lit(1), F.lit(shards)),
        F.struct(F.lit(-1).cast("long").alias("at"), F.lit(0).cast("long").alias("next")),
        lambda state, step: F.when(state["next"] >= shards, state).otherwise(
            F.struct(state["next"].alias("at"), jumped(state, step).alias("next"))
        ),
    )
    return last["at"].cast("int")


def shard_documents(documents: DataFrame, shards: int, bytes_per_block: int = 64 << 20) -> DataFrame:
    """``doc_id`` and ``text`` with the document's ``shard`` and its ``slot`` there.

    The doc_id and the number of shards decide the shard. Slots run from 0 without gaps; a
    shard is numbered in blocks of about ``bytes_per_block`` bytes of text that are sorted separately, so
    no task holds a whole shard. Null ids share one shard; rows with one id get slots of their own
    and are spread over its blocks by their texts.
    """
    spark = documents.sparkSession
    width = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    total = documents.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    blocks = math.ceil(max(total / bytes_per_block, width) / shards)
    dealt = documents.select(
        "doc_id",
        "text",
        jump_shard(F.col("doc_id"), shards).alias("shard"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int").alias("block"),
    )
    sizes = dealt.groupBy("shard", "block").agg(F.count(F.lit(1)).alias("rows"))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "block", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first_slot"))
    inside = Window.partitionBy("shard", "block").orderBy("doc_id")
    apart = dealt.repartition(blocks * shards, "shard", "block")  # as many tasks as blocks, whatever the session's setting
    numbered = apart.withColumn("place", F.row_number().over(inside) - 1)
    return numbered.join(starts, on=["shard", "block"]).select(
        "doc_id", "text", "shard", (F.col("first_slot") + F.col("place")).alias("slot")
    )


def write_shards(documents: DataFrame, shards: int, folder: str) -> DataFrame:
    """Write every document into its shard, a folder ``shard=N`` under ``folder``, and read them back."""
    shard_documents(documents, shards).write.partitionBy("shard").parquet(folder)
    return documents.sparkSession.read.schema("doc_id long, text string, slot long, shard int").parquet(folder)


def shard_digest(sharded: DataFrame, shards: int) -> DataFrame:
    """What each shard holds, without the texts: sizes in bytes (one more for a separator) and
    checksums, with the shard that each document would have if one were appended."""
    text = F.coalesce("text", F.lit(""))
    return sharded.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"),
    )
