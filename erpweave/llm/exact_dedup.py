"""Exact duplicates: documents whose texts are the same once runs of white space are made equal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalized_text(text: Column) -> Column:
    """The text with each run of ASCII white space replaced by one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def copy_groups(documents: DataFrame) -> DataFrame:
    """Which document each one is a copy of.

    Returns a row for every row of ``documents``: ``doc_id``, ``keep_id`` (the smallest doc_id
    with the same text), ``group_size`` (rows with this text), ``kept`` (doc_id equals keep_id)
    and ``text_sha256`` of the normalized text.

    Texts are grouped by a 128-bit hash together with the text itself, so two texts whose hashes
    collide stay apart. That grouping reduces on the map side: thousands of copies leave each
    task as one row. Only groups of two or more are joined back, by both digests.

    Null and empty texts are copies of each other. Rows that repeat a doc_id with the same text
    share its verdict. A group whose ids are all null has a null keep_id and is kept.
    """
    texts = documents.select("doc_id", normalized_text(F.col("text")).alias("body"))
    digests = texts.select("doc_id", F.md5("body").alias("content_hash"), F.sha2("body", 256).alias("text_sha256"))
    groups = (
        texts.withColumn("content_hash", F.md5("body"))
        .groupBy("content_hash", "body")
        .agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("content_hash", F.sha2("body", 256).alias("text_sha256"), "first_id", "copies")
    )
    keep_id = F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("first_id"))
    return digests.join(groups, on=["content_hash", "text_sha256"], how="left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("copies", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )
