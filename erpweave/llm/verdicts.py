"""Bring verdicts back to the documents they are about without moving the texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Ids of up to about 16 MB, which every task can hold.
MOST_SENT = 2_000_000


def kept_documents(docs: DataFrame, verdicts: DataFrame, most_sent: int = MOST_SENT) -> DataFrame:
    """``docs`` less those that no row of ``verdicts`` (``doc_id``, ``kept``) keeps.

    Documents without a doc_id stay, as do those without a verdict. The ids to drop are counted first: up to
    ``most_sent`` go to every task, so the texts stay in place; beyond that both sides are dealt by doc_id."""
    judged = verdicts.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("kept").alias("kept"))
    dropped = judged.where(~F.col("kept")).select("doc_id").checkpoint()
    if dropped.count() <= most_sent:
        dropped = F.broadcast(dropped)
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
