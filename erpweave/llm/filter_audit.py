"""How quality filters interact: what each removes, in every order in which they could run."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import permutations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from erpweave.operators import merge

WHITE_SPACE = r"[\x20\x09-\x0D]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: The filters and their bits in a mask of failures. E, the copies, is known only across documents.
FILTERS = {"A": 1, "B": 2, "C": 4, "D": 8, "E": 16}

ROW = ["mask", "part", "good", "toxic"]
COMBINED = "text_key binary, mask int, part string, good int, toxic int, n long, first_id long"
CHANGES = "mask int, part string, good int, toxic int, n long"
#: State of one key: its texts, and the id, part and labels of each one's first row.
FIRST = "texts array<binary>, ids array<long>, parts array<string>, good array<int>, toxic array<int>"
TEXTS_PER_KEY = 256


def text_failures(text: Column) -> Column:
    """The mask of filters A to D that a text fails: under 100 words, under 80 % distinct words, over
    10 % capitals, or any of the signs ``#$%&*|``."""
    words = F.array_remove(F.split(text, WHITE_SPACE), "")
    capitals = F.length(text) - F.length(F.translate(text, CAPITALS, ""))
    failed = {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * capitals > 10 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }
    return sum((F.when(fails, FILTERS[name]).otherwise(0) for name, fails in failed.items()), F.lit(0)).cast("int")


def combine(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for the copies of a text that agree in part and labels, so that thousands of copies leave
    a task as a few rows."""
    for rows in batches:
        groups = rows.groupby(["text_key", *ROW], sort=False)["doc_id"]
        yield groups.agg(n="size", first_id="min").reset_index()


def retract(key: tuple, batches: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Changes to the counters when rows of some texts arrive.

    Every row is counted as a copy. Of each text, the one with the smallest id so far is no copy: it moves
    from the counter of copies to the other. When a smaller id arrives, the earlier one's move is taken back."""
    first = dict(zip(state.get[0], zip(*state.get[1:]))) if state.exists else {}
    changes: Counter = Counter()

    def move(mask: int, row: tuple, n: int) -> None:
        changes[mask, *row[1:]] += n
        changes[mask | FILTERS["E"], *row[1:]] -= n

    for rows in batches:
        columns = (rows[c].tolist() for c in ("text_key", "mask", "n", "first_id", "part", "good", "toxic"))
        for text, mask, n, *row in zip(*columns):
            changes[mask | FILTERS["E"], *row[1:]] += n
            before = first.get(text)
            if before is None or row[0] < before[0]:
                if before is not None:
                    move(mask, before, -1)
                move(mask, row, 1)
                first[text] = row
    state.update((list(first), *map(list, zip(*first.values()))))
    yield pd.DataFrame([(*row, n) for row, n in changes.items()], columns=[*ROW, "n"])


def count_failures(
    spark: SparkSession, source: str, labels: DataFrame, target: str, checkpoint: str, expected: int, batches: int = 4
) -> DataFrame:
    """Documents per part and mask of failed filters, with how many of them are ``good`` and ``toxic``.

    The files of ``source``, a folder or a pattern (``doc_id``, ``text``, ``lang``), are read as a stream in about ``batches``
    micro-batches, whatever their number. The state holds a few values per distinct text, under its 256-bit
    hash; about TEXTS_PER_KEY of the ``expected`` texts share a key, so that one call serves many. A run
    that goes on from a ``checkpoint`` needs the same ``expected`` number. Counters are written as changes, each micro-batch once, so a run that stopped goes on
    where it was, and files that arrive later can be added. Rows without a ``doc_id`` are left out."""
    documents = spark.read.parquet(source)
    files = math.ceil(len(documents.inputFiles()) / batches)
    stream = spark.readStream.schema(documents.schema).option("maxFilesPerTrigger", max(files, 1)).parquet(source)
    text = F.coalesce("text", F.lit(""))
    rows = stream.where(F.col("doc_id").isNotNull()).select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), text_failures(text).alias("mask"),
        F.unhex(F.sha2(text, 256)).alias("text_key"),
    )
    known = labels.groupBy("doc_id").agg(*[F.max((F.col(c) == 1).cast("int")).alias(a) for c, a in (("quality", "good"), ("toxic", "toxic"))])
    labelled = rows.join(known, "doc_id", "left").fillna(0, ["good", "toxic"])
    changes = (
        labelled.select("text_key", *ROW, "doc_id").mapInPandas(combine, COMBINED)
        .withColumn("shelf", F.pmod(F.xxhash64("text_key"), F.lit(max(1, expected // TEXTS_PER_KEY))))
        .groupBy("shelf").applyInPandasWithState(retract, CHANGES, FIRST, "update", GroupStateTimeout.NoTimeout)
    )

    def commit(batch: DataFrame, batch_id: int) -> None:
        merge.append_batch(spark, batch.groupBy("part", "mask", "good", "toxic").agg(F.sum("n").alias("n")), target, batch_id)

    query = changes.writeStream.outputMode("update").foreachBatch(commit).option("checkpointLocation", checkpoint)
    query.trigger(availableNow=True).start().awaitTermination()
    log = merge.read_log(spark, target)
    counted = spark.createDataFrame([], CHANGES) if log is None else log
    return counted.groupBy("part", "mask").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic")
    )


def interactions(failures: DataFrame) -> DataFrame:
    """What every filter does at every step of all orders of the filters, from documents per part and mask.

    Per ``part``, ``filter_order`` and ``step``: documents ``kept`` after the step, ``removed`` by it,
    ``redundant`` (failing its filter, but removed earlier), ``unique_fails`` (failing no other filter),
    ``good_lost`` and ``toxic_lost`` among the removed, and ``shapley``, the filter's removals summed over
    all orders: of the filters that a document fails, each comes first in an equal number of orders."""
    orders = F.explode(F.split(F.lit(" ".join(map("".join, permutations(FILTERS)))), " "))
    steps = failures.withColumn("filter_order", orders).select("*", F.posexplode(F.split("filter_order", "")).alias("earlier", "letter"))
    bits = lambda letters: sum((F.when(F.contains(letters, F.lit(x)), bit).otherwise(0) for x, bit in FILTERS.items()), F.lit(0))
    seen = steps.withColumns({
        "before": F.col("mask").bitwiseAND(bits(F.expr("left(filter_order, earlier)"))) > 0,
        "fails": F.col("mask").bitwiseAND(bits(F.col("letter"))) > 0,
    })
    removed = F.col("fails") & ~F.col("before")
    total = lambda condition, n="n": F.sum(F.when(condition, F.col(n)).otherwise(0)).cast("long")
    all_orders = math.factorial(len(FILTERS))
    return seen.groupBy("part", "filter_order", (F.col("earlier") + 1).alias("step")).agg(
        total(~F.col("fails") & ~F.col("before")).alias("kept"),
        total(removed).alias("removed"),
        total(F.col("fails") & F.col("before")).alias("redundant"),
        total(F.col("fails") & (F.bit_count("mask") == 1)).alias("unique_fails"),
        total(removed, "good").alias("good_lost"),
        total(removed, "toxic").alias("toxic_lost"),
        F.sum(F.when(F.col("fails"), F.col("n") * all_orders / F.bit_count("mask")).otherwise(0)).cast("long").alias("shapley"),
    )
