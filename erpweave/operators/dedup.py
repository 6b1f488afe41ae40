"""Survivor rules: keep one row per key by a total order, and count what each key stood for.

Both operators are deterministic: ties are broken on every remaining column, so reruns and
repartitioning give the same survivor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def asc_nulls_last(cols: Sequence[str]) -> list[Column]:
    return [F.col(f"`{c}`").asc_nulls_last() for c in cols]


def top_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each ``keys`` group under ``order`` (null keys form a group).

    Written as ``row_number() == 1`` so Catalyst plans a group limit on both sides of the
    shuffle: each task keeps only its local best row per key before anything is exchanged.
    """
    w = Window.partitionBy(*[F.col(f"`{k}`") for k in keys]).orderBy(*order)
    return df.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") == 1).drop("__rank")


def collapse_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], count_column: str
) -> DataFrame:
    """One row per ``keys`` group (null keys form a group): the least row by ``order``
    ascending with nulls last, plus ``count_column``, the number of rows in the group.

    This is an aggregate, not a window: map-side partial aggregation keeps only one candidate
    and a count per key and task, so a key holding a large share of the rows never has to be
    gathered in one task.
    """
    others = [c for c in df.columns if c not in order and c not in keys and c != count_column]
    if others:
        raise ValueError(f"order must cover every non-key column; missing {others}")
    ranked = F.struct(
        *[e for i, c in enumerate(order) for e in (F.col(f"`{c}`").isNull().alias(f"n{i}"), F.col(f"`{c}`").alias(f"v{i}"))]
    )
    agg = df.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(
        F.count(F.lit(1)).cast("int").alias("__count"), F.min(ranked).alias("__best")
    )
    cols = []
    for c in df.columns:
        if c == count_column:
            cols.append(F.col("__count").alias(c))
        elif c in keys:
            cols.append(F.col(f"`{c}`"))
        else:
            cols.append(F.col(f"__best.v{list(order).index(c)}").alias(c))
    if count_column not in df.columns:
        cols.append(F.col("__count").alias(count_column))
    return agg.select(*cols)
