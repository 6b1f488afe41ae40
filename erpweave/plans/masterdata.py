"""Successive deliveries of the material master: what changed between them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MATERIAL = ("MANDT", "MATNR")


def _attributes(delivery: DataFrame, names: Sequence[str], alias: str) -> DataFrame:
    """Key columns, and all attributes as text in one struct named ``alias``."""
    present = {c.upper(): c for c in delivery.columns}
    values = [(F.col(f"`{present[n]}`") if n in present else F.lit(None)).cast("string").alias(n) for n in names]
    return delivery.select(*MATERIAL, F.struct(*values).alias(alias))


def material_master_drift(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Materials added and removed between two deliveries, and every attribute that has another value,
    with both values.

    Values are compared exactly as delivered: null equals null and differs from an empty text. Repeated
    rows count once. Both deliveries are stacked and grouped by material, so each is read and exchanged
    once and repeats are folded on the way."""
    names = sorted({c.upper() for d in (earlier, later) for c in d.columns} - set(MATERIAL))
    both = _attributes(earlier, names, "old").unionByName(_attributes(later, names, "new"), allowMissingColumns=True)
    materials = both.groupBy(*MATERIAL).agg(F.max("old").alias("old"), F.max("new").alias("new"))

    def change(kind: str, attribute: str | None = None, old=None, new=None):
        return F.struct(
            F.lit(kind).alias("change"), F.lit(attribute).cast("string").alias("attribute"),
            (F.lit(None).cast("string") if old is None else old).alias("old_value"),
            (F.lit(None).cast("string") if new is None else new).alias("new_value"),
        )

    pairs = F.array(*[change("changed", n, F.col("old")[n], F.col("new")[n]) for n in names])
    changes = (
        F.when(F.col("old").isNull(), F.array(change("added")))
        .when(F.col("new").isNull(), F.array(change("removed")))
        .otherwise(F.filter(pairs, lambda p: ~p.old_value.eqNullSafe(p.new_value)))
    )
    return materials.select(F.col("MANDT").alias("client"), F.col("MATNR").alias("material_number"), F.inline(changes))
