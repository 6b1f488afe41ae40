"""Learned models see one number per field, however many plants, types and systems there are."""

from __future__ import annotations

import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from erpweave.plans import learning


@pytest.mark.parametrize("label, kind", [("on_time", "binary"), ("deviation", "continuous")])
def test_features_do_not_widen_with_the_number_of_plants(spark, label, kind):
    made_up = spark.range(60).select(
        *[F.concat(F.lit(c), F.col("id").cast("string")).alias(f"{c}__cat") for c in learning.CATEGORICAL],
        *[F.col("id").cast("double").alias(c) for c in learning.NUMERIC],
        (F.col("id") % 2).cast("int").alias("on_time"), (F.col("id") / 7).alias("deviation"),
    )
    stages = learning._features(label, kind)
    unseen = made_up.limit(1).withColumn("plant__cat", F.lit("a new plant"))
    scored = Pipeline(stages=stages).fit(made_up).transform(made_up.unionByName(unseen)).select("features").collect()
    assert {r.features.size for r in scored} == {len(learning.CATEGORICAL) + len(learning.NUMERIC)} and len(scored) == 61


def test_training_runs_in_few_tasks_unless_items_are_many(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    rows = spark.range(0, 1000, numPartitions=50).persist()
    few = learning.in_few_tasks(rows)
    assert few.rdd.getNumPartitions() == cores and few.count() == 1000
    monkeypatch.setattr(learning, "ITEMS_PER_TASK", 50)
    assert learning.in_few_tasks(rows).rdd.getNumPartitions() == 20
    rows.unpersist()
