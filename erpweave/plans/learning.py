"""Learning on-time delivery from information known before an item completes.

Training and scoring are Spark ML pipelines (encode categories by their mean label,
assemble features, gradient-boosted trees), so both scale with the cluster. Items are split in
time: training items finished before a cut-off date, test items on or after it, which is how the
model would be used on orders still open.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import SQLTransformer, StringIndexer, TargetEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erpweave.functions.parsing import parse_iso_date, utc_date

ITEM_KEY = ("order_number", "order_item_number", "plant")

# Known before completion: where, what, for whom, and the planned dates.
CATEGORICAL = ("plant", "order_type", "material_type", "mto_vs_mts_flag", "source_system_erp")
NUMERIC = (
    "net_weight", "planned_days", "lead_from_creation", "lead_from_start", "basic_vs_original",
    "planned_month", "planned_weekday", "created_month", "start_slack",
)
DEFAULT_CUTOFF = dt.date(2024, 4, 1)

# Boosting runs a few hundred short passes, so a task that holds few items costs more to start than to run.
ITEMS_PER_TASK = 500_000


def order_header_dates(afko: DataFrame) -> DataFrame:
    """Basic start and finish dates per order number (the earliest valid one over copies)."""
    return afko.groupBy(F.col("AUFNR").alias("order_number")).agg(
        F.min(parse_iso_date("GSTRP")).alias("basic_start"),
        F.min(parse_iso_date("GLTRP")).alias("basic_finish"),
    )


def item_examples(product: DataFrame, afko: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """One row per delivered item whose rows agree on the on-time flag, with its features,
    labels (flag and deviation) and whether it belongs to the training period."""
    delivered = product.where(F.col("on_time_flag").isNotNull())
    items = delivered.groupBy(*ITEM_KEY).agg(
        F.min("on_time_flag").alias("__fmin"),
        F.max("on_time_flag").alias("__fmax"),
        F.min("actual_on_time_deviation").alias("deviation"),
        F.min(utc_date("order_finish_timestamp")).alias("finish_date"),
        *[F.min(c).alias(c) for c in ("order_type", "material_type", "mto_vs_mts_flag", "source_system_erp")],
        F.min("net_weight").alias("net_weight"),
        F.min("original_basic_finish_date").alias("planned"),
        F.min("creation_date").alias("created"),
        F.min("start_date").alias("start_month"),
    ).where(F.col("__fmin") == F.col("__fmax"))
    dates = order_header_dates(afko)
    ex = items.join(dates, on="order_number", how="left")
    planned = F.col("planned")
    return ex.select(
        *ITEM_KEY,
        F.col("__fmin").cast("int").alias("on_time"),
        "deviation",
        (F.col("finish_date") < F.lit(cutoff)).alias("is_train"),
        *[F.coalesce(F.col(c), F.lit("?")).alias(f"{c}__cat") for c in CATEGORICAL],
        F.coalesce("net_weight", F.lit(-1.0)).alias("net_weight"),
        F.coalesce(F.datediff(planned, F.col("basic_start")), F.lit(-999)).cast("double").alias("planned_days"),
        F.coalesce(F.datediff(planned, F.col("created")), F.lit(-999)).cast("double").alias("lead_from_creation"),
        F.coalesce(F.datediff(planned, F.col("start_month")), F.lit(-999)).cast("double").alias("lead_from_start"),
        F.coalesce(F.datediff(F.col("basic_finish"), planned), F.lit(-999)).cast("double").alias("basic_vs_original"),
        F.coalesce(F.month(planned), F.lit(0)).cast("double").alias("planned_month"),
        F.coalesce(F.dayofweek(planned), F.lit(0)).cast("double").alias("planned_weekday"),
        F.coalesce(F.month("created"), F.lit(0)).cast("double").alias("created_month"),
        F.coalesce(F.datediff(F.col("basic_start"), F.col("created")), F.lit(-999)).cast("double").alias("start_slack"),
    )


def _features(label: str, kind: str) -> list:
    """Each category becomes one number, the mean label of its training items (``kind`` is the label's:
    binary or continuous), so a row is as wide as its fields however many plants there are."""
    texts, indexes, means, numbers = ([f"{c}__{part}" for c in CATEGORICAL] for part in ("cat", "idx", "mean", "num"))
    # the encoder's columns are still marked as categories; sums are plain numbers
    plain = ", ".join(f"{m} + 0 AS {n}" for m, n in zip(means, numbers))
    return [
        StringIndexer(inputCols=texts, outputCols=indexes, handleInvalid="keep", stringOrderType="alphabetAsc"),
        TargetEncoder(inputCols=indexes, outputCols=means, labelCol=label, targetType=kind, handleInvalid="keep", smoothing=10.0),
        SQLTransformer(statement=f"SELECT *, {plain} FROM __THIS__"),
        VectorAssembler(inputCols=numbers + list(NUMERIC), outputCol="features"),
    ]


def in_few_tasks(rows: DataFrame) -> DataFrame:
    """All ``rows`` in one partition per core, or in more where they are many."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.coalesce(max(cores, math.ceil(rows.count() / ITEMS_PER_TASK)))


def _fit(train: DataFrame, learner, kind: str) -> PipelineModel:
    """Train on rows that are worked out once and held for the passes of the learner."""
    train.persist()
    try:
        return Pipeline(stages=[*_features(learner.getLabelCol(), kind), learner]).fit(in_few_tasks(train))
    finally:
        train.unpersist()


def late_delivery_classifier(examples: DataFrame, seed: int = 7) -> DataFrame:
    """Train on the training period and score test items: the flag as 0/1 and the predicted
    probability of finishing on time."""
    train = examples.where(F.col("is_train"))
    test = examples.where(~F.col("is_train"))
    model = _fit(train, GBTClassifier(labelCol="on_time", featuresCol="features", maxIter=40, maxDepth=5, seed=seed), "binary")
    scored = model.transform(test)
    return scored.select(*ITEM_KEY, "on_time", vector_to_array("probability")[1].alias("p_on_time"))


def finish_deviation_regression(examples: DataFrame, seed: int = 7) -> DataFrame:
    """Train on the training period and predict the on-time deviation in days of test items."""
    train = examples.where(F.col("is_train") & F.col("deviation").isNotNull())
    test = examples.where(~F.col("is_train"))
    learner = GBTRegressor(labelCol="deviation", featuresCol="features", maxIter=40, maxDepth=5, seed=seed, lossType="absolute")
    model = _fit(train, learner, "continuous")
    return model.transform(test).select(*ITEM_KEY, "deviation", F.col("prediction").alias("predicted_deviation"))
