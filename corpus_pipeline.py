"""From raw documents to packed training sequences, in stages that are written one after the other.

Every stage takes what the one before it kept. All but the last return the columns of
``documents``; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpweave.llm.exact_dedup import copy_groups
from erpweave.llm.jobs import QUALITY_TARGETS
from erpweave.llm.mixing import copies, learn_mixture
from erpweave.llm.near_dedup import near_duplicates
from erpweave.llm.packing import pack_documents
from erpweave.llm.tokens import tokenizer_file
from erpweave.llm.toxicity import learn_toxicity, toxicity_of
from erpweave.llm.verdicts import kept_documents
from erpweave.session import new_work_folder, shared_folder
from erpweave.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic; those with a null or empty text stay."""
    shared_folder(spark)
    model = learn_toxicity(docs, read_table(spark, data_dir, "labels"))
    return docs.where(toxicity_of(model)("text") < 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with the same text; null and empty texts are one group. Documents without
    a doc_id stay."""
    shared_folder(spark)
    return kept_documents(docs, copy_groups(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates. Documents without words or without a doc_id stay."""
    return kept_documents(docs, near_duplicates(docs))


def mix_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Good and poor documents in their target weights: lacking ones are repeated, none is lost. A document's
    rate follows from its text alone, so it is worked out where the text lies; null and empty texts have one
    too."""
    quality = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("domain"))
    _, rate_of = learn_mixture(docs, quality, QUALITY_TARGETS)
    times = copies(F.col("__rate"), F.col("doc_id"))
    repeated = docs.withColumn("__rate", rate_of("text")).withColumn("__times", times).withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__times"))))
    return repeated.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens; null texts count as empty."""
    shared_folder(spark)
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("mixing", mix_quality),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written and read again."""
    folder = new_work_folder(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
