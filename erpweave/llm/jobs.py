"""The corpus operators applied to the tables of a folder, each a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpweave.llm.exact_dedup import copy_groups
from erpweave.llm.filter_audit import count_failures, interactions
from erpweave.llm.hard_negatives import hard_negatives
from erpweave.llm.language import detect_languages, learn_languages
from erpweave.llm.licenses import license_notices
from erpweave.llm.mixing import mixing_rates
from erpweave.llm.near_dedup import near_duplicates
from erpweave.llm.neighbour_graph import nearest_neighbours
from erpweave.llm.packing import pack_documents
from erpweave.llm.quality import quality_verdicts
from erpweave.llm.sharding import shard_digest, write_shards
from erpweave.llm.token_store import read_tokens, write_tokens
from erpweave.llm.tokens import tokenizer_file
from erpweave.llm.toxicity import learn_toxicity, toxicity_of
from erpweave.session import new_work_folder, shared_folder
from erpweave.sources.tables import read_table

SHARDS = 16
#: Share of all tokens that good (1) and poor (0) documents get in the mixture.
QUALITY_TARGETS = {1: 0.9, 0: 0.1}


def held_out(parts: int, part: int):
    """Whether a document is kept from training: one of ``parts`` parts by the crc32 of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    shared_folder(spark)
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that aren't held out."""
    shared_folder(spark)
    documents = read_table(spark, data_dir, "documents")
    found = detect_languages(documents, learn_languages(documents.where(~held_out(4, 2))))
    return found.select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from the labels that aren't held out."""
    shared_folder(spark)
    documents = read_table(spark, data_dir, "documents")
    model = learn_toxicity(documents, read_table(spark, data_dir, "labels").where(~held_out(5, 0)))
    scored = documents.select("doc_id", held_out(5, 0).alias("held_out"), toxicity_of(model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return license_notices(read_table(spark, data_dir, "documents"))


def quality_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to use each document so that good and poor ones reach their target weights."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("domain"))
    return mixing_rates(read_table(spark, data_dir, "documents"), labels, QUALITY_TARGETS)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the rules for texts and for the sources they come from."""
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    verdicts = quality_verdicts(read_table(spark, data_dir, "documents"))
    return verdicts.select("doc_id", *counts, "base_failed", "kept", "host", "host_failure_rate")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their shingles of four words."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words_each=4)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written into 16 shards, and what each shard holds."""
    folder = new_work_folder(spark, "shards")
    return shard_digest(write_shards(read_table(spark, data_dir, "documents"), SHARDS, folder), SHARDS)


def token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written as compressed token ids, and read back."""
    folder = new_work_folder(spark, "tokens")
    write_tokens(read_table(spark, data_dir, "documents"), folder, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return read_tokens(spark.read.parquet(folder))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with the same text but for white space."""
    return copy_groups(read_table(spark, data_dir, "documents"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from each language, in every order."""
    folder = new_work_folder(spark, "filter-audit")
    labels = read_table(spark, data_dir, "labels")
    documents = f"{data_dir.rstrip('/')}/documents[.]parquet"  # a pattern, as streams don't take the path of a file
    texts = read_table(spark, data_dir, "documents").count()
    return interactions(count_failures(spark, documents, labels, f"{folder}/counts", f"{folder}/progress", texts))


def embedding_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, on vectors scaled to whole numbers. Every seventh row
    takes the next label, so that mislabelled neighbours occur."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    whole = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("double"))
    rows = read_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), label.alias("label"), whole.alias("vector"))
    return hard_negatives(rows, "id % 100 = 0")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth one."""
    rows = read_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest_neighbours(rows, "id % 50 = 0").withColumnRenamed("id", "vec_id")
