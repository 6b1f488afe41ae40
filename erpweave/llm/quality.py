"""Quality rules for single documents and for the hosts they come from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erpweave.llm.text_counts import with_text_counts
from erpweave.session import shared_folder

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MAX_SYMBOL_PERCENT = 10
MAX_DUPLICATE_LINE_PERCENT = 30
MEAN_WORD_LENGTHS = (3, 10)


def host_verdicts(checked: DataFrame, max_failure_rate: float) -> DataFrame:
    """Hosts with the share of their documents that fail, shrunk towards the usual share.

    ``checked`` has ``host`` and ``failed``. The usual share and how far hosts stray from it
    give a beta prior, by the moments over all hosts; a host with few documents therefore stays
    near the usual share. Returns ``host``, ``host_failure_rate`` and ``host_kept``.
    """
    hosts = checked.groupBy("host").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("failed").cast("long")).alias("failed"))
    rate = F.col("failed") / F.col("n")
    moments = hosts.agg(
        (F.sum("failed") / F.sum("n")).alias("mean"), F.var_pop(rate).alias("spread"), F.avg(1 / F.col("n")).alias("noise")
    ).first()
    mean = min(max(moments["mean"] or 0.0, 1e-6), 1 - 1e-6)
    # what is left of the spread once chance in hosts of this size is taken off
    chance = mean * (1 - mean)
    between = min(max((moments["spread"] or 0.0) - chance * (moments["noise"] or 0.0), chance * 1e-4), chance * 0.5)
    strength = chance / between - 1
    shrunk = (F.col("failed") + mean * strength) / (F.col("n") + strength)
    return hosts.select("host", shrunk.alias("host_failure_rate"), (shrunk <= max_failure_rate).alias("host_kept"))


def quality_verdicts(documents: DataFrame, host: str = "source", max_failure_rate: float = 0.5) -> DataFrame:
    """Which documents to keep by rules for their text and for their host.

    A document fails with fewer than 20 words or with over 30 % of its words in repeated
    passages. Its host is also blamed for a document with over 10 symbols per 100 words, with over
    30 % of its lines repeating others, or with words of under 3 or over 10 characters on average. A
    host whose shrunk failure rate exceeds ``max_failure_rate`` takes its other documents along.
    Returns ``doc_id``, the counts of the text, ``base_failed``, ``kept``,
    ``host`` and ``host_failure_rate``. Documents without a host form one host of their own; null and
    empty texts have no words and fail.
    """
    shared_folder(documents.sparkSession)
    n_lines = F.regexp_count("text", F.lit(r"\S[^\n]*"))  # those that aren't blank
    source = documents.select("doc_id", "text", F.col(host).alias("host"), n_lines.alias("n_lines"))
    repeated = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    symbols = 100 * F.col("n_symbols") > MAX_SYMBOL_PERCENT * F.col("n_words")
    same_lines = F.coalesce(100 * F.col("n_dup_lines") > MAX_DUPLICATE_LINE_PERCENT * F.col("n_lines"), F.lit(False))
    shortest, longest = (F.col("n_words") * length for length in MEAN_WORD_LENGTHS)
    checked = (
        with_text_counts(source, "doc_id", "host", "n_lines")
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | repeated)
        .withColumn("failed", F.col("base_failed") | symbols | same_lines | ~F.col("word_chars").between(shortest, longest))
        .drop("n_lines")
        .checkpoint()
    )
    hosts = host_verdicts(checked, max_failure_rate).withColumnRenamed("host", "verdict_host")
    joined = checked.join(hosts, checked["host"].eqNullSafe(hosts["verdict_host"]), "left")
    return joined.withColumn("kept", ~F.col("base_failed") & F.col("host_kept")).drop("failed", "host_kept", "verdict_host")
