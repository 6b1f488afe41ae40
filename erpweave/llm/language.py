"""Language of a text: known words first, then ever shorter pieces of the unknown ones."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex as re
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
LONGEST_GRAM = 4
_words = re.compile(r"\p{L}+")


@dataclass
class LanguageModel:
    """Log frequencies by language, less their mean over the languages, of words and of n-grams."""

    languages: list[str]
    terms: list[str]  # words as they are, n-grams with a tab in front
    weights: np.ndarray


def sample_sizes(sizes: dict, most_each: int) -> dict:
    """How many rows to take of each label: ``most_each`` or all, and what rare labels leave over goes to the others."""
    left, taken = most_each * len(sizes), {}
    for i, (label, size) in enumerate(sorted(sizes.items(), key=lambda item: item[1])):
        taken[label] = min(size, left // (len(sizes) - i))
        left -= taken[label]
    return taken


def sampled(labelled: DataFrame, label: str, most_each: int) -> tuple[DataFrame, dict]:
    """About ``most_each`` rows of every label or all it has, chosen by a hash of doc_id, and the labels' full sizes."""
    sizes = {r[label]: r["count"] for r in labelled.groupBy(label).count().collect()}
    if not sizes:
        return labelled, sizes
    kind = labelled.schema[label].dataType
    shares = F.create_map(*[x for k, n in sample_sizes(sizes, most_each).items() for x in (F.lit(k).cast(kind), F.lit(1_000_000 * n / sizes[k]))])
    return labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < shares[F.col(label)]), sizes


def training_texts(documents: DataFrame, labels: DataFrame, label: str, most_each: int) -> tuple[DataFrame, dict]:
    """``text`` and ``label`` of about ``most_each`` documents per label, and the labels' full sizes.

    The documents are drawn from ``labels`` (``doc_id`` and ``label``) alone. Their ids, at most ``most_each``
    times the number of labels, then go to every task, so no text is sent anywhere to meet its label.
    Labels that are null and texts that are null or gone are left out."""
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull()).groupBy("doc_id").agg(F.min(label).alias(label))
    chosen, sizes = sampled(known, label, most_each)
    texts = documents.where(F.col("text").isNotNull()).select("doc_id", "text")
    return texts.join(F.broadcast(chosen), "doc_id").select(label, "text"), sizes


def learn_languages(
    labelled: DataFrame, documents_each: int = 2_500, max_words: int = 100_000, max_grams: int = 100_000
) -> LanguageModel:
    """Count words and n-grams by language in ``text`` and ``lang``.

    The counts come from about ``documents_each`` documents of every language, or all if it has fewer.
    The ``max_words`` and ``max_grams`` terms with the largest share of any language are kept, which
    bounds the model without regard to how common a language is. Rows without a language are left out.
    """
    sample, _ = sampled(labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()), "lang", documents_each)
    words = sample.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), 1)).alias("word"))
    counts = words.groupBy("word", "lang").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    sizes = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    languages = sorted(sizes)
    marked = F.concat(F.lit("^"), "word", F.lit("$"))

    def pieces(k: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(marked) - k + 1, F.lit(1)))
        return F.transform(starts, lambda at: F.concat(F.lit("\t"), F.substring(marked, at, F.lit(k))))

    grams = counts.select("lang", F.explode(F.flatten(F.array(*map(pieces, range(1, LONGEST_GRAM + 1))))).alias("word"), "n").groupBy("word", "lang").agg(F.sum("n").alias("n"))
    terms: list[str] = []
    weights = [np.zeros((0, len(languages)))]
    for table, most in ((counts, max_words), (grams, max_grams)):
        by_language = [F.sum(F.when(F.col("lang") == lang, F.col("n")).otherwise(0)).alias(f"n{i}") for i, lang in enumerate(languages)]
        share = F.array_max(F.array(F.lit(0.0), *[F.col(f"n{i}") / sizes[lang] for i, lang in enumerate(languages)]))
        repeated = table.groupBy("word").agg(F.sum("n").alias("total"), *by_language).where(F.col("total") > 1)
        top = repeated.orderBy(share.desc(), F.desc("total"), "word").limit(most).toArrow()
        found = np.stack([top[f"n{i}"].to_numpy() for i in range(len(languages))], axis=1) if languages else np.zeros((0, 0))
        logs = np.log((found + 0.5) / (found.sum(axis=0) + 0.5 * (len(found) + 1)))
        terms += top["word"].to_pylist()
        weights.append(logs - logs.mean(axis=1, keepdims=True) if languages else found)
    return LanguageModel(languages, terms, np.concatenate(weights).astype(np.float32))


class WordScores:
    """Scores of words by language; those of unknown words are worked out once and remembered."""

    REMEMBERED = 500_000

    def __init__(self, model: LanguageModel):
        self.model = model
        self.row_of = {term: row for row, term in enumerate(model.terms)}
        self._start()

    def _start(self) -> None:
        self.known = dict(self.row_of)
        self.rows = np.zeros((len(self.known) + self.REMEMBERED, len(self.model.languages)), np.float32)
        self.rows[: len(self.known)] = self.model.weights

    def _from_pieces(self, word: str) -> np.ndarray | float:
        marked = f"^{word}$"
        for k in range(LONGEST_GRAM, 0, -1):
            found = [self.row_of[g] for at in range(len(marked) - k + 1) if (g := "\t" + marked[at : at + k]) in self.row_of]
            if found:
                return self.model.weights[found].mean(axis=0)
        return 0.0

    def total(self, words: list[str]) -> np.ndarray:
        new = set(words).difference(self.known)
        if len(self.known) + len(new) > len(self.rows):
            self._start()
            new = set(words).difference(self.known)
        if len(new) > self.REMEMBERED:  # one text with more unknown words than are remembered
            return self.total(words[: len(words) // 2]) + self.total(words[len(words) // 2 :])
        for word in new:
            row = len(self.known)
            self.rows[row] = self._from_pieces(word)
            self.known[word] = row
        return self.rows[np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))].sum(axis=0, dtype=np.float64)


def language_of(model: LanguageModel) -> Callable:
    """A column function from text to ``lang_pred`` and ``score``, the posterior of that language.

    A null text or one without a letter is ``und`` with score 0, as is every text if nothing was
    learned. Of equally likely languages the first by name is taken.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scores = WordScores(model)
        for texts in batches:
            rows = []
            for text in texts:
                words = _words.findall(text.lower()) if text else []
                if not words or not model.languages:
                    rows.append((UNDETERMINED, 0.0))
                    continue
                total = scores.total(words)
                best = int(total.argmax())
                rows.append((model.languages[best], float(1 / np.exp(total - total[best]).sum())))
            yield pd.DataFrame(rows, columns=["lang_pred", "score"])

    return predict


def detect_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every whole text."""
    return documents.select("doc_id", language_of(model)("text").alias("found")).select("doc_id", "found.*")
