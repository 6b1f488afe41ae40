"""Mixing a corpus to target weights when documents belong to domains only to a degree."""

from __future__ import annotations

import warnings
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from erpweave.llm.language import training_texts
from erpweave.llm.linear import fit_logistic, sigmoid
from erpweave.llm.text_counts import text_counts
from erpweave.session import shared_folder


def style(text: str | None) -> list[float]:
    """How a text is written, in numbers: length, repetition, symbols, capitals, punctuation."""
    words, letters, symbols, dup_lines, repeated = text_counts(text)
    n, text = max(words, 1), text or ""
    return [
        float(np.log1p(words)),
        repeated / n,
        min(symbols / n, 3.0),
        min(dup_lines / (text.count("\n") + 1), 1.0),
        min(letters / n, 20.0) / 10,
        sum(map(text.count, "!?")) / n,
        sum(map(text.count, ".,")) / n,
        len({*text.split()}) / n,
        sum(map(str.isupper, text.split())) / n,
    ]


def learn_domains(documents: DataFrame, labels: DataFrame, domains: list[int], max_documents: int = 20_000) -> np.ndarray:
    """One row of weights per domain, from the texts of ``documents`` and ``domain`` in ``labels``, both by
    ``doc_id``, of at most about ``max_documents`` rows.

    Each domain can fill its part of them, however rare it is; its rows count by its real share.
    Without any such row, every document belongs to all domains alike.
    """
    known, sizes = training_texts(documents, labels.where(F.col("domain").isin(domains)), "domain", max_documents // max(len(domains), 1))
    rows = known.select("domain", styles("text").alias("style")).collect()
    if not rows:
        return np.zeros((len(domains), len(style("")) + 1))
    features = np.array([r["style"] for r in rows], float)
    of = np.array([r["domain"] for r in rows])
    real = {d: sizes[d] / (of == d).sum() for d in set(of.tolist())}
    importance = np.array([real[d] for d in of.tolist()])
    importance /= importance.mean()
    return np.stack([fit_logistic(features, (of == d).astype(float), 0.1, importance=importance) for d in domains])


@F.pandas_udf(ArrayType(DoubleType()))
def styles(texts: pd.Series) -> pd.Series:
    return pd.Series([style(t) for t in texts], dtype=object)


def belonging(texts: pd.Series, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of each text and its probability of belonging to each domain."""
    found = np.array([style(t) for t in texts], float).reshape(len(texts), -1)
    odds = sigmoid(np.hstack([found, np.ones((len(texts), 1))]) @ weights.T) + 1e-9
    return np.rint(np.expm1(found[:, 0])).astype(np.int64), odds / odds.sum(axis=1, keepdims=True)


def membership(weights: np.ndarray) -> Callable:
    """A column function from text to ``n_tokens`` (its words) and ``shares`` (probability of each domain)."""

    @F.pandas_udf("n_tokens long, shares array<double>")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            words, shares = belonging(texts, weights) if len(texts) else ([], [])
            yield pd.DataFrame({"n_tokens": words, "shares": list(shares)})

    return predict


@dataclass
class Rates:
    """How often to use a document, from its shares: a first rate, lowered or raised by every step."""

    first: float
    least: float
    steps: list[list[float]]

    def __call__(self, shares: Column) -> Column:
        if not self.steps:
            return F.lit(self.first)
        taken = F.array(*[F.array(*map(F.lit, step)) for step in self.steps])
        slope = lambda step: F.aggregate(F.zip_with(shares, step, lambda p, s: p * s), F.lit(0.0), lambda a, b: a + b)
        return F.aggregate(taken, F.lit(self.first), lambda r, step: F.greatest(r - slope(step), F.lit(self.least)))

    def of_texts(self, weights: np.ndarray) -> Callable:
        """The same as a column function of the text, for a pass over documents that needs no join."""

        @F.pandas_udf("double")
        def rated(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                rates = np.full(len(texts), self.first)
                if len(texts) and self.steps:
                    _, shares = belonging(texts, weights)
                    for step in self.steps:
                        rates = np.maximum(rates - shares @ step, self.least)
                yield pd.Series(rates)

        return rated


def document_rates(members: DataFrame, targets: list[float], min_rate: float, tolerance: float = 1e-3, patience: int = 5) -> Rates:
    """How often to use a document, as a function of its ``shares``.

    Minimizes the squared distance between the domains' shares of the expected tokens and ``targets``,
    over rates of at least ``min_rate``, by projected gradient steps that grow while they help. A step
    needs one number per domain from the whole corpus; a document's rate follows from these numbers and
    its shares, so nothing is stored per document between steps. Steps end when every share is within
    ``tolerance``, or when ``patience`` of them didn't close a tenth of the gap: then the documents can't
    reach the targets, which a warning says, and those last steps are left out.
    """
    each = range(len(targets))
    tokens = lambda rate: [F.sum(F.col("n_tokens") * F.col("shares")[k] * rate).alias(f"d{k}") for k in each]
    have = np.array([float(v or 0) for v in members.agg(*tokens(F.lit(1.0))).first()])
    rate = Rates(float(max(min_rate, 1.0)), float(min_rate), [])
    weights = np.where(have > 0, targets, 0)
    if not weights.sum():
        return rate
    weights = weights / weights.sum()
    gaps: list[float] = []
    size = 1.0
    while True:
        reached = np.array([float(v) for v in members.agg(*tokens(rate(F.col("shares")))).first()])
        gap = reached / reached.sum() - weights
        gaps.append(np.abs(gap).max())
        if gaps[-1] <= tolerance:
            return rate
        if len(gaps) > patience and gaps[-1] > 0.9 * gaps[-1 - patience]:
            del rate.steps[-patience:]
            warnings.warn(f"the documents can't reach the target weights; the largest gap left is {gaps[-1 - patience]:.3f}", stacklevel=2)
            return rate
        if len(gaps) > 1:
            size = size * 1.5 if gaps[-1] < gaps[-2] else size / 2
        rate.steps.append(np.where(have > 0, size * gap * reached.sum() / np.where(have > 0, have, 1), 0.0).tolist())


def learn_mixture(
    documents: DataFrame, labels: DataFrame, targets: dict[int, float], min_rate: float = 1.0
) -> tuple[DataFrame, Callable]:
    """``doc_id``, ``n_tokens``, ``shares`` and ``rate`` of every document, and a column function from text to
    rate."""
    shared_folder(documents.sparkSession)
    weights = learn_domains(documents, labels, list(targets))
    members = documents.select("doc_id", membership(weights)("text").alias("found")).select("doc_id", "found.*").checkpoint()
    rates = document_rates(members, list(targets.values()), min_rate)
    return members.withColumn("rate", rates(F.col("shares"))), rates.of_texts(weights)


def mixing_rates(documents: DataFrame, labels: DataFrame, targets: dict[int, float], min_rate: float = 1.0) -> DataFrame:
    """How often each document goes into the mixture for its domains to reach their target weights.

    ``labels`` gives the ``domain`` of some documents by ``doc_id``; a classifier learned from them says
    to what degree every document belongs to each domain. ``targets`` gives each domain's share of
    all tokens. With ``min_rate`` 1 no document is lost and lacking domains are repeated; with 0,
    others may be thinned out. Returns ``doc_id``, ``n_tokens`` (words), ``shares`` in the order of
    ``targets`` and ``rate``. Empty and null texts weigh nothing and get a rate like any other.
    """
    return learn_mixture(documents, labels, targets, min_rate)[0]


def copies(rate: Column, *identity: Column) -> Column:
    """Whole copies for a rate: its integer part, and one more in as many cases as the rest says,
    decided by a hash of ``identity``."""
    chance = F.pmod(F.xxhash64(*identity, F.lit("copies")), F.lit(1_000_000)) / 1_000_000
    return (F.floor(rate) + (chance < rate - F.floor(rate)).cast("long")).cast("int")
