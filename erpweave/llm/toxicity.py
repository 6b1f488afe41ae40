"""Toxicity by weak supervision: many unreliable voters, a model of how far to trust each, and a
linear classifier trained on what they agree on."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erpweave.llm.language import training_texts
from erpweave.llm.linear import fit_logistic, sigmoid

# General insults, a lexicon that votes even before a label is seen.
INSULTS = ["idiot", "idiots", "moron", "morons", "stupid", "loser", "losers", "scum", "trash", "pathetic", "worthless", "disgusting", "clown"]
BEGINNINGS = range(3, 8)
LEVELS = (1, 2, 3)
_words = re.compile(r"[^\W\d_]+")


@dataclass
class ToxicityModel:
    """Voters (a term and how many different words must match it), their weights and the intercept last.

    A term is a word, or a word's beginning followed by a star.
    """

    voters: list[tuple[str, int]]
    weights: np.ndarray


class Voters:
    """Which voters speak up for a text."""

    REMEMBERED = 1_000_000

    def __init__(self, terms: list[str]):
        self.term_of = {term: i for i, term in enumerate(terms)}
        self.silent: set[str] = set()

    def matches(self, text: str | None) -> dict[int, int]:
        """Terms found in the text, with the number of different words that match them."""
        found: dict[int, int] = {}
        for word in set(_words.findall(text.lower())).difference(self.silent) if text else ():
            terms = [t for t in (word, *(word[:k] + "*" for k in BEGINNINGS if len(word) >= k)) if t in self.term_of]
            for term in terms:
                found[self.term_of[term]] = found.get(self.term_of[term], 0) + 1
            if not terms:
                self.silent.add(word)
        if len(self.silent) > self.REMEMBERED:
            self.silent.clear()
        return found


def candidate_terms(sample: DataFrame, most: int) -> list[str]:
    """The lexicon, and the words and beginnings of words that are most typical of toxic texts."""
    word_list = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), 1))

    def beginnings(k: int) -> Column:
        long_enough = F.filter("words", lambda word: F.length(word) >= k)
        return F.transform(long_enough, lambda word: F.concat(F.substring(word, 1, k), F.lit("*")))

    matched = F.array_distinct(F.flatten(F.array("words", *map(beginnings, BEGINNINGS))))
    terms = sample.select("toxic", word_list.alias("words")).select("toxic", F.explode(matched).alias("term"))
    sizes = sample.groupBy("toxic").count().collect()
    toxic, clean = (next((r["count"] for r in sizes if r["toxic"] == t), 0) for t in (1, 0))
    share = (F.col("t") / max(toxic, 1)) / ((F.col("n") - F.col("t") + 0.5) / max(clean, 1))
    typical = (
        terms.groupBy("term")
        .agg(F.sum("toxic").alias("t"), F.count(F.lit(1)).alias("n"))
        .where((F.col("t") >= max(2, 0.004 * toxic)) & (share > 4))
        .orderBy(F.desc(F.col("t") * F.log(share)), "term")
        .limit(most)
    )
    return list(dict.fromkeys([*INSULTS, *(r["term"] for r in typical.collect())]))


def distinct_voters(votes: np.ndarray, most: int) -> np.ndarray:
    """The voters to listen to, most vocal first: one of those that always speak up together."""
    _, first = np.unique(votes, axis=1, return_index=True)
    vocal = votes.sum(axis=0)
    order = sorted((i for i in first if vocal[i]), key=lambda i: (-vocal[i], i))
    return np.array(order[:most], int)


def posterior_labels(votes: np.ndarray, labels: np.ndarray, trust: float = 0.98, rounds: int = 15) -> np.ndarray:
    """Probability that each text is toxic, by a generative model of how the votes come about.

    Each voter has a rate of speaking up for toxic and one for clean texts; a silent voter
    abstains and says nothing. Voters that agree
    beyond what the class explains share their say: a vote counts by one over the sum of its
    correlations with all voters. The human label is one more voter, right with probability
    ``trust``. Rates, correlations and posteriors are estimated in turn.
    """
    votes = votes.astype(np.float64)
    told = np.where(labels == 1, 1, -1) * np.log(trust / (1 - trust))
    toxic = np.where(labels == 1, 0.999, 0.001)
    for _ in range(rounds):
        rates, together = [], np.zeros((votes.shape[1],) * 2)
        for weight in (toxic, 1 - toxic):
            rate = (weight @ votes + 0.05) / (weight.sum() + 0.1)
            apart = (votes - rate) * np.sqrt(weight / weight.sum())[:, None]
            cover = apart.T @ apart
            spread = np.sqrt(np.diag(cover)) + 1e-3
            together = np.maximum(together, cover / np.outer(spread, spread))
            rates.append(rate)
        say = 1 / np.maximum(np.where(together > 0.1, together, 0).sum(axis=1), 1)
        prior = np.log(toxic.sum() / (1 - toxic).sum())
        before, toxic = toxic, sigmoid(prior + told + votes @ (say * np.log(rates[0] / rates[1])))
        if np.abs(toxic - before).max() < 1e-3:
            break
    return toxic


def learn_toxicity(
    documents: DataFrame, labels: DataFrame, max_documents: int = 20_000, max_terms: int = 1_000, max_voters: int = 400
) -> ToxicityModel:
    """Train on the texts of ``documents`` and ``toxic`` (0 or 1) in ``labels``, both by ``doc_id``.

    At most about ``max_documents`` labelled documents are used, up to half of them for either label, so that
    rare toxic examples aren't thinned out with the clean ones. The classifier learns the label model's
    probabilities, not the labels; its intercept then puts the labels' real shares back. At most
    ``max_terms`` terms are considered and the ``max_voters`` most vocal voters kept. Rows without a label or
    text are left out. Without a toxic and a clean example, the lexicon alone decides.
    """
    sample, sizes = training_texts(documents, labels.where(F.col("toxic").isin(0, 1)), "toxic", max_documents // 2)
    sample = sample.checkpoint()
    terms = candidate_terms(sample, max_terms)

    @F.pandas_udf("map<int,int>")
    def matched(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        voters = Voters(terms)
        for texts in batches:
            yield pd.Series([voters.matches(t) for t in texts], dtype=object)

    rows = sample.select("toxic", matched("text").alias("found")).collect()
    labels_told = np.array([r["toxic"] for r in rows], np.int64)
    if len(set(labels_told.tolist())) < 2:
        return ToxicityModel([(t, 1) for t in INSULTS], np.array([4.0] * len(INSULTS) + [-2.0]))
    votes = np.zeros((len(rows), len(terms) * len(LEVELS)), np.int8)
    for i, row in enumerate(rows):
        for term, times in row["found"].items():
            votes[i, term * len(LEVELS) : term * len(LEVELS) + min(times, len(LEVELS))] = 1
    chosen = distinct_voters(votes, max_voters)
    votes = votes[:, chosen]
    toxic = posterior_labels(votes, labels_told)
    weights = fit_logistic(votes, toxic, penalty=0.01)
    weights[-1] += np.log(sizes[1] / sizes[0]) - np.log(labels_told.sum() / (labels_told == 0).sum())
    return ToxicityModel([(terms[v // len(LEVELS)], LEVELS[v % len(LEVELS)]) for v in chosen.tolist()], weights)


def toxicity_of(model: ToxicityModel) -> Callable:
    """A column function from text to the probability that it is toxic; an empty or null text has no votes."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        terms = list(dict.fromkeys(term for term, _ in model.voters))
        say = np.zeros((len(terms), max(LEVELS) + 1))
        for (term, level), weight in zip(model.voters, model.weights):
            say[terms.index(term), level:] += weight
        voters = Voters(terms)
        for texts in batches:
            totals = [sum(say[t, min(n, max(LEVELS))] for t, n in voters.matches(text).items()) for text in texts]
            yield pd.Series(sigmoid(np.array(totals, float) + model.weights[-1]))

    return score
