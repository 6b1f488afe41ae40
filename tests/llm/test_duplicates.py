"""Exact and near duplicates against direct comparison, on texts made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from erpweave.llm import near_dedup
from erpweave.llm.exact_dedup import copy_groups
from erpweave.llm.near_dedup import estimated_similarity, minima, near_duplicates, packed_low_bits, trees

SCHEMA = "doc_id long, text string, kept string"  # an extra column named like a result


def _frame(spark, rows):
    return spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA)


def test_copies_differ_only_in_white_space(spark):
    texts = {1: "a  b", 2: "a\tb", 3: "A b", 4: None, 5: "", 6: "a b", 7: "x " * 50_000, 8: "x\n" * 50_000}
    got = {r.doc_id: r for r in copy_groups(_frame(spark, texts.items())).collect()}
    groups = {}
    for i, t in texts.items():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    for body, ids in groups.items():
        for i in ids:
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (min(ids), len(ids), i == min(ids))
            assert got[i].text_sha256 == hashlib.sha256(body.encode()).hexdigest()


def test_copies_without_ids_repeated_rows_and_empty_table(spark):
    rows = copy_groups(_frame(spark, [(None, "n"), (None, "n"), (3, "t"), (3, "t")])).collect()
    assert [(r.keep_id, r.group_size, r.kept) for r in sorted(rows, key=lambda r: r.doc_id or 0)] == [(None, 2, True)] * 2 + [(3, 2, True)] * 2
    assert copy_groups(_frame(spark, [])).count() == 0


def _shingles(text, k):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + k]) for i in range(max(len(words) - k + 1, 1))} if words else set()


@pytest.mark.parametrize("block", [1024, 4])
def test_near_duplicates_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = {}
    for base in range(12):
        body = rng.choices(words, k=rng.randint(3, 150))
        for _ in range(rng.randint(1, 12)):
            changed = list(body)
            for _ in range(rng.randint(0, 6)):
                changed[rng.randrange(len(changed))] = rng.choice(words)
            texts[len(texts)] = " ".join(changed)
    texts |= {1000: None, 1001: "", 1002: " \n", 1003: "two words", 1004: "TWO  words"}
    sets = {i: _shingles(t, 4) for i, t in texts.items()}
    least = {i: i for i in texts}
    for _ in texts:  # spread the smallest id over all links until nothing changes
        for a in texts:
            for b in texts:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
        if all(least[least[i]] == least[i] for i in texts):
            break
    got = {r.doc_id: r for r in near_duplicates(_frame(spark, texts.items()), words_each=4).collect()}
    assert {i: got[i].n_shingles for i in texts} == {i: len(s) for i, s in sets.items()}
    assert {i: got[i].component_id for i in texts} == least
    assert all(got[i].kept == (least[i] == i) for i in texts)


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates(_frame(spark, [])).count() == 0
    rows = near_duplicates(_frame(spark, [(None, "a b c d e f"), (2, "a b c d e f")])).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in rows) == [(0, None, True), (2, 2, True)]


def test_estimate_is_close_to_the_true_similarity():
    rng = np.random.default_rng(1)
    shared = rng.integers(0, 1 << 63, 8_000, np.uint64)
    signed = [np.frombuffer(packed_low_bits(minima(s)), np.uint64) for s in (shared[:7_000], shared[1_000:])]
    assert abs(estimated_similarity(signed[0], signed[1][None, :])[0] - 0.75) < 0.15


def test_trees_reach_items_over_others():
    near = {(0, 3), (3, 4), (1, 2)}
    root = trees(6, lambda i, rest: np.array([(min(i, r), max(i, r)) in near for r in rest], bool))
    assert root.tolist() == [0, 1, 1, 0, 0, 5]
