"""Neighbour search, hard negatives and the filter audit against direct computation, on rows made up for the test."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from erpweave.llm.arrow_groups import whole_groups
from erpweave.llm.filter_audit import count_failures, interactions
from erpweave.llm.hard_negatives import cells_by_bound, hard_negatives
from erpweave.llm.neighbour_graph import Effort, nearest_neighbours
from erpweave.session import new_work_folder

VECTORS = "id long, vector array<double>, score string, rank string"  # extra columns named like results
LABELLED = "id long, label int, vector array<double>, rank string, spot string"


def test_groups_are_whole_whatever_the_batches():
    keys = [1, 1, 1, 2, 3, 3, 3, 3, 3, 4]
    for size in (1, 2, 3, 10):
        batches = [pa.record_batch([pa.array(keys[i : i + size])], names=["k"]) for i in range(0, len(keys), size)]
        tables = [t["k"].to_pylist() for t in whole_groups(batches, "k")]
        assert sum(tables, []) == keys
        assert all(not set(a) & set(b) for a, b in itertools.combinations(tables, 2))


def nearest(vectors: dict[int, list[float]], query: int, most: int) -> list[int]:
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v in vectors.items()}
    return sorted((i for i in vectors if i != query), key=lambda i: (-round(float(unit[i] @ unit[query]), 12), i))[:most]


def test_neighbours_of_a_small_table_are_exact_and_odd_rows_take_no_part(spark):
    rng = np.random.default_rng(1)
    vectors = {i: rng.normal(size=6).tolist() for i in range(0, 60)}
    vectors |= {100: vectors[3], 101: vectors[3], 102: [x * 1e200 for x in vectors[4]]}
    odd = [(200, None), (201, []), (202, [0.0] * 6), (203, [1.0, None, 1.0]), (204, [math.nan] * 6), (205, [math.inf] * 6), (206, [1.0, 2.0]), (None, [1.0] * 6)]
    rows = [(i, v, "x", "y") for i, v in [*vectors.items(), *odd, (3, vectors[3])]]
    got = nearest_neighbours(spark.createDataFrame(rows, VECTORS), "id % 3 = 0 AND id < 102").collect()
    assert {r.query_id for r in got} == {i for i in vectors if i % 3 == 0 and i < 102}
    for query in {r.query_id for r in got}:
        assert [r.id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == query] == nearest(vectors, query, 5)
    assert nearest_neighbours(spark.createDataFrame([], VECTORS), "id > 0").isEmpty()
    pair = spark.createDataFrame([(1, [1.0, 0.0], "", ""), (2, [1.0, 1.0], "", "")], VECTORS)
    assert [(r.query_id, r.id) for r in nearest_neighbours(pair, "id = 1").collect()] == [(1, 2)]


def test_neighbours_in_a_crowd_of_copies_and_far_rows(spark):
    rng = np.random.default_rng(2)
    hot = rng.normal(size=16)
    vectors = np.vstack([rng.normal(size=(2600, 16)), hot + 0.01 * rng.normal(size=(900, 16)), np.tile(hot, (300, 1))])
    rows = spark.createDataFrame([(i, v.tolist(), "", "") for i, v in enumerate(vectors)], VECTORS)
    got = nearest_neighbours(rows, "id % 50 = 0", effort=Effort(partitions=4)).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    found = total = 0
    for query in range(0, len(vectors), 50):
        near = unit @ unit[query]
        near[query] = -1
        fifth = np.sort(near)[-5]
        mine = [r for r in got if r.query_id == query]
        assert len(mine) == 5 and all(abs(r.score - near[r.id]) < 1e-12 for r in mine)
        found, total = found + sum(near[r.id] >= fifth - 1e-12 for r in mine), total + 5
    assert found >= 0.95 * total


def test_cells_come_in_falling_order_and_once():
    rng = np.random.default_rng(3)
    first, second = rng.normal(size=7), rng.normal(size=5)
    order = list(cells_by_bound(first, second))
    assert len({(i, j) for _, i, j in order}) == 35
    assert [b for b, _, _ in order] == sorted((a + b for a in first for b in second), reverse=True)


@pytest.mark.parametrize("spread", [1, 40])
def test_hard_negatives_equal_a_full_comparison(spark, spread):
    rng = np.random.default_rng(4)
    centers = rng.integers(-60, 60, size=(8, 6))
    rows = [(i, int(i % 4), (centers[i % 8] + rng.integers(-spread, spread + 1, size=6)).astype(float).tolist()) for i in range(900)]
    rows += [(i + 900, 1, rows[8][2]) for i in range(40)]  # ties
    odd = [(2000, None, rows[0][2]), (2001, 1, None), (2002, 1, [math.nan] * 6), (2003, 1, [1.0]), (None, 1, rows[0][2]), rows[5]]
    df = spark.createDataFrame([(*r, "x", "y") for r in rows + odd], LABELLED)
    got = sorted(tuple(r) for r in hard_negatives(df, "id % 45 = 0").collect())
    expected = []
    score = lambda a, b: int(np.dot(a[2], b[2]))
    for anchor in rows[:940:45]:
        ranked = sorted((r for r in rows if r[0] != anchor[0]), key=lambda r: (-score(anchor, r), r[0]))
        for positive in [r for r in ranked if r[1] == anchor[1]][:5]:
            p = score(anchor, positive)
            fitting = [r for r in ranked if r[1] != anchor[1] and 80 * p <= 100 * score(anchor, r) <= 100 * p][:5]
            expected += [(anchor[0], positive[0], k, r[0], p, score(anchor, r)) for k, r in enumerate(fitting, 1)]
    assert got == sorted(expected) and expected
    assert hard_negatives(df.limit(0), "id = 1").isEmpty()


def test_filter_interactions_with_smaller_ids_arriving_later(spark):
    rng = random.Random(5)
    texts = [None, "", " \t", "word " * 150, " ".join(f"w{i}" for i in range(120)), "ABC " * 30, "a # b", " ".join(f"W{i}" for i in range(2000))]
    docs = [(i, rng.choice(texts), rng.choice(["en", "de", None]), "x") for i in range(200)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1]), "x") for i in range(0, 200, 2)]
    folder = new_work_folder(spark, "audit-test")
    schema = "doc_id long, text string, lang string, part string"
    for rows in (docs[150:], docs[50:150], docs[:50]):  # the smallest ids come last
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/docs")
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int, n string")
    counts = count_failures(spark, f"{folder}/docs", known, f"{folder}/counts", f"{folder}/progress", expected=600, batches=3)
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in interactions(counts).collect()}

    marks = {i: (q == 1, t == 1) for i, q, t, _ in labels}
    failed, seen = [], set()
    for i, text, lang, _ in docs:
        text = text or ""
        words = text.split()
        tests = (len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * sum(map(str.isupper, text)) > 10 * len(text), "#" in text, text in seen)
        seen.add(text)
        failed.append((lang or "", {f for f, fails in zip("ABCDE", tests) if fails}, *marks.get(i, (False, False))))
    expected, shapley = {}, Counter()
    for order in map("".join, itertools.permutations("ABCDE")):
        for step, name in enumerate(order, 1):
            for part in ("en", "de", ""):
                here = [(f, bool(f & set(order[: step - 1])), q, t) for p, f, q, t in failed if p == part]
                gone = [(q, t) for f, before, q, t in here if name in f and not before]
                shapley[part, name] += len(gone)
                expected[part, order, step] = (
                    sum(name not in f and not before for f, before, _, _ in here), len(gone),
                    sum(name in f and before for f, before, _, _ in here), sum(f == {name} for f, _, _, _ in here),
                    sum(q for q, _ in gone), sum(t for _, t in gone),
                )
    assert got == {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in expected.items()}
