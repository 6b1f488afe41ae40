"""Every stage of the corpus pipeline on a small folder made up for the test, odd rows and an empty table included."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from erpweave.session import new_work_folder

SCHEMA = "doc_id long, text string, lang string, kept string"  # an extra column named like a result
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def folder(spark):
    rng = random.Random(9)
    words = ["".join(rng.choices("aeioulmnr", k=6)) for _ in range(400)]
    clean = lambda: " ".join(rng.choices(words, k=60)) + "."
    toxic = lambda: " ".join(rng.choices(words, k=40) + [f"zork{rng.choice(words)}" for _ in range(4)])
    docs = [(i, toxic() if i % 8 == 0 else clean(), "en", "x") for i in range(240)]
    copied = docs[1][1]
    docs += [(1000, copied.replace(" ", "  "), "en", "x"), (1001, copied + " tail", "en", "x"), (1002, None, None, "x"), (1003, "", None, "x"),
             (None, "no id", None, "x"), (1004, "long " * 60_000, "en", "x"), docs[3]]
    path = new_work_folder(spark, "pipeline-test")
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i % 3 > 0), int(i % 8 == 0)) for i in range(0, 200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def kept_by(spark, folder, stage, docs=None):
    docs = spark.read.parquet(f"{folder}/documents.parquet") if docs is None else docs
    out = STAGES[stage](spark, docs, folder)
    if stage != "packing":
        assert out.columns == docs.columns
    return Counter(r.doc_id for r in out.collect())


def test_toxic_documents_go_and_others_stay(spark, folder):
    kept = kept_by(spark, folder, "toxicity")
    assert not [i for i in range(0, 240, 8) if kept[i]]
    assert all(kept[i] for i in [*(i for i in range(240) if i % 8), 1000, 1001, 1002, 1003, None, 1004])


def test_one_document_of_each_group_of_copies_stays(spark, folder):
    kept = kept_by(spark, folder, "exact duplicates")
    assert kept[1] and not kept[1000] and kept[1001] and kept[1002] and not kept[1003] and kept[None] and kept[3] == 2


def test_one_document_of_each_group_of_near_copies_stays(spark, folder):
    kept = kept_by(spark, folder, "near duplicates")
    assert kept[1] and not kept[1000] and not kept[1001] and kept[1002] and kept[1003] and kept[None] and kept[3] == 2


def test_mixing_loses_no_document(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = kept_by(spark, folder, "mixing")
    assert set(kept) == {r.doc_id for r in docs.collect()} and sum(kept.values()) > docs.count()


def test_packing_holds_every_document(spark, folder):
    assert set(kept_by(spark, folder, "packing")) >= {1, 1002, 1003, 1004}


@pytest.mark.parametrize("stage", STAGES)
def test_stages_take_an_empty_table(spark, folder, stage):
    assert not kept_by(spark, folder, stage, spark.createDataFrame([], SCHEMA))
