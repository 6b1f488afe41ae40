"""Sharding, licence notices, quality rules, languages, toxicity and mixing on texts made up for the test."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from erpweave.llm.language import detect_languages, learn_languages, sampled
from erpweave.llm.licenses import TEMPLATES, license_notices
from erpweave.llm.mixing import copies, document_rates, mixing_rates
from erpweave.llm.quality import quality_verdicts
from erpweave.llm.sharding import jump_shard, shard_digest, shard_documents, write_shards
from erpweave.llm.text_counts import text_counts
from erpweave.llm.toxicity import learn_toxicity, posterior_labels, toxicity_of
from erpweave.llm.verdicts import kept_documents
from erpweave.session import new_work_folder, shared_folder

DOCS = "doc_id long, text string, source string"


def test_a_further_shard_takes_rows_only_into_itself(spark):
    keys = spark.range(20_000)
    moved = keys.select(*[jump_shard(F.col("id"), n).alias(f"s{n}") for n in (1, 7, 8)])
    counts = moved.groupBy("s1", "s7", "s8").count().collect()
    assert {r.s1 for r in counts} == {0} and {r.s8 for r in counts} == set(range(8))
    assert all(r.s8 in (r.s7, 7) for r in counts)
    sizes = Counter()
    for r in counts:
        sizes[r.s8] += r["count"]
    assert max(sizes.values()) < 1.1 * min(sizes.values())


def test_shards_hold_every_document_once(spark):
    rows = [(i, f"text {i}", None) for i in range(300)] + [(5, "again", None), (None, "no id", None), (900, None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    digest = shard_digest(write_shards(docs, 4, new_work_folder(spark, "shards-test")), 4).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in digest) == Counter(
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, _ in rows
    )
    for shard in range(4):
        slots = sorted(r.slot for r in digest if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert shard_documents(docs.limit(0), 4).count() == 0


def test_documents_without_an_id_are_numbered_in_blocks_limited_by_bytes(spark):
    docs = spark.range(400).select(F.lit(None).cast("long").alias("doc_id"), F.concat(F.lit("text "), F.col("id")).alias("text"))
    sharded = shard_documents(docs, 2, bytes_per_block=200).withColumn("task", F.spark_partition_id()).collect()
    assert len({r.shard for r in sharded}) == 1
    assert sorted(r.slot for r in sharded) == list(range(400))
    assert max(Counter(r.task for r in sharded).values()) < 200


def test_notices_are_found_when_slightly_changed(spark):
    rows = [
        (1, "First line.\nReleased under the MIT License!\nlast line", None),
        (2, "licensed under the apache license version 2.0", None),
        (3, "A text about the license of a driver.", None),
        (4, None, None),
        (5, "", None),
        (6, "intro\n\nTo the extent possible under law, the author has\nwaived all copyright and related rights to this work.\n\nend", None),
    ]
    found = license_notices(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id, r.kind, r.passage, r.license_id) for r in found) == [
        (1, "line", 1, "MIT"), (2, "line", 0, "Apache-2.0"), (6, "paragraph", 1, "CC0-1.0"),
    ]
    assert all(0.8 <= r.similarity <= 1 for r in found)


CC0 = "To the extent possible under law, the author has\n{}waived all copyright and related rights to this work."


def test_wrapped_notices_are_found_without_blank_lines(spark):
    rows = [
        (1, CC0.format(""), None),
        (2, "some text\n" + CC0.format("") + "\nmore text", None),
        (3, "# tool.py, part of the tools for things\n# " + CC0.format("# ") + "\n# Written for the test of long headers\n\ncode", None),
    ]
    found = license_notices(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id, r.license_id, r.similarity) for r in found) == [(i, "CC0-1.0", 1.0) for i in (1, 2, 3)]
    assert {r.doc_id: r.notice for r in found} == {1: CC0.format(""), 2: CC0.format(""), 3: CC0.format("# ")}


def test_notices_are_found_in_the_middle_of_a_line(spark):
    rows = [
        (1, "Copyright 2020 Jane Doe. Released under the MIT License.", None),
        (2, "Copyright 2020 Jane Doe. Licensed under the Apache License, Version 2.0.", None),
        (3, "one\nA long line of prose. All rights reserved. It goes on, released under the MIT License, and on and on.", None),
    ]
    found = license_notices(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id, r.passage, r.license_id, r.similarity) for r in found) == [
        (1, 0, "MIT", 1.0), (2, 0, "Apache-2.0", 1.0), (3, 1, "MIT", 1.0), (3, 1, "Proprietary", 1.0),
    ]
    assert all(rows[r.doc_id - 1][1][r.position :].startswith(r.notice) for r in found)


GNU_HEADER = """/* This {} is free software; you can redistribute it and/or
 * modify it under the terms of the GNU {} Public License
 * as published by the Free Software Foundation; either version {}
 * of the License, or (at your option) any later version.
 * If not, see <https://www.gnu.org/licenses/>. */"""


def test_versions_of_a_licence_are_told_apart(spark):
    headers = [("GPL-2.0", "program", "General", "2"), ("GPL-3.0", "program", "General", "3"), ("LGPL-2.1", "library", "Lesser General", "2.1")]
    texts = [(license_id, GNU_HEADER.format(*parts)) for license_id, *parts in headers] + TEMPLATES
    found = license_notices(spark.createDataFrame([(i, text, None) for i, (_, text) in enumerate(texts)], DOCS)).collect()
    assert sorted((r.doc_id, r.license_id) for r in found) == [(i, license_id) for i, (license_id, _) in enumerate(texts)]
    assert any("Redistribution and use in source and binary forms" in r.notice for r in found)


def _counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    covered = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_text_counts_equal_direct_counting():
    rng = random.Random(3)
    for _ in range(300):
        text = "".join(rng.choice(["a ", "b ", "\n", "# ", "é x ", "a b c d e f g h ", "\t", "\x1c"]) for _ in range(rng.randint(0, 60)))
        assert text_counts(text) == _counts(text)
    assert text_counts(None) == (0, 0, 0, 0, 0)


def test_a_failing_host_takes_its_documents_along(spark):
    good = " ".join(f"word{i}" for i in range(40))
    rows = [(i, good if i % 10 else "short", "fine") for i in range(200)]
    rows += [(200 + i, good if i % 10 == 0 else "short", "bad") for i in range(200)]
    rows += [(400, good, None), (401, None, "fine"), (402, "short", "new"), (403, good, "new")]
    got = {r.doc_id: r for r in quality_verdicts(spark.createDataFrame(rows, DOCS)).collect()}
    assert len(got) == len(rows)
    assert got[1].kept and not got[0].kept and not got[401].kept
    assert not got[200].base_failed and not got[200].kept
    assert got[400].kept


def test_a_host_is_blamed_for_symbols_repeated_lines_and_odd_words(spark):
    # texts made up to break one rule each, none of which fails a document by itself
    good = " ".join(f"word{i}" for i in range(40))
    junk = {
        "symbols": " ".join(f"word{i} #|$" for i in range(40)),
        "lines": "\n".join(f"again\nonly{i}" for i in range(20)),
        "short": " ".join(chr(97 + i % 26) + chr(97 + i // 26) for i in range(40)),
        "long": " ".join(f"averyveryverylongword{i}" for i in range(40)),
    }
    texts = {"fine": good} | junk
    rows = [(i, texts[host], host) for i, host in enumerate(host for host in texts for _ in range(50))]
    rows += [(1_000 + i, good, f"fine{i % 8}") for i in range(400)]
    got = quality_verdicts(spark.createDataFrame(rows, DOCS)).collect()
    assert not any(r.base_failed for r in got)
    assert {r.host for r in got if not r.kept} == set(junk)


WORDS = {"en": ["the", "house", "weather", "shines", "thing"], "de": ["das", "haus", "wetter", "scheint", "ding"]}


def test_languages_of_known_and_unknown_words(spark):
    shared_folder(spark)
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(WORDS[lang], k=30)), lang) for i in range(60) for lang in WORDS]
    model = learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, "The HOUSE"), (2, "wetterhaus"), (3, None), (4, "12 %"), (5, "")], "doc_id long, text string")
    got = {r.doc_id: (r.lang_pred, r.score) for r in detect_languages(asked, model).collect()}
    assert [got[i][0] for i in range(1, 6)] == ["en", "de", "und", "und", "und"]
    assert all(0 <= score <= 1 for _, score in got.values())


def test_rare_labels_are_sampled_whole(spark):
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 20, "rare").otherwise("common").alias("label"))
    sample, sizes = sampled(rows, "label", 500)
    taken = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    assert sizes == {"rare": 20, "common": 19_980}
    assert taken["rare"] == 20 and 850 < taken["common"] < 1_110


def test_a_rare_language_keeps_its_words(spark):
    shared_folder(spark)
    rng = random.Random(8)
    rows = [(i, " ".join(f"{rng.choice('abcdefgh')}{rng.choice('abcdefgh')}" for _ in range(30)), "en") for i in range(2_000)]
    rows += [(2_000 + i, " ".join(rng.choices(WORDS["de"], k=30)), "de") for i in range(5)]
    train = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = learn_languages(train, max_words=20)
    assert set(WORDS["de"]) <= set(model.terms)


def test_toxicity_is_learned_from_words_and_their_beginnings(spark):
    shared_folder(spark)
    rng = random.Random(6)
    plain = ["".join(rng.choices("aeioulmnr", k=5)) for _ in range(300)]
    rows = []
    for i in range(600):
        toxic = int(i % 6 == 0)
        bad = [f"zork{rng.choice(plain)}" for _ in range(3)] if toxic else []
        rows.append((i, " ".join(rng.choices(plain, k=25) + bad), toxic))
    train = spark.createDataFrame(rows[:480] + [(9_000, None, 1), (9_001, "x", None)], "doc_id long, text string, toxic int")
    score = toxicity_of(learn_toxicity(train.select("doc_id", "text"), train.select("doc_id", "toxic")))
    asked = spark.createDataFrame(rows[480:] + [(9_002, None, 0), (9_003, "", 0)], "doc_id long, text string, toxic int")
    assert all((r.score >= 0.5) == bool(r.toxic) for r in asked.select("toxic", score("text").alias("score")).collect())


def test_rates_reach_the_target_weights_without_losing_documents(spark):
    rng = random.Random(7)
    good = lambda: " ".join(f"w{rng.randrange(500)}" for _ in range(80)) + "."
    poor = lambda: "buy now! " * 40
    rows = [(i, good() if i % 3 else poor(), int(i % 3 > 0)) for i in range(240)]
    docs = spark.createDataFrame(rows + [(999, None, None)], "doc_id long, text string, domain int")
    rates = mixing_rates(docs, docs.select("doc_id", "domain"), {1: 0.9, 0: 0.1}).cache()
    total = rates.agg(*[F.sum(F.col("n_tokens") * F.col("rate") * F.col("shares")[k]) for k in (0, 1)]).first()
    assert abs(total[0] / (total[0] + total[1]) - 0.9) < 0.02
    assert rates.count() == 241 and rates.agg(F.min("rate")).first()[0] >= 1
    used = rates.select(copies(F.lit(2.25), F.col("doc_id")).alias("n")).groupBy("n").count().collect()
    assert {r.n for r in used} == {2, 3}


def test_label_model_overrules_wrong_labels(spark):
    rng = np.random.default_rng(8)
    truth = rng.random(2000) < 0.3
    votes = (rng.random((2000, 12)) < np.where(truth[:, None], 0.6, 0.02)).astype(np.int8)
    wrong = rng.random(2000) < 0.1  # made-up mistakes
    told = (truth ^ wrong).astype(int)
    found = posterior_labels(votes, told) >= 0.5
    assert (found[truth & wrong]).mean() > 0.8  # toxic texts that were called clean
    # silent voters abstain, so nobody speaks against a clean text that was called toxic
    assert (found != truth)[~(truth & wrong)].sum() == (wrong & ~truth).sum()


def test_mixture_reaches_what_can_be_reached_and_says_what_cannot(spark):
    members = spark.createDataFrame([(100, [0.3, 0.7])] * 30 + [(100, [0.7, 0.3])] * 10, "n_tokens long, shares array<double>")

    def reached(target):
        rate = document_rates(members, [target, 1 - target], 1.0)
        sums = members.select("*", rate(F.col("shares")).alias("r")).agg(F.sum(F.col("shares")[0] * F.col("r")), F.sum("r"), F.min("r")).first()
        assert sums[2] >= 1
        return sums[0] / sums[1]

    assert abs(reached(0.6) - 0.6) < 0.002
    with pytest.warns(UserWarning, match="can't reach"):
        assert 0.6 < reached(0.8) < 0.7


def test_mixture_without_labels_and_of_nothing(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None), (2, "c")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (9, 1)], "doc_id long, domain int")
    rates = mixing_rates(docs, labels, {1: 0.5, 0: 0.5}).collect()
    assert sorted((r.doc_id, r.rate) for r in rates) == [(1, 1.0), (2, 1.0), (2, 1.0)]
    assert mixing_rates(docs.limit(0), labels, {1: 0.9, 0: 0.1}).isEmpty()


@pytest.mark.parametrize("most_sent", [0, 10])
def test_dropped_documents_go_and_all_others_stay(spark, most_sent):
    docs = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (None, "c"), (3, "d"), (4, "e")], "doc_id long, text string")
    verdicts = spark.createDataFrame([(1, False), (2, True), (2, False), (None, False), (3, True)], "doc_id long, kept boolean")
    kept = kept_documents(docs, verdicts, most_sent).collect()
    assert sorted((r.text for r in kept)) == ["b", "b", "c", "d", "e"]


def test_texts_without_letters_have_no_language(spark):
    texts = ["½ ²", "①②③", "12 !", "", None, "ab"]
    train = spark.createDataFrame([(i, "ab cd", "en") for i in range(5)], "doc_id long, text string, lang string")
    asked = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.lang_pred for r in detect_languages(asked, learn_languages(train)).collect()}
    assert got == {0: "und", 1: "und", 2: "und", 3: "und", 4: "und", 5: "en"}
