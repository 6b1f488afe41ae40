"""Token ids, packing and the token store: exact round trips on texts made up for the test."""

from __future__ import annotations

import zlib
from collections import defaultdict
from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from erpweave.llm.packing import cut, pack_documents
from erpweave.llm.token_store import compress, expand, read_tokens, rule_lengths, write_tokens
from erpweave.llm.tokens import WordwiseEncoder, tokenizer_file
from erpweave.session import new_work_folder, shared_folder

ODD = [" ", "  ", "\n", "\t", "a", "The", "é", "é", "'s", "it's", "12", "!!", "<|endoftext|>", " ", "\x1c", "\r\n", "漢字", ".", "É", "Σ", "İ", "\u0301", "½", "?!", "'"]
FILES = {"byte_bpe_50k.json": True, "word_bpe_49k.json": False}


@pytest.fixture(scope="module")
def encoders():
    return {name: WordwiseEncoder(tokenizer_file(name), spaces) for name, spaces in FILES.items()}


def _whole(encoder, text):
    return np.array(encoder.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(ODD), max_size=12))
def test_word_by_word_ids_equal_those_of_the_whole_text(encoders, pieces):
    for encoder in encoders.values():
        assert encoder.ids("".join(pieces)) == _whole(encoder, "".join(pieces))


def test_plain_words_go_straight_to_the_model(monkeypatch):
    text = "a Harbour harbour. Caf\u00e9, \u00c9COLE?! \u0130zmir. it's 12% \u03a3\u03a3. don't... x....... \u01c5a stra\u00dfe; i\u0307. A\u0301b. o\u00aa."
    for name, spaces in FILES.items():
        encoder = WordwiseEncoder(tokenizer_file(name), spaces)
        whole, asked, encode = _whole(encoder, text), [], encoder._encode
        monkeypatch.setattr(encoder, "_encode", lambda pieces: asked.extend(pieces) or encode(pieces))
        assert encoder.ids(text) == whole
        assert {"12%", "it's"} <= {a.strip() for a in asked}
        assert not any(word in a for a in asked for word in ("arbour", "Caf", "COLE", "stra"))


def test_a_word_seen_with_other_marks_is_tokenized_once():
    text = "go harbour harbour, harbour. harbour?! harbour"
    for name, spaces in FILES.items():
        encoder = WordwiseEncoder(tokenizer_file(name), spaces)
        whole, asked, model = _whole(encoder, text), [], encoder.model
        encoder.model = SimpleNamespace(tokenize=lambda form: asked.append(form) or model.tokenize(form))
        assert encoder.ids(text) == whole
        assert sum("harbour" in form for form in asked) == 1


def test_cut_leaves_the_rest_in_front():
    assert cut(5, 4) == [(0, 1), (1, 4)]
    assert cut(8, 4) == [(0, 4), (4, 4)]
    assert cut(1, 4) == [(0, 1)]


TEXTS = [(1, None), (2, ""), (3, "one two three"), (3, "one two three"), (5, "word " * 900), (None, "no id"), (7, "x y " * 20)]


def test_packing_places_every_piece_without_gaps(spark, encoders):
    shared_folder(spark)
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string")
    rows = pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), length=64).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append(r)
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 64
    ids = encoders["byte_bpe_50k.json"].ids("word " * 900) + bytes(4)
    for r in pieces[5]:
        assert r.ids_crc32 == zlib.crc32(ids[4 * r.start : 4 * (r.start + r.length)])
    assert sum(r.length for r in pieces[5]) == len(ids) // 4
    assert [r.length for r in pieces[1] + pieces[2]] == [1, 1] and len(pieces[3]) == 2
    assert pack_documents(docs.limit(0), tokenizer_file("byte_bpe_50k.json")).count() == 0


def test_grammar_expands_to_the_same_ids():
    rng = np.random.default_rng(2)
    ids = np.concatenate([np.tile(rng.integers(0, 50, 12), 400), rng.integers(0, 9, 5_000), np.zeros(300)]).astype(np.uint32)
    starts = np.zeros(len(ids), bool)
    starts[[0, 17, 4_000, len(ids) - 1]] = True
    rules, symbols, marks = compress(ids, starts)
    assert len(symbols) < len(ids) / 2 and len(rules)
    assert (expand(symbols, rules) == ids).all()
    bounds = [*np.flatnonzero(marks), len(symbols)]
    wanted = [*np.flatnonzero(starts), len(ids)]
    for a, b, c, d in zip(bounds, bounds[1:], wanted, wanted[1:]):
        assert (expand(symbols[a:b], rules) == ids[c:d]).all()
    assert [len(expand(np.array([(1 << 24) + k], np.uint32), rules)) for k in range(len(rules))] == rule_lengths(rules).tolist()


def test_store_gives_back_every_document(spark, encoders):
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string")
    folder = new_work_folder(spark, "tokens-test")
    write_tokens(docs, folder, tokenizer_file("word_bpe_49k.json"), end_id=2)
    rows = sorted(read_tokens(spark.read.parquet(folder)).collect(), key=lambda r: r.start)
    start = 0
    for r, (doc_id, text) in zip(rows, sorted(TEXTS, key=lambda t: (t[0] or 0))):
        ids = encoders["word_bpe_49k.json"].ids(text or "") + (2).to_bytes(4, "little")
        assert (r.doc_id, r.start, r.n_tokens, r.ids_crc32) == (doc_id, start, len(ids) // 4, zlib.crc32(ids))
        start += r.n_tokens
    assert len(rows) == len(TEXTS)
