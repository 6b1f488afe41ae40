"""Token ids on disk, compressed by a grammar: frequent pairs of ids become symbols of their own.

A table of the store has one row per shard, a run of documents in ascending doc_id order:

- ``part`` and ``shard``: the order of the shards; ``n_ids``: how many ids the shard stands for;
  ``ids_before``: ids of the earlier shards of its part
- ``doc_ids``, and ``doc_symbols``: where each document begins in ``symbols``
- ``rules``: pairs of symbols; rule k says what symbol FIRST_RULE + k stands for
- ``rule_lengths``: how many ids each rule expands to, so a position is found without expanding
- ``symbols``: the compressed ids, documents one after the other

``rules``, ``rule_lengths`` and ``symbols`` are little-endian unsigned 32-bit integers. No symbol spans two documents, so
each document can be expanded by itself.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erpweave.llm.tokens import encoder

FIRST_RULE = 1 << 24
SHARD_IDS = 2_000_000
FEWEST_REPEATS = 8
MAX_ROUNDS = 8

STORE = (
    "part int, shard int, n_ids long, ids_before long, doc_ids array<long>, doc_symbols array<long>, "
    "rules binary, rule_lengths binary, symbols binary"
)
_SLOTS = 19


def replace_pairs(symbols: np.ndarray, starts: np.ndarray, next_rule: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One round: the frequent pairs as new rules, the shorter symbols and the documents' new starts.

    ``starts`` marks the first symbol of each document. Where frequent pairs overlap, the more
    frequent one is replaced.
    """
    left, right = symbols[:-1], symbols[1:]
    slot = (left * np.uint32(0x9E3779B1) ^ right * np.uint32(0x85EBCA77)) >> np.uint32(32 - _SLOTS)
    count = np.bincount(slot, minlength=1 << _SLOTS).astype(np.int32)[slot]  # of the pair, and of others in its slot at times
    count[starts[1:]] = 0
    padded = np.concatenate([[0], count, [0]])
    chosen = np.flatnonzero((count >= FEWEST_REPEATS) & (count > padded[:-2]) & (count >= padded[2:]))
    pairs = left[chosen].astype(np.uint64) << np.uint64(32) | right[chosen]
    distinct, which, times = np.unique(pairs, return_inverse=True, return_counts=True)
    frequent = times >= FEWEST_REPEATS
    number = np.cumsum(frequent) - 1 + next_rule
    here = frequent[which]
    chosen, which = chosen[here], which[here]
    symbols, keep = symbols.copy(), np.ones(len(symbols), bool)
    symbols[chosen] = number[which]
    keep[chosen + 1] = False
    rules = np.stack([distinct[frequent] >> np.uint64(32), distinct[frequent] & np.uint64(0xFFFFFFFF)], axis=1).astype(np.uint32)
    return rules, symbols[keep], starts[keep]


def compress(ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rules, symbols and the marked starts of documents; rounds go on while they shorten by 2 %."""
    rules = np.zeros((0, 2), np.uint32)
    symbols = ids
    for _ in range(MAX_ROUNDS):
        before = len(symbols)
        if before < 2:
            break
        more, symbols, starts = replace_pairs(symbols, starts, FIRST_RULE + len(rules))
        rules = np.concatenate([rules, more])
        if len(symbols) > 0.98 * before:
            break
    return rules, symbols, starts


def rule_lengths(rules: np.ndarray) -> np.ndarray:
    """How many ids each rule stands for; a rule uses only earlier ones."""
    lengths = np.ones(len(rules), np.int64)
    part = np.where(rules >= FIRST_RULE, rules - np.uint32(FIRST_RULE), 0)
    is_rule = rules >= FIRST_RULE
    while len(rules):
        longer = np.where(is_rule, lengths[part], 1).sum(axis=1)
        if (longer == lengths).all():
            break
        lengths = longer
    return lengths.astype(np.uint32)


def unfolded(symbols: np.ndarray, rules: np.ndarray) -> np.ndarray:
    """The ids that the symbols stand for, by unfolding rules level by level."""
    while (at := np.flatnonzero(symbols >= FIRST_RULE)).size:
        times = np.ones(len(symbols), np.int64)
        times[at] = 2
        pairs = rules[symbols[at] - np.uint32(FIRST_RULE)]
        first = at + np.arange(len(at))
        symbols = np.repeat(symbols, times)
        symbols[first], symbols[first + 1] = pairs[:, 0], pairs[:, 1]
    return symbols


def expand(symbols: np.ndarray, rules: np.ndarray) -> np.ndarray:
    """The ids that the symbols stand for: each rule is unfolded once and then copied."""
    if not len(rules):
        return symbols
    pool = unfolded(np.arange(FIRST_RULE, FIRST_RULE + len(rules), dtype=np.uint32), rules)
    lengths = rule_lengths(rules).astype(np.int64)
    at = np.flatnonzero(symbols >= FIRST_RULE)
    rule = symbols[at] - np.uint32(FIRST_RULE)
    sizes = np.ones(len(symbols), np.int64)
    sizes[at] = lengths[rule]
    ids = np.repeat(symbols, sizes)
    goes_to = (np.cumsum(sizes) - sizes)[at]
    comes_from = (np.cumsum(lengths) - lengths)[rule]
    for k in range(int(lengths.max())):
        longer = lengths[rule] > k
        if not longer.all():
            rule, goes_to, comes_from = rule[longer], goes_to[longer], comes_from[longer]
        ids[goes_to + k] = pool[comes_from + k]
        if not len(rule):
            break
    return ids


def store_rows(documents: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """The table of the store for all documents, each ended by ``end_id``; a null text is empty."""

    def stored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer, keeps_spaces=False)
        end = end_id.to_bytes(4, "little")
        part = TaskContext.get().partitionId()
        shard, doc_ids, texts, held, before = 0, [], [], 0, 0

        def row() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), "<u4")
            starts = np.zeros(len(ids), bool)
            starts[np.cumsum([0, *(len(t) // 4 for t in texts[:-1])])] = True
            rules, symbols, starts = compress(ids, starts)
            values = [part, shard, len(ids), before, doc_ids, np.flatnonzero(starts), rules.tobytes(), rule_lengths(rules).tobytes(), symbols.tobytes()]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), *[pa.binary()] * 3]
            return pa.record_batch([pa.array([v], t) for v, t in zip(values, types)], names=STORE.replace(",", "").split()[::2])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encode.ids(text.as_py() or "") + end
                doc_ids.append(doc_id)
                texts.append(ids)
                held += len(ids) // 4
                if held >= SHARD_IDS:
                    yield row()
                    shard, doc_ids, texts, held, before = shard + 1, [], [], 0, before + held
        if doc_ids:
            yield row()

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(stored, STORE)


def write_tokens(documents: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Encode every document and write the store as Parquet files into a new ``folder``."""
    store_rows(documents, tokenizer, end_id).write.parquet(folder)


def read_tokens(store: DataFrame) -> DataFrame:
    """Every document of a store: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and the crc32 of its ids, from the expanded shards."""

    def opened(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                rules = np.frombuffer(row["rules"], "<u4").reshape(-1, 2)
                lengths = np.frombuffer(row["rule_lengths"], "<u4")
                symbols = np.frombuffer(row["symbols"], "<u4")
                is_rule = symbols >= FIRST_RULE
                sizes = np.ones(len(symbols), np.int64)
                sizes[is_rule] = lengths[symbols[is_rule] - np.uint32(FIRST_RULE)]
                bounds = np.concatenate([[0], np.cumsum(sizes)])[[*row["doc_symbols"], len(symbols)]]
                ids = expand(symbols, rules).astype("<u4").tobytes()
                sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(bounds, bounds[1:])]
                columns = [pa.array(c, pa.int64()) for c in (row["doc_ids"], row["first"] + bounds[:-1], np.diff(bounds), sums)]
                yield pa.record_batch(columns, names=["doc_id", "start", "n_tokens", "ids_crc32"])

    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = store.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    first = parts.select("part", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("first"))
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    # a row per part, that is per task that wrote: a few kilobytes for thousands of tasks
    placed = store.join(F.broadcast(first), "part").withColumn("first", F.col("first") + F.col("ids_before"))
    return placed.mapInArrow(opened, schema)
