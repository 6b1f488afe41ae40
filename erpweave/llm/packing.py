"""Packing documents into training sequences of a fixed length, by the sum-of-squares rule."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from erpweave.llm.tokens import encoder

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED = PIECES + ", sequence_id long, offset long"


def cut(n_ids: int, length: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces: whole ones of ``length``, the rest in front."""
    first = n_ids % length
    bounds = ([0] if first else []) + list(range(first, n_ids + 1, length))
    return [(a, b - a) for a, b in zip(bounds, bounds[1:])]


def token_pieces(documents: DataFrame, tokenizer: str, length: int, end_id: int) -> DataFrame:
    """The pieces of every document's token ids: ``doc_id``, ``piece`` (from 0), ``start``,
    ``length`` and the crc32 of its ids. Each document ends with ``end_id``, so a null or empty
    text is a piece of one id. Only documents of more than ``length`` ids have several pieces.
    """

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer, keeps_spaces=True)
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encode.ids(text.as_py() or "") + end
                rows += [
                    (doc_id, k, start, n, zlib.crc32(ids[4 * start : 4 * (start + n)]))
                    for k, (start, n) in enumerate(cut(len(ids) // 4, length))
                ]
            columns = zip(*rows) if rows else [[]] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select("doc_id", "text").mapInArrow(pieces, PIECES)


class OpenSequences:
    """Sequences that still have room, by the size of their gap.

    A piece goes where the sum of the squared counts of gaps becomes smallest, which keeps gaps
    of many sizes at hand. A new sequence is opened only when the piece fits nowhere.
    """

    def __init__(self, length: int):
        self.length = length
        self.count = np.zeros(length + 1, np.int64)
        self.by_gap: list[list[int]] = [[] for _ in range(length + 1)]
        self.opened = 0

    def place(self, size: int) -> tuple[int, int]:
        """The sequence and the offset there for a piece of ``size`` ids."""
        gaps = np.flatnonzero(self.count[size:]) + size
        if len(gaps):
            left = gaps - size
            change = np.where(left > 0, 2 * self.count[left] + 1, 0) - 2 * self.count[gaps]
            gap = int(gaps[np.argmin(change)])
            sequence = self.by_gap[gap].pop()
            self.count[gap] -= 1
        else:
            gap, sequence = self.length, self.opened
            self.opened += 1
        if gap > size:
            self.by_gap[gap - size].append(sequence)
            self.count[gap - size] += 1
        return sequence, self.length - gap


def pack(pieces: DataFrame, length: int, rows_per_group: int = 50_000) -> DataFrame:
    """Give each piece a ``sequence_id`` and its ``offset`` there; sequences are filled without gaps.

    Pieces are dealt evenly into groups of about ``rows_per_group`` and each group is packed by
    itself, longest pieces first, so a task holds only its open sequences. A group leaves at most
    a few sequences short. Groups are sorted, so a repeated task packs them the same way again.
    """

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        room = OpenSequences(length)
        first_id = TaskContext.get().partitionId() << 40
        for batch in batches:
            places = [room.place(size) for size in batch["length"].to_pylist()]
            sequence = pa.array([first_id + s for s, _ in places], pa.int64())
            offset = pa.array([o for _, o in places], pa.int64())
            yield pa.record_batch([*batch.columns, sequence, offset], names=[*batch.schema.names, "sequence_id", "offset"])

    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    groups = math.ceil(max(pieces.count(), 1) / rows_per_group)
    dealt = pieces.select(*columns).repartition(groups, *columns)
    return dealt.sortWithinPartitions(dealt["length"].desc(), *columns[:2], "ids_crc32").mapInArrow(packed, PACKED)


def pack_documents(documents: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack every document into sequences of at most ``length`` token ids.

    Returns the pieces with their place: ``doc_id, piece, start, length, ids_crc32, sequence_id,
    offset``. The pieces are checkpointed, so texts are encoded once.
    """
    return pack(token_pieces(documents, tokenizer, length, end_id).checkpoint(), length)
