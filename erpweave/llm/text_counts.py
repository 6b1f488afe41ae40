"""Counts that describe how a text is written: words, symbols and repetition."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_MIX = 0x9E3779B97F4A7C15  # an odd multiplier that spreads bits
_WEIGHTS = [np.uint64(pow(_MIX, k + 1, 1 << 64)) for k in range(WINDOW)]


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of eight found twice or more in the text, the first one included."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(n, np.uint64)
    for k, weight in enumerate(_WEIGHTS):
        windows += hashes[k : k + n] * weight
    ordered = np.sort(windows)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    starts = np.isin(windows, again)
    steps = np.zeros(len(words) + 1, np.int64)
    steps[:n] += starts
    steps[WINDOW : WINDOW + n] -= starts
    return int((np.cumsum(steps) > 0).sum())


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """The values of COUNTS for one text; words are divided by ASCII white space only."""
    if not text:
        return 0, 0, 0, 0, 0
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def with_text_counts(documents: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` of every document and the counts of its whole text, as longs."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([text_counts(text.as_py()) for text in batch["text"]], np.int64).reshape(-1, len(COUNTS))
            columns = [batch[c] for c in keep] + [pa.array(c) for c in rows.T]
            yield pa.record_batch(columns, names=[*keep, *COUNTS])

    schema = documents.select(*keep).schema
    for name in COUNTS:
        schema = schema.add(name, "long")
    return documents.select(*keep, "text").mapInArrow(counted, schema)
