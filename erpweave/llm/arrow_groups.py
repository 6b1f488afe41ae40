"""Arrow batches of sorted rows, cut where a key changes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables that hold all rows of their keys, from batches sorted by ``key``. A table is as large as a
    batch and one group at most, so memory is bounded by the largest group."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        last = int(np.searchsorted(keys, keys[-1]))  # where the batch's last key begins
        if held and (last or held[-1].column(key)[-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        elif last:
            yield pa.Table.from_batches([batch.slice(0, last)])
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def matrix(column: pa.ChunkedArray | pa.Array, kind: str) -> np.ndarray:
    """Rows of equally long binary values as numbers of type ``kind``."""
    return np.array([np.frombuffer(v, kind) for v in column.to_pylist()]).reshape(len(column), -1)


def runs(keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of each run of equal values."""
    edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
    yield from zip(edges[:-1], edges[1:]) if len(keys) else ()


def best_per_row(row: np.ndarray, score: np.ndarray, ident: np.ndarray, most: int) -> np.ndarray:
    """Positions of the ``most`` highest scores of each row, best first, equal ones by smaller id."""
    order = np.lexsort((ident, -score, row))
    row = row[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    return order[rank < most]
