"""Hard negatives: rows of another label that are almost as close to an anchor as its own kind.

An inverted multi-index finds them exactly. Each half of a vector is assigned to the nearest centre of
its own codebook; two codes make a cell. An anchor's score with any row of a cell is at most the sum of
two half-scores, each the score with the centre plus the anchor's length times the cell's radius. A heap
gives the cells in falling order of that sum, so an anchor is done once the next cell can't hold
anything better than what it has.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erpweave.llm.arrow_groups import best_per_row, matrix, runs
from erpweave.session import shared_folder

#: Rows of a cell that are compared at a time; a larger cell is split into as many parts as it needs.
BLOCK_ROWS = 2048
#: Cells that an anchor visits before it knows how good a row must be.
FIRST_CELLS = 16
#: Anchors whose vectors are compared with a block in one step.
ANCHORS_AT_ONCE = 256

ROWS = "spot long, is_anchor boolean, id long, label long, vector binary, lows array<double>, highs array<double>"
HITS = "anchor long, span int, id long, score double"


@dataclass
class Index:
    """Centres and radii of both halves, the parts of each cell, and the rows with their place."""

    centers: list[np.ndarray]
    radii: list[np.ndarray]
    parts: np.ndarray
    rows: DataFrame


def learn_centers(points: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``points`` by k-means; every centre starts at a point and keeps its place when it has none left."""
    centers = points[np.linspace(0, len(points) - 1, min(count, len(points))).astype(int)].copy()
    for _ in range(rounds):
        nearest = nearest_center(points, centers)
        sizes = np.bincount(nearest, minlength=len(centers))
        sums = np.zeros_like(centers)
        np.add.at(sums, nearest, points)
        centers[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centers


def nearest_center(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return np.argmin((centers**2).sum(axis=1) - 2 * points @ centers.T, axis=1)


def build_index(rows: DataFrame, max_sample: int = 20_000, max_codes: int = 256) -> Index:
    """Index all ``rows`` (``id``, ``label``, ``vector``). Only the centres come from a sample, of at most
    ``max_sample`` rows; radii cover every row. There are about 50 rows to a cell, but at most
    ``max_codes`` codes per half."""
    drawn = rows.select("vector").orderBy(F.xxhash64("id")).limit(max_sample).collect()
    sample = np.array([r["vector"] for r in drawn], float)
    codes = int(np.clip(np.sqrt(rows.count() / 50), 1, max_codes))
    half = sample.shape[1] // 2
    centers = [learn_centers(sample[:, :half], codes), learn_centers(sample[:, half:], codes)]

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = np.array(batch["vector"].to_pylist(), float).reshape(batch.num_rows, -1)
            columns = [batch["id"], batch["label"], pa.array([p.tobytes() for p in points], pa.binary())]
            for part, known in zip((points[:, :half], points[:, half:]), centers):
                code = nearest_center(part, known) if len(part) else np.zeros(0, int)
                columns += [pa.array(code, pa.int32()), pa.array(np.linalg.norm(part - known[code], axis=1))]
            yield pa.record_batch(columns, names=["id", "label", "vector", "code0", "far0", "code1", "far1"])

    placed = rows.select("id", "label", "vector").mapInArrow(
        place, "id long, label long, vector binary, code0 int, far0 double, code1 int, far1 double"
    ).checkpoint()
    cells = placed.groupBy("code0", "code1").agg(F.count(F.lit(1)).alias("n"), F.max("far0").alias("far0"), F.max("far1").alias("far1")).collect()
    radii = [np.zeros(len(c)) for c in centers]
    parts = np.zeros((len(centers[0]), len(centers[1])), np.int64)
    for cell in cells:
        parts[cell.code0, cell.code1] = -(-cell.n // BLOCK_ROWS)
        for side, (code, far) in enumerate(((cell.code0, cell.far0), (cell.code1, cell.far1))):
            radii[side][code] = max(radii[side][code], far)
    sizes = rows.sparkSession.createDataFrame([(c.code0, c.code1, int(parts[c.code0, c.code1])) for c in cells], "code0 int, code1 int, parts long")
    spot = spot_number(F.col("code0"), F.col("code1"), F.pmod(F.xxhash64("id"), F.col("parts")))
    return Index(centers, radii, parts, placed.join(sizes, ["code0", "code1"]).select(spot.alias("spot"), "id", "label", "vector"))


def spot_number(code0, code1, part):
    """One number for a part of a cell."""
    return (code0 * 4096 + code1) * (1 << 36) + part


def cells_by_bound(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """All pairs of codes by the sum of their half-scores, highest first, from a heap that holds one pair
    for every row of pairs begun."""
    by_first, by_second = np.argsort(-first, kind="stable"), np.argsort(-second, kind="stable")
    heap = [(-(first[by_first[0]] + second[by_second[0]]), 0, 0)]
    while heap:
        bound, i, j = heapq.heappop(heap)
        yield -bound, int(by_first[i]), int(by_second[j])
        for x, y in ((i, j + 1), *(((i + 1, 0),) if j == 0 else ())):
            if x < len(first) and y < len(second):
                heapq.heappush(heap, (-(first[by_first[x]] + second[by_second[y]]), x, y))


def visits(anchors: DataFrame, index: Index, begin: int, end: int | None) -> DataFrame:
    """The parts of cells that each anchor visits: from its ``begin``-th cell up to its ``end``-th, or until
    no cell can hold a score of at least the lowest of its ``lows``."""
    centers, radii, parts = index.centers, index.radii, index.parts
    half = centers[0].shape[1]

    def visit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spots, rows = [], []
            lows = batch["lows"].to_pylist()
            for row, vector in enumerate(matrix(batch["vector"], "f8")):
                bounds = [
                    c @ v + np.linalg.norm(v) * r for c, r, v in zip(centers, radii, (vector[:half], vector[half:]))
                ]
                slack = 1e-9 * (np.abs(bounds[0]).max() + np.abs(bounds[1]).max() + 1)  # for rounding
                lowest = min(lows[row])
                seen = 0
                for bound, i, j in cells_by_bound(*bounds):
                    if bound + slack < lowest or seen == end:
                        break
                    if parts[i, j]:
                        if seen >= begin:
                            spots += [spot_number(i, j, part) for part in range(parts[i, j])]
                            rows += [row] * int(parts[i, j])
                        seen += 1
            for start in range(0, len(rows), 10_000):
                there = batch.take(pa.array(rows[start : start + 10_000], pa.int64()))
                names = ["id", "label", "vector", "lows", "highs"]
                columns = [pa.array(spots[start : start + 10_000], pa.int64()), pa.array([True] * there.num_rows)]
                yield pa.record_batch([*columns, *(there[n] for n in names)], names=["spot", "is_anchor", *names])

    return anchors.select("id", "label", "vector", "lows", "highs").mapInArrow(visit, ROWS)


def compare(index: Index, visiting: DataFrame, same_label: bool, most: int) -> DataFrame:
    """The ``most`` best rows of every visited part for each anchor and span of scores. A part's rows come
    first and stay in memory while its visitors pass by, however many they are."""

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spot, held, block = None, [], None
        for batch in batches:
            spots = batch["spot"].to_numpy()
            visitor = batch["is_anchor"].to_numpy(zero_copy_only=False)
            for start, end in runs(spots * 2 + visitor):
                rows = batch.slice(start, end - start)
                if spots[start] != spot:
                    spot, held, block = spots[start], [], None
                if not visitor[start]:
                    held.append(rows)
                    continue
                if block is None:
                    table = pa.Table.from_batches(held)
                    block = table["id"].to_numpy(), table["label"].to_numpy(), matrix(table["vector"], "f8")
                for first in range(0, rows.num_rows, ANCHORS_AT_ONCE):
                    yield from hits(rows.slice(first, ANCHORS_AT_ONCE), *block)

    def hits(anchors: pa.RecordBatch, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Iterator[pa.RecordBatch]:
        who, scores = anchors["id"].to_numpy(), matrix(anchors["vector"], "f8") @ vectors.T
        fits = (anchors["label"].to_numpy()[:, None] == labels) == same_label
        fits &= who[:, None] != ids
        lows, highs = (np.array(anchors[n].to_pylist(), float) for n in ("lows", "highs"))
        for span in range(lows.shape[1]):
            row, column = np.nonzero(fits & (scores >= lows[:, span, None]) & (scores <= highs[:, span, None]))
            best = best_per_row(row, scores[row, column], ids[column], most)
            row, column = row[best], column[best]
            yield pa.record_batch(
                [pa.array(who[row]), pa.array(np.full(len(row), span, np.int32)), pa.array(ids[column]), pa.array(scores[row, column])],
                names=["anchor", "span", "id", "score"],
            )

    empty = F.lit(None).cast("array<double>")
    rows = index.rows.select("spot", F.lit(False).alias("is_anchor"), "id", "label", "vector", empty.alias("lows"), empty.alias("highs"))
    return rows.unionByName(visiting).repartition("spot").sortWithinPartitions("spot", "is_anchor").mapInArrow(score, HITS)


def best(hits: DataFrame, most: int) -> DataFrame:
    """The ``most`` best hits per anchor and span, with their ``rank`` from 1."""
    order = Window.partitionBy("anchor", "span").orderBy(F.desc("score"), "id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def certified(index: Index, anchors: DataFrame, same_label: bool, most: int) -> DataFrame:
    """The ``most`` highest scores within each span of every anchor, exactly.

    ``anchors`` has ``id``, ``label``, ``vector`` and the spans as ``lows`` and ``highs``. A first few cells
    tell how good a row must be; all cells that could hold such a row follow."""
    found = best(compare(index, visits(anchors, index, 0, FIRST_CELLS), same_label, most), most).checkpoint()
    full = found.where(F.col("rank") == most).groupBy("anchor").agg(F.map_from_entries(F.collect_list(F.struct("span", "score"))).alias("floors"))
    known = anchors.join(full.withColumnRenamed("anchor", "id"), "id", "left")
    floor = lambda low, span: F.greatest(low, F.coalesce(F.try_element_at("floors", span), low))
    raised = known.withColumn("lows", F.transform("lows", floor))
    more = compare(index, visits(raised, index, FIRST_CELLS, None), same_label, most)
    return best(found.drop("rank").unionByName(more), most).checkpoint()


def hard_negatives(
    rows: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 5, least_percent: int = 80
) -> DataFrame:
    """For every anchor and each of its closest rows of the same label, the closest rows of other labels
    that score no more than that row and at least ``least_percent`` % of it.

    ``rows`` has ``id``, an integer ``label`` and ``vector``, an array of whole numbers; the score is the inner
    product. ``is_anchor`` is an SQL condition on ``id``. Equal scores are ranked by smaller id. Rows
    without id, label or a complete finite vector take no part, nor do those whose vectors are of
    another length than most. Of rows that repeat an id, the one with the least vector counts. Anchors with
    fewer rows of their label get fewer positives; an empty table gives no rows.
    """
    spark = rows.sparkSession
    shared_folder(spark)
    broken = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = rows.where("id IS NOT NULL AND label IS NOT NULL AND size(vector) > 0").where(~F.exists("vector", broken))
    usable = usable.groupBy("id").agg(F.min(F.struct("vector", F.col("label").cast("long").alias("label"))).alias("v")).select("id", "v.*")
    lengths = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if lengths is None:
        return spark.createDataFrame([], result)
    index = build_index(usable.where(F.size("vector") == lengths["n"]))
    anchors = index.rows.where(is_anchor).select("id", "label", "vector")
    spans = lambda low, high: {"lows": low.cast("array<double>"), "highs": high.cast("array<double>")}
    everything = anchors.withColumns(spans(F.array(F.lit(float("-inf"))), F.array(F.lit(float("inf")))))
    closest = certified(index, everything, True, positives).select("anchor", F.col("id").alias("positive_id"), F.col("score").cast("long").alias("positive_score"), "rank")
    ranked = closest.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("rank", "positive_score", "positive_id"))).alias("near"))
    near = anchors.join(ranked.withColumnRenamed("anchor", "id"), "id")
    low = F.transform("near", lambda p: F.ceil(p.positive_score * least_percent / 100))
    windows = near.withColumns(spans(low, F.col("near.positive_score")))
    found = certified(index, windows, False, negatives)
    pairs = ranked.select("anchor", F.posexplode("near").alias("span", "p"))
    return found.join(pairs, ["anchor", "span"]).select(
        F.col("anchor").alias("anchor_id"), "p.positive_id", "rank", F.col("id").alias("negative_id"),
        "p.positive_score", F.col("score").cast("long").alias("negative_score"),
    )
