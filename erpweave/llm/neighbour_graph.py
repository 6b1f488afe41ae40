"""Approximate nearest neighbours by cosine: a graph of close vectors, and greedy search along it.

The graph is built by NN-descent. Vectors that fall into the same cells of a few random partitions
give every vector its first neighbours. Then, again and again, all vectors that name the same
neighbour meet there and become candidates for each other: neighbours of neighbours are likely
neighbours. A search starts at a vector's own neighbours and follows the links of the best ones found
until none of them leads closer.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erpweave.llm.arrow_groups import best_per_row, matrix, runs, whole_groups
from erpweave.session import shared_folder

#: Vectors of a cell that are compared with each other at a time.
CELL_ROWS = 1024
#: Pivots of one level; cells of larger tables combine several levels.
MAX_PIVOTS = 256
#: A cell with more than this share of the sample is dealt to several tasks.
HOT_SHARE = 0.01
PARTS = 1024

GRAPH = "id long, unit binary, neighbours array<long>, closeness array<float>"
STATE = "query long, reached array<long>, closeness array<float>, links array<array<long>>, seen array<long>, next array<long>"


@dataclass
class Effort:
    """How hard to try: neighbours kept per vector, random partitions, rounds of descent, vectors that may
    meet at one, candidates each gets there, and, for searches, vectors kept in view and followed at once."""

    neighbours: int = 24
    partitions: int = 12
    rounds: int = 2
    meeting: int = 48
    candidates: int = 12
    view: int = 192
    followed: int = 64


def complete(vector: str):
    """Whether a vector has components, all of them finite, and isn't zero."""
    broken = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return (F.size(vector) > 0) & ~F.exists(vector, broken) & F.exists(vector, lambda x: x != 0)


def unit_vectors(rows: DataFrame) -> DataFrame:
    """``id`` and ``unit``, the vector at length 1 in single precision, which is fine enough to rank by."""

    def shorten(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = np.array(batch["vector"].to_pylist(), float).reshape(batch.num_rows, -1)
            vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            yield pa.record_batch([batch["id"], pa.array([v.tobytes() for v in vectors.astype("f4")], pa.binary())], names=["id", "unit"])

    return rows.select("id", "vector").mapInArrow(shorten, "id long, unit binary")


def partitions(units: DataFrame, count: int, times: int) -> DataFrame:
    """Every vector with its cell in each of several random partitions, as rows of ``cell``, ``id`` and
    ``unit``. Cells hold about half of CELL_ROWS; crowded ones are dealt to several parts."""
    drawn = matrix(pa.array([r.unit for r in units.orderBy(F.xxhash64("id")).limit(20_000).collect()]), "f4")
    wanted = 2 * count / CELL_ROWS
    levels = max(1, int(np.ceil(np.log(max(wanted, 1)) / np.log(MAX_PIVOTS))))
    pivots_each = max(1, round(wanted ** (1 / levels)))
    times = times if pivots_each > 1 else 1
    random = np.random.default_rng(0)
    pivots = [[drawn[random.integers(len(drawn), size=pivots_each)] for _ in range(levels)] for _ in range(times)]

    def cells(vectors: np.ndarray, time: int) -> np.ndarray:
        cell = np.full(len(vectors), time, np.int64)
        for level in pivots[time]:
            cell = cell * MAX_PIVOTS + np.argmax(vectors @ level.T, axis=1)
        return cell

    crowded: dict[int, int] = {}
    for time in range(times):
        for cell, seen in zip(*np.unique(cells(drawn, time), return_counts=True)):
            if seen > HOT_SHARE * len(drawn):
                crowded[int(cell)] = int(np.clip(count * seen / len(drawn) / (4 * CELL_ROWS), 1, PARTS))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, ids = matrix(batch["unit"], "f4"), batch["id"].to_numpy()
            for time in range(times) if len(ids) else ():
                cell = cells(vectors, time)
                parts = np.array([crowded.get(c, 1) for c in cell.tolist()])
                yield pa.record_batch([pa.array(cell * PARTS + (ids + time) % parts), batch["id"], batch["unit"]], names=["cell", "id", "unit"])

    return units.mapInArrow(place, "cell long, id long, unit binary")


def closest(vectors: np.ndarray, ids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` closest others of each vector and how close they are. Equals are told apart by chance,
    or a thousand copies would all name the same few."""
    near = vectors @ vectors.T
    near[ids[:, None] == ids] = -np.inf
    most = min(most, len(ids) - 1)
    shaken = near + np.random.default_rng(int(ids[0]) & 0xFFFF).random(near.shape, np.float32) * 1e-7
    column = np.argpartition(-shaken, most - 1, axis=1)[:, :most]
    return ids[column], np.take_along_axis(near, column, axis=1)


def linked(ids: np.ndarray, units: pa.Array, found: list[np.ndarray], near: list[np.ndarray]) -> pa.RecordBatch:
    sizes = np.cumsum([0, *(len(f) for f in found)])
    lists = lambda parts, kind: pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(np.concatenate(parts), kind))
    return pa.record_batch([pa.array(ids), units, lists(found, pa.int64()), lists(near, pa.float32())], names=["id", "unit", "neighbours", "closeness"])


def within_cells(cells: DataFrame, most: int) -> DataFrame:
    """The closest vectors of the same cell, compared CELL_ROWS at a time while a sorted cell passes by."""

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, held, size = None, [], 0

        def flush(some: int) -> Iterator[pa.RecordBatch]:
            nonlocal held, size
            table = pa.Table.from_batches(held)
            rows, rest = table.slice(0, some), table.slice(some)
            held, size = rest.to_batches(), rest.num_rows
            ids, units = rows["id"].to_numpy(), rows["unit"].combine_chunks()
            found, near = closest(matrix(units, "f4"), ids, most) if len(ids) > 1 else (np.zeros((len(ids), 0), int),) * 2
            yield linked(ids, units, list(found), list(near))

        for batch in batches:
            keys = batch["cell"].to_numpy()
            for start, end in runs(keys):
                if keys[start] != cell and size:
                    yield from flush(size)
                cell = keys[start]
                held.append(batch.slice(start, end - start))
                size += end - start
                while size >= 1.5 * CELL_ROWS:  # so that what is left at the end isn't a handful
                    yield from flush(CELL_ROWS)
        if size:
            yield from flush(size)

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(link, GRAPH)


def merged(links: DataFrame, most: int) -> DataFrame:
    """One row per vector with the ``most`` closest of all neighbours found for it."""

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "id"):
            ids, first = np.unique(table["id"].to_numpy(), return_index=True)
            lists = table["neighbours"].combine_chunks()
            owner = np.repeat(np.searchsorted(ids, table["id"].to_numpy()), lists.value_lengths().to_numpy())
            other, near = lists.flatten().to_numpy(), table["closeness"].combine_chunks().flatten().to_numpy()
            order = np.lexsort((other, owner))
            owner, other, near = owner[order], other[order], near[order]
            fresh = np.r_[True, (owner[1:] != owner[:-1]) | (other[1:] != other[:-1])] if len(owner) else np.zeros(0, bool)
            owner, other, near = owner[fresh], other[fresh], near[fresh]
            best = best_per_row(owner, near, (other * 0x9E3779B1 + ids[owner] * 0x85EBCA77) & 0xFFFFFFFF, most)
            edges = np.searchsorted(owner[best], np.arange(1, len(ids)))
            yield linked(ids, table["unit"].combine_chunks().take(pa.array(first)), np.split(other[best], edges), np.split(near[best], edges))

    return links.repartition("id").sortWithinPartitions("id", F.col("unit").desc_nulls_last()).mapInArrow(merge, GRAPH)


def descend(graph: DataFrame, effort: Effort, time: int) -> DataFrame:
    """One round of NN-descent: vectors that name the same neighbour meet there, and each gets the closest
    of the others as candidates. No more than ``effort.meeting`` meet at a vector, drawn anew every round."""
    named = graph.select("id", "unit", F.array_min("closeness").alias("worst"), F.explode(F.array_append("neighbours", F.col("id"))).alias("at"))
    drawn = Window.partitionBy("at").orderBy(F.col("at") != F.col("id"), F.xxhash64("id", F.lit(time)))
    meeting = named.withColumn("place", F.row_number().over(drawn)).where(F.col("place") <= effort.meeting).drop("place")

    def introduce(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "at"):
            ids, vectors = table["id"].to_numpy(), matrix(table["unit"], "f4")
            worst = table["worst"].to_numpy().astype("f4")
            who, found, near = [], [], []
            for start, end in runs(table["at"].to_numpy()):
                if end - start > 1:
                    others, close = closest(vectors[start:end], ids[start:end], effort.candidates)
                    better = close > worst[start:end, None]
                    for row in np.flatnonzero(better.any(axis=1)):
                        who.append(ids[start + row])
                        found.append(others[row, better[row]])
                        near.append(close[row, better[row]])
            if who:
                yield linked(np.array(who), pa.nulls(len(who), pa.binary()), found, near)

    candidates = meeting.sortWithinPartitions("at").mapInArrow(introduce, GRAPH)
    return merged(graph.unionByName(candidates), effort.neighbours)


def build_graph(units: DataFrame, count: int, effort: Effort) -> DataFrame:
    """Every vector with its neighbours, closest first."""
    cells = partitions(units, count, effort.partitions)
    graph = merged(within_cells(cells, effort.neighbours), effort.neighbours).checkpoint()
    for time in range(effort.rounds if count > CELL_ROWS else 0):  # a single cell has compared all
        graph = descend(graph, effort, time).checkpoint()
    return graph


def search(graph: DataFrame, queries: DataFrame, effort: Effort) -> DataFrame:
    """The ``effort.view`` closest vectors that greedy search finds for each of a bounded number of
    ``queries``, rows of the graph: ``query``, ``reached`` and ``closeness``."""
    spark = graph.sparkSession
    rows = queries.select("id", "unit").collect()
    ids = np.array(sorted(r.id for r in rows))
    vectors = {r.id: r.unit for r in rows}
    asked = spark.sparkContext.broadcast((ids, matrix(pa.array([vectors[i] for i in ids.tolist()]), "f4")))
    nodes = graph.select("id", "unit", "neighbours")

    def approach(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, wanted = asked.value
        for batch in batches:
            query = batch["query"].to_numpy()
            near = np.einsum("ij,ij->i", matrix(batch["unit"], "f4"), wanted[np.searchsorted(known, query)]) if len(query) else np.zeros(0)
            closer = np.flatnonzero(near > batch["least"].to_numpy())
            there = batch.take(pa.array(closer))
            yield pa.record_batch([there["query"], there["id"], pa.array(near[closer], pa.float32()), there["neighbours"]], names=["query", "node", "near", "neighbours"])

    def look_on(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "query"):
            states = []
            for start, end in runs(table["query"].to_numpy()):
                group = table.slice(start, end - start)
                old = next((r for r in group.filter(group["reached"].is_valid()).to_pylist()), None)
                new = group.filter(group["node"].is_valid())
                reached = np.array((old["reached"] if old else []) + new["node"].to_pylist(), np.int64)
                near = np.array((old["closeness"] if old else []) + new["near"].to_pylist(), np.float32)
                links = (old["links"] if old else []) + new["neighbours"].to_pylist()
                best = np.lexsort((reached, -near))[: effort.view]
                follow = [b for b in best.tolist() if links[b]][: effort.followed]
                seen = np.array(old["seen"] if old else [], np.int64)
                ahead = np.setdiff1d([x for b in follow for x in links[b]], seen).astype(np.int64)
                for b in follow:
                    links[b] = []
                states.append((group["query"][0].as_py(), reached[best], near[best], [links[b] for b in best.tolist()], np.concatenate([seen, ahead]), ahead))
            names = ["query", "reached", "closeness", "links", "seen", "next"]
            kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.float32()), pa.list_(pa.list_(pa.int64())), pa.list_(pa.int64()), pa.list_(pa.int64())]
            yield pa.record_batch([pa.array(list(column), kind) for column, kind in zip(zip(*states), kinds)], names=names)

    start = queries.select(
        F.col("id").alias("query"), F.array().cast("array<long>").alias("reached"), F.array().cast("array<float>").alias("closeness"),
        F.array().cast("array<array<long>>").alias("links"), F.array("id").alias("seen"), F.col("neighbours").alias("next"),
    )
    state = start.withColumn("seen", F.array_union("seen", "next"))
    while True:
        full = F.when(F.size("reached") >= effort.view, F.array_min("closeness")).otherwise(F.lit(-2.0)).cast("float")
        ahead = state.select("query", full.alias("least"), F.explode("next").alias("id"))
        found = ahead.join(nodes, "id").select("query", "least", "id", "unit", "neighbours").mapInArrow(
            approach, "query long, node long, near float, neighbours array<long>"
        )
        both = state.drop("next").unionByName(found, allowMissingColumns=True)
        state = both.repartition("query").sortWithinPartitions("query").mapInArrow(look_on, STATE).checkpoint()
        if state.where(F.size("next") > 0).isEmpty():
            return state.select("query", "reached", "closeness")


def nearest_neighbours(
    rows: DataFrame, is_query: str, most: int = 5, effort: Effort | None = None, queries_at_once: int = 50_000
) -> DataFrame:
    """The ``most`` closest other rows of every query by cosine, approximately.

    ``rows`` has ``id`` and ``vector``, an array of numbers; ``is_query`` is an SQL condition on ``id``. Returns
    ``query_id``, ``rank`` (from 1), ``id`` and ``score``, the cosine in double precision from the vectors as
    they are; equal scores are ranked by smaller id. Rows without an id and vectors that are null, empty,
    zero or have a null or infinite component take no part, nor do those of another length than most. Of rows
    that repeat an id the least vector counts. Queries are searched ``queries_at_once``, which bounds
    what is broadcast. Tables of up to CELL_ROWS vectors are searched exactly; an empty one gives no rows.
    """
    effort = effort or Effort()
    spark = rows.sparkSession
    shared_folder(spark)
    wide = rows.select("id", F.col("vector").cast("array<double>").alias("vector")).where("id IS NOT NULL").where(complete("vector"))
    wide = wide.groupBy("id").agg(F.min("vector").alias("vector"))
    lengths = wide.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, id long, score double")
    wide = wide.where(F.size("vector") == lengths["n"])
    graph = build_graph(unit_vectors(wide).checkpoint(), lengths["count"], effort)
    queries = graph.where(is_query)
    blocks = -(-queries.count() // queries_at_once)
    found = None
    for block in range(blocks):
        part = search(graph, queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block), effort)
        found = part if found is None else found.unionByName(part)
    if found is None:
        return spark.createDataFrame([], "query_id long, rank int, id long, score double")
    # single precision may swap close ones, so more than asked for are measured again
    pairs = found.select("query", F.explode(F.slice("reached", 1, 4 * most + 12)).alias("id"))
    asked = wide.where(is_query).select(F.col("id").alias("query"), F.col("vector").alias("asked"))
    dot = lambda a, b: F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    score = dot("asked", "vector") / F.sqrt(dot("asked", "asked")) / F.sqrt(dot("vector", "vector"))
    measured = pairs.join(wide, "id").join(asked, "query").select(F.col("query").alias("query_id"), "id", score.alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return measured.withColumn("rank", rank).where(F.col("rank") <= most).select("query_id", "rank", "id", "score")
