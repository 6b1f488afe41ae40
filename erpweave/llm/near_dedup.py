"""Near duplicates: documents whose sets of word shingles overlap by four fifths or more.

Steps, each over all documents:

1. Every text becomes the set of its distinct word shingles, a b-bit MinHash signature of that
   set and the hashes of its bands. Texts with the same set are one node from here on.
2. Sets that share a band meet in its bucket. There the packed signatures are compared by counting
   bits; sets that may be similar are joined into groups.
3. Within each group the full sets are compared, which settles every link exactly.

Buckets and groups of any size are split into blocks that are compared pairwise, so no task holds
a whole one. A task answers with the tree that connects what it found similar, never with all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erpweave.operators.components import connected_components
from erpweave.session import shared_folder

SIMILAR_PERCENT = 80
# With these, a pair at exactly 80 % shares no band once in 300,000 times.
BANDS, ROWS = 32, 5
BITS = 4
# Five standard deviations of the estimate below 80 %: no pair is lost to it in practice.
MAYBE_SIMILAR = 0.8 - 5 * 0.033
BLOCK = 1024

_random = np.random.default_rng(20_240_229)
_FACTORS = _random.integers(0, 1 << 31, BANDS * ROWS, np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, BANDS * ROWS, np.uint32)
_PLACES = _random.integers(0, 1 << 63, 8, np.uint64) * np.uint64(2) + np.uint64(1)
_NIBBLE_ONES = np.uint64(0x1111111111111111)


def shingle_set(text: str | None, words_each: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles; a shorter text is one shingle, an empty one none."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if len(words) < words_each:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), seed=len(words))] if words else [], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - words_each + 1
    shingles = np.zeros(n, np.uint64)
    for k in range(words_each):
        shingles += (hashes[k : k + n] ^ (hashes[k : k + n] >> np.uint64(31))) * _PLACES[k]
    shingles ^= shingles >> np.uint64(29)
    shingles *= _PLACES[7]
    return np.unique(shingles ^ (shingles >> np.uint64(32)))


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set that isn't empty."""
    values = (shingles >> np.uint64(16)).astype(np.uint32)
    least = np.full(BANDS * ROWS, np.iinfo(np.uint32).max)
    for at in range(0, len(values), 1024):
        least = np.minimum(least, (values[at : at + 1024] * _FACTORS[:, None] + _SHIFTS[:, None]).min(axis=1))
    return least.astype(np.uint32)


def packed_low_bits(least: np.ndarray) -> bytes:
    """The low four bits of each minimum, sixteen to an integer of 64 bits."""
    low = (least & np.uint32(15)).astype(np.uint64).reshape(-1, 16)
    return np.bitwise_or.reduce(low << np.arange(0, 64, 4, dtype=np.uint64), axis=1).tobytes()


def band_hashes(least: np.ndarray) -> np.ndarray:
    rows = least.reshape(BANDS, ROWS).astype(np.uint64)
    mixed = (rows * _PLACES[:ROWS]).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64) * _PLACES[6]
    return ((mixed ^ (mixed >> np.uint64(30))) * _PLACES[7]).view(np.int64)


def estimated_similarity(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity of a signature to each of many, corrected for low bits that agree by chance."""
    differ = one ^ others
    differ |= differ >> np.uint64(2)
    differ |= differ >> np.uint64(1)
    unequal = np.bitwise_count(differ & _NIBBLE_ONES).sum(axis=1, dtype=np.int64)
    chance = 1 / (1 << BITS)
    return (1 - unequal / (BANDS * ROWS) - chance) / (1 - chance)


def trees(n: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each of n items the first item that it is connected with.

    ``similar(i, rest)`` says which of ``rest`` are similar to item i. Items already reached are not
    asked for again, so a group of mutual copies takes few comparisons.
    """
    root = np.arange(n)
    rest = np.arange(1, n)
    queue = [0] if n else []
    first = 0
    while len(rest):
        if not queue:
            first, rest = int(rest[0]), rest[1:]
            queue = [first]
            continue
        near = similar(queue.pop(), rest)
        reached = rest[near]
        root[reached] = first
        queue += reached.tolist()
        rest = rest[~near]
    return root


def shingle_sets(documents: DataFrame, words_each: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_key`` (128-bit hash of the set), ``signature`` and ``bands``."""

    def signed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                shingles = shingle_set(text.as_py(), words_each)
                if not len(shingles):
                    rows.append((0, None, None, None))
                    continue
                least = minima(shingles)
                rows.append((len(shingles), xxhash.xxh3_128_digest(shingles), packed_low_bits(least), band_hashes(least)))
            columns = zip(*rows) if rows else [[]] * 4
            types = [pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64())]
            arrays = [batch["doc_id"], *(pa.array(c, t) for c, t in zip(columns, types))]
            yield pa.record_batch(arrays, names=["doc_id", "n_shingles", "set_key", "signature", "bands"])

    schema = "doc_id long, n_shingles long, set_key binary, signature binary, bands array<long>"
    return documents.select("doc_id", "text").mapInArrow(signed, schema)


def in_blocks(members: DataFrame, group: str, size: str) -> DataFrame:
    """Deal the members of each group into blocks and repeat them for every pair of blocks.

    A group of up to BLOCK members is one block. ``size`` is a column with the group's size.
    """
    blocks = F.ceil(F.col(size) / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("set_key", F.lit(1)), blocks).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.when(blocks > 1, blocks - 1).otherwise(0)),
        lambda other: F.struct(F.least(own, other).alias("low"), F.greatest(own, other).alias("high")),
    )
    return members.withColumn("block", F.explode(pairs)).withColumn("pair", F.xxhash64(group, "block.low", "block.high")).drop("block")


def runs(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each key, from batches that are sorted by it."""
    held: list[pa.Table] = []
    for batch in batches:
        table = pa.Table.from_batches([batch])
        keys = table[key].to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)] if len(keys) else [0]
        for a, b in zip(cuts, cuts[1:]):
            if held and held[-1][key][0].as_py() != keys[a]:
                yield pa.concat_tables(held)
                held = []
            held.append(table.slice(a, b - a))
    if held:
        yield pa.concat_tables(held)


def linked(keys: list[bytes], root: np.ndarray) -> Iterator[tuple[bytes, bytes]]:
    """Each item that was reached from another, and that other one also under its own name."""
    for i in np.flatnonzero(root != np.arange(len(root))).tolist():
        yield keys[i], keys[root[i]]
        yield keys[root[i]], keys[root[i]]


def links_table(links: set[tuple[bytes, bytes]]) -> pa.RecordBatch:
    nodes, groups = zip(*sorted(links)) if links else ([], [])
    return pa.record_batch([pa.array(nodes, pa.binary()), pa.array(groups, pa.binary())], names=["node", "group"])


def maybe_similar(sets: DataFrame) -> DataFrame:
    """Links ``node``, ``group`` between sets that share a band and whose signatures look similar."""

    def compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links: set[tuple[bytes, bytes]] = set()
        for bucket in runs(batches, "pair"):
            keys = bucket["set_key"].to_pylist()
            signatures = np.frombuffer(b"".join(bucket["signature"].to_pylist()), np.uint64).reshape(len(keys), -1)
            near = lambda i, rest: estimated_similarity(signatures[i], signatures[rest]) >= MAYBE_SIMILAR
            links.update(linked(keys, trees(len(keys), near)))
            if len(links) > 100_000:
                yield links_table(links)
                links.clear()
        yield links_table(links)

    buckets = sets.select("set_key", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where(F.col("members") > 1)
    members = buckets.join(shared, "bucket").join(sets.select("set_key", "signature"), "set_key")
    dealt = in_blocks(members, "bucket", "members").select("pair", "set_key", "signature")
    return dealt.repartition("pair").sortWithinPartitions("pair", "set_key").mapInArrow(compared, "node binary, group binary").distinct()


def similar_sets(sets: list[np.ndarray]) -> np.ndarray:
    """Which pairs of sets overlap enough, as a matrix, by counting all shared shingles."""
    sizes = np.array([len(s) for s in sets])
    values, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    common = times > 1
    place = np.cumsum(common) - 1
    row, column = row[common[column]], place[column[common[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float64)
    width = 4096
    for at in range(0, int(common.sum()), width):
        a, b = np.searchsorted(column, [at, at + width])
        part = np.zeros((len(sets), width), np.float32)
        part[row[a:b], column[a:b] - at] = 1
        shared += part @ part.T
    return 100 * shared >= SIMILAR_PERCENT * (sizes[:, None] + sizes - shared)


def confirmed(documents: DataFrame, groups: DataFrame, words_each: int) -> DataFrame:
    """Links between the sets of each group that really are similar.

    ``groups`` has ``set_key``, ``first_id`` (a document with this set) and ``component``.
    """

    def compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, "pair"):
            found = {}
            for key, text in zip(group["set_key"].to_pylist(), group["text"]):
                shingles = shingle_set(text.as_py(), words_each)
                if xxhash.xxh3_128_digest(shingles) == key:  # another text may have the same doc_id
                    found[key] = shingles
            if len(found) > 1:
                similar = similar_sets(list(found.values()))
                yield links_table(set(linked(list(found), trees(len(found), lambda i, rest: similar[i, rest]))))

    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    dealt = in_blocks(groups.join(sizes, "component"), "component", "members").select("pair", "set_key", "first_id")
    texts = documents.select(F.col("doc_id").alias("first_id"), "text")
    rows = texts.join(dealt, "first_id").select("pair", "set_key", "text")
    return rows.repartition("pair").sortWithinPartitions("pair", "set_key").mapInArrow(compared, "node binary, group binary").distinct()


def near_duplicates(documents: DataFrame, words_each: int = 5) -> DataFrame:
    """The group of near duplicates that each document belongs to.

    Two documents are linked when they share 80 % or more of their distinct shingles of
    ``words_each`` words. ASCII letters are compared in lower case and words end at ASCII white
    space. Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id that can be
    reached over links) and ``kept`` (doc_id equals component_id). Documents without words or
    without a doc_id are linked with nothing. Rows that repeat a doc_id with the same text share
    its verdict.
    """
    shared_folder(documents.sparkSession)
    signed = shingle_sets(documents, words_each).checkpoint()
    named = signed.where(F.col("doc_id").isNotNull() & F.col("set_key").isNotNull())
    sets = named.groupBy("set_key").agg(
        F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.first("signature").alias("signature"), F.first("bands").alias("bands")
    ).checkpoint()
    firsts = sets.select("set_key", "first_id", "copies")

    def components(links: DataFrame) -> DataFrame:
        return connected_components(links.select("node"), links).withColumnRenamed("node", "set_key")

    groups = components(maybe_similar(sets).checkpoint()).join(firsts, "set_key")
    links = confirmed(documents, groups.select("set_key", "first_id", "component"), words_each).checkpoint()
    joined = firsts.join(components(links), "set_key", "left")
    least = joined.where(F.col("component").isNotNull()).groupBy("component").agg(F.min("first_id").alias("least_id"))
    verdicts = (
        joined.where((F.col("copies") > 1) | F.col("component").isNotNull())
        .join(least, "component", "left")
        .select("set_key", F.coalesce("least_id", "first_id").alias("least_id"))
    )
    component_id = F.when(F.col("doc_id").isNotNull(), F.coalesce("least_id", "doc_id"))
    return signed.join(verdicts, "set_key", "left").select(
        "doc_id", "n_shingles", component_id.alias("component_id"), F.col("doc_id").eqNullSafe(component_id).alias("kept")
    )
