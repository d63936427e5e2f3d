"""Similarity join on word shingles with a count-vector R-tree.

A document is its set of distinct hashed shingles. The shingles fall into 64 groups by hash, and a
document is the point of its group counts. Two documents share at most the sum, over the groups, of
the lesser count; a tree node keeps the greatest count of each group below it, which bounds what any
document below can share. Pairs whose bound allows the wanted similarity are compared exactly.

Such bounds prune well only among documents that are somewhat alike, so documents first meet in
buckets: 24 bands of three min-hashes. A pair at similarity 0.85 shares a bucket except with
probability 1e-10 (0.8: 3e-8). Equal sets count once, whatever their number. The pairs that the tree
lets through in the buckets connect documents to candidate groups, each text is sent once to its
group, and a second tree with exact comparison finds the links. Groups and buckets of any size are
dealt out in pairs of parts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm.components import connected_components
from eventide.llm.groups import bounds_of, deal_pairs, map_groups
from eventide.llm.texts import LOWER, annotate, chunks, grams, lists, mix
from eventide.session import new_work_dir

GROUPS = 64
BANDS, ROWS = 24, 3
LEAF = 32
_FACTORS = np.random.default_rng(7).integers(1, 1 << 62, (BANDS, ROWS), np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of each text, end to end, and where each text's begin."""
    sets, sizes = [], [0]
    for chunk in chunks(column, LOWER):
        hashes = chunk.hashes()
        runs = grams(hashes, words)
        for low, high in zip(chunk.first[:-1], chunk.first[1:]):
            if high - low < words:
                found = grams(hashes[low:high], high - low) + np.uint64(high - low) if high > low else runs[:0]
            else:
                found = np.unique(runs[low:high - words + 1])
            sets.append(found)
            sizes.append(len(found))
    return np.concatenate(sets) if sets else np.zeros(0, np.uint64), np.cumsum(sizes)


def group_counts(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The point of each text: how many of its shingles fall into each group."""
    n = len(bounds) - 1
    at = np.repeat(np.arange(n), np.diff(bounds)) * GROUPS + (sets >> np.uint64(58)).astype(np.int64)
    return np.bincount(at, minlength=n * GROUPS).reshape(n, GROUPS).astype(np.int32)


def _sketch(column: pa.Array, words: int) -> list[pa.Array]:
    sets, bounds = shingle_sets(column, words)
    n = np.diff(bounds)
    some = np.flatnonzero(n)
    ids, keys = np.zeros(len(n), np.uint64), np.zeros((len(n), BANDS), np.uint64)
    if len(some):
        at = bounds[:-1][some]
        ids[some] = np.add.reduceat(mix(sets ^ np.uint64(1)), at)
        for band in range(BANDS):
            key = np.full(len(some), band, np.uint64)
            for factor in _FACTORS[band]:
                key = mix(key * factor + np.minimum.reduceat(sets * factor, at))
            keys[some, band] = key
    counts = group_counts(sets, bounds)
    return [pa.array(n), pa.array(ids.view(np.int64), mask=n == 0),
            lists(keys.view(np.int64).reshape(-1), np.arange(len(n) + 1) * BANDS),
            pa.array([row.tobytes() for row in counts], pa.binary())]


def _may_link(overlap: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether an intersection of ``overlap`` reaches the similarity, for the sum of two set sizes."""
    return (100 + percent) * overlap.astype(np.int64) >= percent * sizes


class CountTree:
    """A packed two-level R-tree over count vectors in order of their sums."""

    def __init__(self, points: np.ndarray, percent: int):
        self.percent, self.size = percent, points.sum(axis=1, dtype=np.int64)
        self.order = np.argsort(self.size, kind="stable")
        self.points = points[self.order]
        starts = np.arange(0, len(points), LEAF)
        self.upper = np.maximum.reduceat(self.points, starts)
        self.least = self.size[self.order][starts]

    def search(self, point: int) -> tuple[np.ndarray, np.ndarray]:
        """Points that may be similar to ``point``, and the most each can share with it."""
        mine, size = self.points[point], self.size[self.order[point]]
        leaves = np.flatnonzero(_may_link(np.minimum(self.upper, mine).sum(axis=1), self.least + size, self.percent))
        at = (leaves[:, None] * LEAF + np.arange(LEAF)).reshape(-1)
        at = at[at < point]
        shared = np.minimum(self.points[at], mine).sum(axis=1)
        good = _may_link(shared, self.size[self.order[at]] + size, self.percent)
        return at[good], shared[good]

    def links(self, verify: Callable[[int, int], bool] | None = None) -> list[tuple[int, int]]:
        """Pairs that connect exactly what all verified pairs would connect."""
        label, found = np.arange(len(self.order)), []
        for i in range(1, len(self.order)):
            at, shared = self.search(i)
            while len(at):
                best = int(np.argmax(shared))
                j = at[best]
                if verify is None or verify(self.order[i], self.order[j]):
                    found.append((self.order[i], self.order[j]))
                    label[label == label[j]] = label[i]
                    left = label[at] != label[i]
                else:
                    left = np.arange(len(at)) != best
                at, shared = at[left], shared[left]
        return found


def _edges(ids: np.ndarray, pairs: list[tuple[int, int]] | np.ndarray) -> pa.RecordBatch:
    a, b = np.array(pairs, np.int64).reshape(-1, 2).T
    return pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])


def _candidates(buckets: pa.Table, percent: int) -> Iterator[pa.RecordBatch]:
    """Connect the sets of each bucket that the bound lets through."""
    keys, ids = (buckets[c].to_numpy() for c in ("cell", "set_id"))
    points = np.frombuffer(b"".join(buckets["counts"].to_pylist()), np.int32).reshape(-1, GROUPS)
    size = points.sum(axis=1, dtype=np.int64)
    bounds = bounds_of(keys)
    n = np.repeat(np.diff(bounds), np.diff(bounds))
    small = n <= 8
    for ahead in range(1, 8):  # many buckets hold few sets: compare them side by side
        i = np.flatnonzero((keys[ahead:] == keys[:-ahead]) & small[ahead:])
        if len(i):
            shared = np.minimum(points[i], points[i + ahead]).sum(axis=1)
            i = i[_may_link(shared, size[i] + size[i + ahead], percent)]
            yield _edges(ids, np.stack([i, i + ahead], axis=1))
    for low, high in zip(bounds[:-1], bounds[1:]):
        if high - low > 8:
            yield _edges(ids[low:high], CountTree(points[low:high], percent).links())


def _verified(groups: pa.Table, words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Connect the texts of each candidate group whose shingle sets are similar enough."""
    keys, ids = (groups[c].to_numpy() for c in ("cell", "set_id"))
    bounds = bounds_of(keys)
    for low, high in zip(bounds[:-1], bounds[1:]):
        sets, at = shingle_sets(groups["text"].slice(low, high - low), words)

        def similar(i: int, j: int) -> bool:
            a, b = sets[at[i]:at[i + 1]], sets[at[j]:at[j + 1]]
            both = len(np.intersect1d(a, b, assume_unique=True))
            return 100 * both >= percent * (len(a) + len(b) - both)

        yield _edges(ids[low:high], CountTree(group_counts(sets, at), percent).links(similar))


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: doc_id, text_key, n_shingles, component_id and is_first.

    Two documents link when ``percent`` of the union of their shingle sets is in both. A text with
    fewer than ``words`` words is one shingle; a null or empty one has none and links with nothing.
    ``component_id`` is the least doc_id that links reach; null ids count only if there is no other.
    ``text_key`` tells rows with one doc_id but different texts apart, and ``is_first`` marks the row
    of each component (and its exact repeats) that has this id. Sets are told apart by 64-bit hashes.
    """
    spark, path = docs.sparkSession, new_work_dir(docs.sparkSession, "shingle-join")
    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("text_key"), "text")
    annotate(texts, "text", lambda column: _sketch(column, words), [
        T.StructField("n_shingles", T.LongType()), T.StructField("set_id", T.LongType()),
        T.StructField("keys", T.ArrayType(T.LongType())), T.StructField("counts", T.BinaryType()),
    ]).drop("text").write.parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    (rows.where("set_id is not null").groupBy("set_id").agg(
        F.min(first).alias("first"), F.first("n_shingles").alias("n_shingles"),
        F.first("keys").alias("keys"), F.first("counts").alias("counts")).write.parquet(f"{path}/sets"))
    sets = spark.read.parquet(f"{path}/sets")

    keys = sets.select("set_id", F.explode("keys").alias("key"), F.lit(1).alias("one"))
    shared = keys.groupBy("key").count().where("count > 1").select("key")
    buckets = deal_pairs(keys.join(shared, "key"), "key", "one", "set_id", 16384)
    buckets = buckets.select("cell", "set_id").join(sets.select("set_id", "counts"), "set_id")
    close = map_groups(buckets, "cell", lambda t: _candidates(t, percent), "a long, b long")
    groups = connected_components(close)

    members = groups.select(F.col("node").alias("set_id"), "component").join(
        sets.select("set_id", "first.text_key", "n_shingles"), "set_id")
    members = deal_pairs(members, "component", "n_shingles", "set_id", 4_000_000).select("cell", "set_id", "text_key")
    compared = texts.select("text_key", "text").join(members.hint("shuffle_hash"), "text_key").drop("text_key")
    linked = map_groups(compared, "cell", lambda t: _verified(t, words, percent), "a long, b long")
    found = connected_components(linked)

    named = sets.select("set_id", "first").join(found.withColumnRenamed("node", "set_id"), "set_id", "left")
    named = named.select("set_id", "first", F.coalesce("component", "set_id").alias("component"))
    least = named.groupBy("component").agg(F.min("first").alias("least"))
    named = named.join(least, "component").select("set_id", "least")
    return (rows.join(named, "set_id", "left").select(
        "doc_id", "text_key", "n_shingles", F.when(F.col("least").isNull(), F.col("doc_id")).otherwise(F.col("least.doc_id")).alias("component_id"),
        F.coalesce(F.col("text_key") == F.col("least.text_key"), F.lit(True)).alias("is_first")))
