"""Cross-tokenizer alignment: which tokens of two vocabularies cover the same text.

Both tokenizers cut the same bytes. Where a token of each ends at one place, the two are linked, and
the text between two such places is a group of tokens that correspond as a whole. How often a pair of
ids is linked in the corpus tells how well they match.

The distinct pairs get a minimal perfect hash, so that counts are plain vectors indexed by it. Tasks
count into vectors of their own, which are summed in a tree. A second pass aligns the documents again
and looks the counts up; each slot's key is compared, so no pair is taken for another. Token ids are
stored between the passes, since encoding costs far more than aligning.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.perfect_hash import PerfectHash
from eventide.llm.tokens import encoder, read_ranks
from eventide.llm.vectors import SCHEMA, count_keys, segments, tree_sum
from eventide.session import new_work_dir

BATCH = 500
COUNTS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


@lru_cache(maxsize=1)
def _pieces(model: bytes) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes]]:
    """The piece tokenizer and the bytes of each of its ids."""
    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = [tokenizer.id_to_piece(i) for i in range(tokenizer.get_piece_size())]
    return tokenizer, [bytes([int(name[3:5], 16)]) if tokenizer.is_byte(i) else name.replace("▁", " ").encode()
                       for i, name in enumerate(names)]


class Vocabularies:
    """The sizes in bytes of all tokens of both vocabularies, and the text of each id."""

    def __init__(self, ranks: bytes, model: bytes):
        a = encoder(ranks).encoding
        self.size_a = np.array([len(a.decode_single_token_bytes(i)) for i in range(a.n_vocab)])
        self.size_b = np.array([len(piece) for piece in _pieces(model)[1]])
        most = max(len(self.size_a), len(self.size_b))
        self.id_type = "<u2" if most <= 1 << 16 else "<u4"
        width = len(str(most))
        self.digits = np.array([str(i) for i in range(most)], f"S{width}").view(np.uint8).reshape(most, width)


class Aligned:
    """The tokens of some documents end to end, and the links between them."""

    def __init__(self, vocabularies: Vocabularies, a: pa.Array, b: pa.Array):
        self.v = vocabularies
        (self.a, self.first_a), (self.b, self.first_b) = self._ids(a), self._ids(b)
        end_a, end_b = np.cumsum(self.v.size_a[self.a]), np.cumsum(self.v.size_b[self.b])
        ends = np.zeros((2, int(end_a[-1]) + 1 if len(end_a) else 1), bool)
        ends[0, end_a], ends[1, end_b] = True, True
        self.linked_a, self.linked_b = ends[1, end_a], ends[0, end_b]
        self.last_a, self.last_b = np.flatnonzero(self.linked_a), np.flatnonzero(self.linked_b)
        #: one number for each linked pair of ids
        self.pairs = self.a[self.last_a] * np.int64(len(self.v.size_b)) + self.b[self.last_b]
        #: where each document's links start
        self.first = np.searchsorted(self.last_a, self.first_a)

    def _ids(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = np.frombuffer(b"".join(column.to_pylist()), self.v.id_type).astype(np.int64)
        sizes = [0] + [len(x) // int(self.v.id_type[2]) for x in column.to_pylist()]
        return ids, np.cumsum(sizes)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """The sum over each document's links."""
        total = np.append(0, np.cumsum(values, dtype=np.int64))
        return total[self.first[1:]] - total[self.first[:-1]]

    def groups(self) -> list[str]:
        """Each document's groups as text: ``a1,a2|b1;a3|b2,b3``."""
        group_a, group_b = (np.cumsum(linked) - linked for linked in (self.linked_a, self.linked_b))
        at_a = np.arange(len(self.a)) + np.append(0, self.last_b + 1)[group_a]
        at_b = np.arange(len(self.b)) + self.last_a[group_b] + 1
        cells = np.zeros((len(self.a) + len(self.b), 1 + self.v.digits.shape[1]), np.uint8)
        cells[at_a, 1:], cells[at_b, 1:] = self.v.digits[self.a], self.v.digits[self.b]
        cells[:, 0] = ord(",")
        cells[at_a[np.append(0, self.last_a[:-1] + 1)] if len(self.a) else at_a, 0] = ord(";")
        cells[at_b[np.append(0, self.last_b[:-1] + 1)] if len(self.b) else at_b, 0] = ord("|")
        first = self.first_a + self.first_b
        cells[first[:-1][np.diff(first) > 0], 0] = 0
        used = cells != 0
        bounds = np.append(0, np.cumsum(np.count_nonzero(used, axis=1)))[first]
        text = cells[used].tobytes().decode()
        return [text[low:high] for low, high in zip(bounds[:-1], bounds[1:])]


def _encode(docs: DataFrame, ranks: bytes, model: bytes, id_type: str) -> DataFrame:
    """Token ids of both vocabularies for each row; none where they don't give back the text."""
    shared = docs.sparkSession.sparkContext.broadcast((ranks, model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plain = encoder(shared.value[0]).encode_plain
        tokenizer, table = _pieces(shared.value[1])
        for batch in batches:
            for low in range(0, batch.num_rows, BATCH):
                part = batch.slice(low, BATCH)
                texts = [text or "" for text in part.column(1).to_pylist()]
                a, b = [], []
                for text, ids in zip(texts, tokenizer.encode(texts, num_threads=1)):
                    # the byte vocabulary gives back every text; pieces may not
                    same = text and b"".join([table[i] for i in ids]) == b" " + text.encode()
                    a.append(plain(" " + text).astype(id_type).tobytes() if same else b"")
                    b.append(np.array(ids, id_type).tobytes() if same else b"")
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(a, pa.binary()), pa.array(b, pa.binary())], ["doc_id", "a", "b"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, a binary, b binary")


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low in range(0, batch.num_rows, BATCH):
            yield batch.slice(low, BATCH)


def align_documents(docs: DataFrame, ranks_path: str, model_path: str, block_pairs: int = 4_000_000,
                    counting_tasks: int = 64) -> DataFrame:
    """Align the tokens of a byte-level vocabulary (a) and a piece vocabulary (b) in whole texts.

    One row per row of ``docs``: doc_id, n_a and n_b (tokens), n_groups, n_links, n_best (links whose pair
    is the most frequent one of its b id in the corpus, ties included), count_sum (the pairs' corpus-wide
    counts, over all links) and groups (``a1,a2|b1;a3|b2,b3``). Both tokenizers get the text behind one
    space. Null and empty texts, and texts that the pieces don't give back exactly, have no tokens.

    Counts cover all documents. Pairs are looked up in blocks of about ``block_pairs``, so the memory of a
    task is bounded for any number of pairs. ``counting_tasks`` is the number of vectors summed.
    """
    spark, path = docs.sparkSession, new_work_dir(docs.sparkSession, "token-alignment")
    ranks, model = read_ranks(ranks_path), read_ranks(model_path)
    vocabularies = spark.sparkContext.broadcast(Vocabularies(ranks, model))
    (_encode(docs, ranks, model, vocabularies.value.id_type).withColumn("row", F.monotonically_increasing_id())
     .write.option("compression", "zstd").parquet(f"{path}/tokens"))
    tokens = spark.read.parquet(f"{path}/tokens")

    def pairs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return count_keys(Aligned(vocabularies.value, *part.columns).pairs for part in _parts(batches))

    tokens.select("a", "b").mapInArrow(pairs_of, "key long, n long").withColumnRenamed("key", "pair").write.parquet(f"{path}/pairs")
    pairs = spark.read.parquet(f"{path}/pairs")
    distinct = pairs.select("pair").distinct()
    blocks = 1 + distinct.count() // block_pairs
    block = F.pmod(F.xxhash64("pair"), F.lit(blocks))
    tables, best = [], np.zeros(len(vocabularies.value.size_b), np.int64)
    for number in range(blocks):
        keys = PerfectHash(distinct.where(block == number).toArrow()["pair"].to_numpy())
        counts = _counts(pairs.where(block == number), keys, counting_tasks)
        np.maximum.at(best, keys.keys % len(best), counts)
        tables.append(spark.sparkContext.broadcast((keys, counts)))
    best_counts = spark.sparkContext.broadcast(best)

    def look_up(aligned: Aligned, table: tuple[PerfectHash, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        slots, known = table[0].find(aligned.pairs)
        counts = np.where(known, table[1][slots], 0) if len(table[1]) else np.zeros(len(slots), np.int64)
        top = known & (counts == best_counts.value[aligned.b[aligned.last_b]])
        return aligned.sums(top), aligned.sums(counts)

    def partial(table) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in _parts(batches):
                sums = look_up(Aligned(vocabularies.value, *part.columns[:2]), table.value)
                yield pa.RecordBatch.from_arrays([part.column(2), *map(pa.array, sums)], ["row", "n_best", "count_sum"])
        return tokens.select("a", "b", "row").mapInArrow(run, "row long, n_best long, count_sum long")

    source, last = tokens.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")}), tables.pop()
    if tables:
        others = partial(tables[0])
        for table in tables[1:]:
            others = others.union(partial(table))
        source = tokens.join(others.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")), "row")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            aligned = Aligned(vocabularies.value, *part.columns[1:3])
            n_best, count_sum = look_up(aligned, last.value)
            links = np.diff(aligned.first)  # tokens are never empty, so each group ends in one link
            columns = [np.diff(aligned.first_a), np.diff(aligned.first_b), links, links,
                       n_best + part.column(3).to_numpy(), count_sum + part.column(4).to_numpy()]
            yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, columns), pa.array(aligned.groups(), pa.string())],
                                             ["doc_id", *COUNTS, "groups"])

    kind = dict(docs.dtypes)["doc_id"]
    return source.select("doc_id", "a", "b", "n_best", "count_sum").mapInArrow(
        describe, f"doc_id {kind}, {', '.join(f'{c} long' for c in COUNTS)}, groups string")


def _counts(pairs: DataFrame, keys: PerfectHash, tasks: int) -> np.ndarray:
    """The corpus-wide count of each hashed pair, by slot."""
    size = len(keys.keys)
    shared = pairs.sparkSession.sparkContext.broadcast(keys)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            slots, known = shared.value.find(batch.column(0).to_numpy())
            np.add.at(total, slots[known], batch.column(1).to_numpy()[known])
        yield segments(total, TaskContext.get().partitionId())

    return tree_sum(pairs.coalesce(tasks).mapInArrow(count, SCHEMA), size, np.int64, tasks)
