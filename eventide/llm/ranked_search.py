"""Ranked lexical search: the best documents for each item, by dense blocked matrix products.

A term is a run of letters and digits. Its weight falls with the number of documents that hold it, and
its impact in a document grows with its occurrences and falls with the document's length. A score is
the sum of weight times impact over an item's terms.

Items form blocks whose terms are a compact vocabulary. One scan of the documents counts how many hold
each of these terms. A second scan turns documents into tiles of impacts, multiplies them with tiles of
item weights, and keeps each item's best documents. All weights and impacts are integers, and no sum in
a product reaches 2^53, so the products in float64 are exact and equal scores are truly equal.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from eventide.llm.texts import TERMS, Chunk, chunks

DOC_TILE, ITEM_TILE = 1024, 128
_IMPACT_LIMIT = 10**6
#: An item's weights in one product add up to at most this much, so that its sums stay below 2^53.
WEIGHT_LIMIT = 2**53 // _IMPACT_LIMIT - 1
_NO_ID = np.iinfo(np.int64).max


def _found_terms(chunk: Chunk, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The vocabulary's terms in each text of a chunk: text, term and occurrences, in order."""
    hashes = chunk.hashes()
    term = np.searchsorted(vocabulary, hashes)
    known = vocabulary[np.minimum(term, len(vocabulary) - 1)] == hashes
    pairs, times = np.unique(chunk.doc[known] * len(vocabulary) + term[known], return_counts=True)
    return *np.divmod(pairs, len(vocabulary)), times


def _corpus_counts(docs: DataFrame, vocabulary: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and how many documents hold each vocabulary term."""
    shared, size = docs.sparkSession.sparkContext.broadcast(vocabulary), len(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 2, np.int64)
        for batch in batches:
            for chunk in chunks(batch.column(0), TERMS):
                total[:size] += np.bincount(_found_terms(chunk, shared.value)[1], minlength=size)
                total[size:] += np.count_nonzero(chunk.n_words), chunk.n_words.sum()
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["term", "n"])

    counted = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(size + 2, np.int64)
    total[counted["term"].to_numpy()] = counted["n"].to_numpy()
    return int(total[size]), int(total[size + 1]), total[:size]


def weight_slices(weights: np.ndarray, limit: int = WEIGHT_LIMIT) -> list[np.ndarray]:
    """Matrices that add up to ``weights`` (terms x items), with column sums of at most ``limit``."""
    sums = np.zeros((len(weights) + 1, weights.shape[1]), np.int64)
    np.cumsum(weights, axis=0, out=sums[1:])
    return [np.diff(np.clip(sums, low, low + limit), axis=0).astype(np.float64)
            for low in range(0, max(1, int(sums[-1].max(initial=0))), limit)]


class _Tile:
    """Some items of a block: the vocabulary terms they use, and the weights of these terms."""

    def __init__(self, items: list[np.ndarray], weights: np.ndarray):
        self.terms = np.unique(np.concatenate(items))
        table = np.zeros((len(self.terms), len(items)), np.int64)
        for i, terms in enumerate(items):
            np.add.at(table[:, i], np.searchsorted(self.terms, terms), weights[terms])
        self.slices = weight_slices(table)

    def scores(self, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, n_docs: int) -> np.ndarray:
        """Exact scores (documents x items) from the impacts of the terms found in a tile of documents."""
        at = np.minimum(np.searchsorted(self.terms, term), len(self.terms) - 1)
        known = self.terms[at] == term
        used, column = np.unique(at[known], return_inverse=True)
        dense = np.zeros((n_docs, len(used)))
        dense[doc[known], column] = impact[known]
        return sum((dense @ part[used]).astype(np.int64) for part in self.slices)


class _Best:
    """The ``top`` best documents of each item so far; equal scores by ascending id."""

    def __init__(self, n_items: int, top: int):
        self.top = top
        self.ids, self.scores = ([np.zeros(0, np.int64)] * n_items for _ in range(2))

    def add(self, item: int, ids: np.ndarray, scores: np.ndarray) -> None:
        least = self.scores[item][-1] if len(self.scores[item]) == self.top else 1
        good = np.flatnonzero(scores >= least)  # equal ones too: their ids may be lower
        if len(good):
            ids, scores = np.append(self.ids[item], ids[good]), np.append(self.scores[item], scores[good])
            order = np.lexsort((ids, -scores))[:self.top]
            self.ids[item], self.scores[item] = ids[order], scores[order]


def _rank_block(docs: DataFrame, ids: pa.Array, texts: pa.Array, item_type: str, top: int) -> DataFrame | None:
    hashes, first = [], [0]
    for chunk in chunks(texts, TERMS):
        hashes.append(chunk.hashes())
        first.extend(first[-1] + chunk.first[1:])
    vocabulary, term = np.unique(np.concatenate(hashes), return_inverse=True)
    if not len(vocabulary):
        return None
    n_docs, n_terms, holding = _corpus_counts(docs, vocabulary)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
    items = [term[a:b] for a, b in zip(first[:-1], first[1:])]
    some = [i for i, terms in enumerate(items) if len(terms)]
    tiles = [(some[i:i + ITEM_TILE], _Tile([items[j] for j in some[i:i + ITEM_TILE]], weights))
             for i in range(0, len(some), ITEM_TILE)]
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, tiles))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, tiles = shared.value
        best = _Best(len(items), top)
        for batch in batches:
            doc_ids = batch.column(0).fill_null(_NO_ID).to_numpy()
            for chunk in chunks(batch.column(1), TERMS):
                doc, term, times = _found_terms(chunk, vocabulary)
                length = np.array([75 + 25 * n * n_docs // max(1, n_terms) for n in chunk.n_words.tolist()])
                impact = 10**9 * times // (1000 * times + 12 * length[doc])
                for low in range(0, len(chunk.n_words), DOC_TILE):
                    high = min(low + DOC_TILE, len(chunk.n_words))
                    a, b = np.searchsorted(doc, (low, high))
                    named = doc_ids[chunk.low + low:chunk.low + high]
                    for numbers, tile in tiles:
                        scores = tile.scores(doc[a:b] - low, term[a:b], impact[a:b], high - low)
                        for column, item in enumerate(numbers):
                            best.add(item, named, scores[:, column])
        item = np.repeat(np.arange(len(items)), [len(i) for i in best.ids])
        found = np.concatenate(best.ids)
        yield pa.RecordBatch.from_arrays([
            pa.array(item), ids.take(pa.array(item)), pa.array(found, mask=found == _NO_ID), pa.array(np.concatenate(best.scores))],
            ["item", "item_id", "doc_id", "score"])

    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        search, f"item long, item_id {item_type}, doc_id long, score long")
    order = F.desc("score"), F.asc_nulls_last("doc_id")
    # first within parts of an item's documents, so that no task gets the findings of the whole corpus
    part = F.pmod(F.xxhash64("doc_id"), F.lit(64))
    for keys in (["item", part], ["item"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= top)
    return found.select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 20, block_words: int = 500_000) -> DataFrame:
    """The ``top`` best documents (doc_id, text) of each item (item_id, text): item_id, rank, doc_id, score.

    Only scores above 0 count, so an item may have fewer rows, and none if its text is null or has no
    term. Equal scores are ranked by ascending doc_id, null ids last. Repeated documents are each
    ranked. Repeated items count once; items with one id but different texts are ranked one by one.

    Items are dealt to blocks of about ``block_words`` words. Only a block's items and vocabulary are
    on the driver and in the tasks at a time, and each block scans the documents twice.
    """
    usable = items.where("text is not null").select("item_id", "text").distinct()
    words = usable.agg(F.sum(F.size(F.split("text", "[^0-9A-Za-z\x80-\U0010ffff]+")))).first()[0] or 0
    blocks, item_type = 1 + words // block_words, items.schema["item_id"].dataType
    result = None
    for block in range(blocks):
        rows = usable.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if not rows.num_rows:
            continue
        ids = rows["item_id"].combine_chunks().cast(to_arrow_type(item_type))
        ranked = _rank_block(docs, ids, rows["text"], item_type.simpleString(), top)
        if ranked is not None:
            result = ranked if result is None else result.union(ranked)
    if result is None:
        return docs.sparkSession.createDataFrame([], f"item_id {item_type.simpleString()}, rank int, doc_id long, score long")
    return result
