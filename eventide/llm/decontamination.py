"""Benchmark decontamination by spaced-seed hashing.

Benchmark items and documents become words (ASCII lower case). A mask picks some positions of a
span of words and ignores the others, so that a hash over the picked ones still agrees when an
ignored word was replaced. Where a document and an item share such a hash, the words around the hit
are compared one by one, and the overlap is reported if enough of them agree.

Together the masks miss no overlap of the default length and share: wherever two of 10 to 13 aligned
words are replaced, or one of 9, at least one mask fits on words that agree. The two wide masks alone
would miss a passage with every fifth word replaced. All pick five words, since hits on fewer are
frequent in unrelated texts.

Many items may share a phrase, such as an opening. Its seeds would lead every document with that phrase
to all of these items. Where several seeds find an overlap whichever words are replaced, only the rarest
among the items is kept. The masks leave such a choice wherever up to ten words in a row are shared, so
only a phrase that is nearly a whole overlap itself leads to many items.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from eventide.llm.texts import LOWER, MULTIPLIER, chunks, mix

MASKS = ("101010101", "1001001001001", "111011", "1100111", "111100001")
#: Shorter items say too little to be told from common phrases.
LEAST_WORDS = 9
_FILTER_BITS = 22
#: Seeds that fewer positions of the items share are kept in any case.
COMMON = 8


def _seeds(hashes: np.ndarray, mask: str) -> np.ndarray:
    """The hash of the picked words at every position where the mask fits."""
    size = max(0, len(hashes) - len(mask) + 1)
    h = np.full(size, len(mask), np.uint64)
    for i, picked in enumerate(mask):
        if picked == "1":
            h = h * MULTIPLIER + hashes[i:i + size]
    return mix(h)


class _Items:
    """A block of benchmark items: their words end to end, and sorted seed hashes with positions."""

    def __init__(self, ids: list, texts: list[str], min_words: int, percent: int):
        whole = list(chunks(pa.array(texts, pa.large_string()), LOWER, 1 << 62))
        self.ids = ids
        self.words = whole[0].hashes() if whole else np.zeros(0, np.uint64)
        self.first = whole[0].first if whole else np.zeros(1, np.int64)
        self.item = np.repeat(np.arange(len(ids)), np.diff(self.first))
        found = [_seeds(self.words, mask) for mask in MASKS]
        usable = []
        for mask, keys in zip(MASKS, found):
            item = self.item[:len(keys)]
            usable.append((item == self.item[len(mask) - 1:]) & (np.diff(self.first)[item] >= LEAST_WORDS))
        kept = self._rarest(found, usable, min_words, percent)
        self.seeds = []
        for mask, keys, some in zip(MASKS, found, kept):
            place = np.flatnonzero(some)
            order = np.argsort(keys[place], kind="stable")
            keys, place = keys[place][order], place[order]
            seen = np.zeros(1 << _FILTER_BITS, bool)
            seen[keys >> np.uint64(64 - _FILTER_BITS)] = True
            self.seeds.append((mask, keys, place, seen))

    def _rarest(self, found: list[np.ndarray], usable: list[np.ndarray], words: int, percent: int) -> list[np.ndarray]:
        """Which usable seeds to keep: for every window of an overlap's length, and every choice of
        replaced words in it, the rarest seed that fits on the other words."""
        common = []
        for keys, some in zip(found, usable):
            _, which, times = np.unique(keys[some], return_inverse=True, return_counts=True)
            common.append(np.zeros(len(keys), np.int32))
            common[-1][some] = times[which]
        windows = np.flatnonzero(self.item[:max(0, len(self.item) - words + 1)] == self.item[words - 1:])
        inside = [(m, at) for m, mask in enumerate(MASKS) for at in range(words - len(mask) + 1)]
        if not len(windows) or not inside:
            return usable
        times = np.stack([common[m][windows + at] for m, at in inside], axis=1)
        crowded = times.max(axis=1) > COMMON
        kept = [some & (np.diff(self.first)[self.item[:len(some)]] < words) for some in usable]  # short items keep all
        for m, at in inside:
            kept[m][windows[~crowded] + at] = True
        windows, times = windows[crowded], times[crowded]
        picked = np.array([[0 <= i - at < len(MASKS[m]) and MASKS[m][i - at] == "1" for i in range(words)] for m, at in inside])
        for replaced in combinations(range(words), words - -(-percent * words // 100)):
            fitting = np.flatnonzero(~picked[:, list(replaced)].any(axis=1))
            if len(fitting):
                best = fitting[np.argmin(times[:, fitting], axis=1)]
                for i in np.unique(best):
                    m, at = inside[i]
                    kept[m][windows[best == i] + at] = True
        return kept

    def hits(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of a position in ``words`` and one in the items where a seed agrees."""
        for mask, keys, place, seen in self.seeds:
            found = _seeds(words, mask)
            at = np.flatnonzero(seen[found >> np.uint64(64 - _FILTER_BITS)])
            low, high = (np.searchsorted(keys, found[at], side) for side in ("left", "right"))
            n = high - low
            which = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
            yield np.repeat(at, n), place[which]


def _overlaps(items: _Items, words: np.ndarray, first: np.ndarray, min_words: int, percent: int) -> list[tuple]:
    """Verified overlaps: (text, item, start in text, length, equal words)."""
    pairs = [np.stack(h) for h in items.hits(words)]
    here, there = np.concatenate(pairs, axis=1)
    doc = np.searchsorted(first, here, "right") - 1
    item = items.item[there]
    # one comparison for each alignment of a text with an item
    shift = here - there
    _, one = np.unique(np.stack([doc, item, shift]), axis=1, return_index=True)
    found = []
    for d, i, s in zip(doc[one], item[one], shift[one]):
        low, high = max(items.first[i], first[d] - s), min(items.first[i + 1], first[d + 1] - s)
        need = min(min_words, items.first[i + 1] - items.first[i])
        if high - low < need:
            continue
        equal = words[low + s:high + s] == items.words[low:high]
        total = np.concatenate([[0], np.cumsum(equal)])
        good = np.flatnonzero(100 * (total[need:] - total[:-need]) >= percent * need)
        if len(good):
            a, b = good[0], good[-1] + need
            found.append((d, i, low + s - first[d] + a, b - a, total[b] - total[a]))
    return found


def find_overlaps(docs: DataFrame, benchmark: DataFrame, min_words: int = 13, min_percent: int = 80,
                  block_words: int = 1_000_000) -> DataFrame:
    """Overlaps of documents with benchmark items: doc_id, item_id, start (word in the text), length
    and equal (words that agree), one row for each alignment of a document with an item.

    An overlap is a run of at least ``min_words`` aligned words (the whole item if it is shorter, but
    9 at least) of which ``min_percent`` agree in every such window at its ends.
    Null and empty texts on either side overlap with nothing. Repeated rows are each reported.

    The items are broadcast in blocks of about ``block_words`` words, and every block meets all
    documents, so memory is bounded for a benchmark of any size.
    """
    spark = docs.sparkSession
    words = F.size(F.split("text", r"[ \t-\r]+"))
    usable = benchmark.where("text is not null").select("item_id", "text")
    blocks = 1 + int(usable.agg(F.sum(words)).first()[0] or 0) // block_words
    source = docs.select("doc_id", "text")
    kinds = dict(docs.dtypes)["doc_id"], dict(benchmark.dtypes)["item_id"]
    item_type = to_arrow_type(benchmark.schema["item_id"].dataType)
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, start long, length long, equal long"
    result = spark.createDataFrame([], schema)
    for block in range(blocks):
        rows = usable.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast(_Items([r[0] for r in rows], [r[1] for r in rows], min_words, min_percent))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            items = shared.value
            for batch in batches:
                for chunk in chunks(batch.column(1), LOWER):
                    found = _overlaps(items, chunk.hashes(), chunk.first, min_words, min_percent)
                    if found:
                        doc, item, *numbers = zip(*found)
                        yield pa.RecordBatch.from_arrays([
                            batch.column(0).take(pa.array(np.array(doc) + chunk.low)),
                            pa.array([items.ids[i] for i in item], item_type),
                            *(pa.array(np.array(n, np.int64)) for n in numbers)],
                            ["doc_id", "item_id", "start", "length", "equal"])

        result = result.union(source.mapInArrow(search, schema)) if block else source.mapInArrow(search, schema)
    return result
