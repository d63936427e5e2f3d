"""Substring deduplication: passages that occurred earlier in the corpus are cut from the texts.

A window is a run of consecutive words. Every word inside a window whose words also start earlier (in
a document with a smaller id, or earlier in the same one) is removed. All else stays as it was, with
its line breaks and indentation.

Hashing every window of a corpus would move several times its size. Each window therefore names an
anchor, the run of eight words in it with the least hash, and equal windows name equal anchors. Only
windows whose anchor occurs more than once take part in the search for the first document of each
window. Windows in a row that share an anchor form a stretch. Where an anchor has the same stretch
everywhere, as inside a long repeated passage, the stretch is looked up as a whole, which takes about
an eighth of the rows; elsewhere its windows are looked up one by one. Which anchors repeat, and which
of them have unlike stretches, is told to the tasks as a bitmap of fixed size: where it is crowded,
more windows take part or go one by one, but none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm.texts import MULTIPLIER, Chunk, chunks, grams, inside, mix

ANCHOR = 8
BITMAP_BITS = 27


def _stretches(chunk: Chunk, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where the first and the last window of each stretch start, its anchor, and the hashes of all runs
    of anchor size."""
    runs = grams(chunk.hashes(), ANCHOR)
    starts = np.flatnonzero(inside(chunk, words))
    place, span = np.arange(len(runs)), 1
    wanted = words - ANCHOR + 1
    while span < wanted:  # the least of 1, 2, 4, ... runs from each place on
        step = min(span, wanted - span)
        ahead = place[step:]
        place = np.where(runs[ahead] < runs[place[:len(ahead)]], ahead, place[:len(ahead)])
        span += step
    place = place[starts]
    head = np.ones(len(starts), bool)
    head[1:] = place[1:] != place[:-1]
    return starts[head], starts[np.roll(head, -1)], runs[place[head]], runs


def _keys(runs: np.ndarray, first: np.ndarray, last: np.ndarray, words: int) -> np.ndarray:
    """Hash the words from the start of each first window to the end of the last one, which overlap."""
    key = (last - first).astype(np.uint64)
    for start in (first, last):
        for ahead in (*range(0, words - ANCHOR, ANCHOR), words - ANCHOR):
            key = key * MULTIPLIER + runs[start + ahead]
    return mix(key)


def _repeated(docs: DataFrame, words: int) -> np.ndarray:
    """The bitmap of anchors that occur at two places or more; its second half has those with unlike stretches."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(0)):
                first, last, anchors, runs = _stretches(chunk, words)
                yield pa.RecordBatch.from_arrays([
                    pa.array(anchors.view(np.int64)), pa.array(_keys(runs, first, last, words).view(np.int64))],
                    ["anchor", "stretch"])

    again = (docs.select("text").mapInArrow(find, "anchor long, stretch long").groupBy("anchor")
             .agg(F.count("*").alias("count"), F.min("stretch").alias("least"), F.max("stretch").alias("most"))
             .where("count > 1"))
    half = F.when(F.col("least") == F.col("most"), 0).otherwise(1 << BITMAP_BITS)
    bit = F.shiftrightunsigned("anchor", 64 - BITMAP_BITS) + half + 1
    parts = (again.select(F.bitmap_bucket_number(bit).alias("bucket"), F.bitmap_bit_position(bit).alias("bit"))
             .groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits")))
    bitmap = np.zeros(2 << BITMAP_BITS - 3, np.uint8)
    for bucket, bits in parts.toLocalIterator():
        bitmap[(bucket - 1) * len(bits):bucket * len(bits)] = np.frombuffer(bits, np.uint8)
    return bitmap


def _windows(chunk: Chunk, bitmap: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The windows whose anchor may repeat, by stretches, or one by one where the stretches may be unlike.

    In text order: where the first and the last window of each start, and the hash.
    """
    first, last, anchors, runs = _stretches(chunk, words)
    bit = (anchors >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)
    alike, unlike = ((bitmap[b >> 3] >> (b & 7).astype(np.uint8)) & 1 == 1 for b in (bit, bit + (1 << BITMAP_BITS)))
    parts = np.where(unlike, last - first + 1, alike)
    of = np.repeat(np.arange(len(parts)), parts)
    start = first[of] + np.arange(len(of)) - (np.cumsum(parts) - parts)[of]
    end = np.where(unlike[of], start, last[of])
    return start, end, _keys(runs, start, end, words)


def _cut(chunk: Chunk, removed: np.ndarray) -> list[bytes]:
    """The texts without the bytes from the first to the last word of each removed passage."""
    gone, doc = np.flatnonzero(removed), chunk.doc
    head = np.ones(len(gone), bool)
    head[1:] = (np.diff(gone) > 1) | (doc[gone[1:]] != doc[gone[:-1]])
    change = np.zeros(len(chunk.data) + 1, np.int8)
    np.add.at(change, chunk.start[gone[head]], 1)
    np.add.at(change, chunk.end[gone[np.roll(head, -1)]], -1)
    kept = np.cumsum(change[:-1], dtype=np.int8) == 0
    size = np.concatenate([[0], np.cumsum(kept)])[chunk.offsets]
    body = chunk.data[kept].tobytes()
    return [body[a:b] for a, b in zip(size[:-1], size[1:])]


def joined_words(text: Column) -> Column:
    """The words of a text with single spaces between them."""
    return F.trim(F.regexp_replace(text, r"[ \t-\r]+", " "))


def remove_repeated_passages(docs: DataFrame, words: int = 20) -> DataFrame:
    """``docs`` with the cut ``text``, and with n_words and n_removed in place of same-named columns.

    ``words`` (more than eight) is the length of a window. Windows are judged on the texts as given,
    not on what is left. Null and empty texts have no words and become empty. Rows that share a doc_id
    follow each other by a hash of their texts, and null ids come last. Rows equal in both are one
    place in the order: their windows don't remove each other's words.
    """
    counts = [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())]
    others = [f for f in docs.schema.fields if f.name.lower() not in ("text", "n_words", "n_removed")]
    names = [f.name for f in others]
    place = F.col("doc_id").cast("long")
    if not docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        # wider, so only where the ids alone don't tell the rows apart
        place = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.coalesce(place, F.lit(0)).alias("id"),
                         F.xxhash64("text").alias("text_key"))
    texts = docs.select(*(docs[f"`{c}`"] for c in names), place.alias("__place"), "text")
    kind = dict(texts.dtypes)["__place"]
    shared = docs.sparkSession.sparkContext.broadcast(_repeated(docs, words))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch.column(0)
            for chunk in chunks(batch.column(1)):
                start, _, found = _windows(chunk, shared.value, words)
                if len(start):
                    yield pa.RecordBatch.from_arrays([
                        pa.array(found.view(np.int64)), places.take(pa.array(chunk.doc[start] + chunk.low))],
                        ["passage", "place"])

    first = (texts.select("__place", "text").mapInArrow(search, f"passage long, place {kind}")
             .groupBy("passage").agg(F.min("place").alias("place"))
             .groupBy(F.col("place").alias("__place")).agg(F.collect_list("passage").alias("__own")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *kept, text, own = batch.columns
            for chunk in chunks(text):
                start, end, found = _windows(chunk, shared.value, words)
                listed = own.slice(chunk.low, chunk.high - chunk.low)
                owner = np.repeat(np.arange(len(listed)), pc.list_value_length(listed).fill_null(0))
                # a text's number in the hash tells equal passages of different texts apart
                found = found ^ mix(chunk.doc[start].astype(np.uint64))
                new = np.zeros(len(found), bool)
                new[np.unique(found, return_index=True)[1]] = True
                new &= np.isin(found, np.asarray(listed.flatten()).view(np.uint64) ^ mix(owner.astype(np.uint64)))
                cover = np.zeros(len(chunk.start) + 1, np.int64)
                cover[start[~new]] += 1
                cover[end[~new] + words] -= 1
                removed = np.cumsum(cover[:-1]) > 0
                yield pa.RecordBatch.from_arrays([
                    *(c.slice(chunk.low, chunk.high - chunk.low) for c in kept),
                    pa.array(_cut(chunk, removed), pa.binary()).cast(pa.string()),
                    pa.array(chunk.n_words), pa.array(chunk.sums(removed))],
                    [*names, "text", "n_words", "n_removed"])

    return (texts.join(first.hint("shuffle_hash"), "__place", "left").select(*(f"`{c}`" for c in names), "text", "__own")
            .mapInArrow(cut, T.StructType([*others, T.StructField("text", T.StringType()), *counts])))
