"""Quality rules: lines that many documents of one host share, and documents left empty by them.

Navigation, cookie notices and footers repeat across the pages of a host. Each line is normalised
(ASCII lower case, digits as 0, runs of white space as one space) and hashed; the distinct documents
of each host that hold it are counted; lines in too large a share of them are removed, and a document
is rejected when too few of its words remain. Rules on single documents come first: a document is rejected when
it has few words or consists mostly of repeated 8-word windows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm.texts import LOWER, annotate, chunks, grams, hash_spans, inside, lists, mix
from eventide.session import new_work_dir

WINDOW = 8
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_NORMAL = LOWER.copy()
_NORMAL[48:58] = 48

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_FIELDS = [T.StructField(name, T.LongType()) for name in _COUNTS] + [
    T.StructField("line_hashes", T.ArrayType(T.LongType())),
    T.StructField("line_words", T.ArrayType(T.IntegerType())),
    T.StructField("line_numbers", T.ArrayType(T.IntegerType())),
]


def _repeated_words(chunk, hashes: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Per text, the words inside windows that occur at least twice in it."""
    windows = grams(hashes, WINDOW)
    valid = np.flatnonzero(inside(chunk, WINDOW))
    keys = mix(windows[valid] + doc[valid].astype(np.uint64))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    twice = np.zeros(len(keys) + 1, bool)
    twice[1:-1] = same
    again = valid[order[twice[:-1] | np.append(same, False)]] if len(keys) else valid
    cover = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(cover, again, 1)
    np.add.at(cover, again + WINDOW, -1)
    return chunk.sums(np.cumsum(cover[:-1]) > 0)


def _describe(column: pa.Array) -> list[pa.Array]:
    counts, hashed, sizes, numbers, bounds = [], [], [], [], [np.zeros(1, np.int64)]
    for chunk in chunks(column):
        data, offsets, doc = chunk.data, chunk.offsets, chunk.doc
        size = len(data) - 8
        letters = np.zeros(size + 1, np.int64)
        np.cumsum((data[:size] & 0xC0) != 0x80, out=letters[1:])
        symbols = np.zeros(size + 1, np.int64)
        np.cumsum(_SYMBOL[data[:size]], out=symbols[1:])
        # lines that hold a word, as byte spans
        begin = np.sort(np.concatenate([offsets[:-1], np.flatnonzero(data[:size] == 10) + 1]))
        line = np.searchsorted(begin, chunk.start, "right") - 1
        head = np.flatnonzero(np.diff(line, prepend=-1) != 0)
        low = begin[line[head]]
        high = np.append(begin, size)[line[head] + 1] if len(head) else low
        high = high - (data[np.maximum(high, 1) - 1] == 10) if len(head) else high
        high = np.maximum(high, low)
        owner = doc[head]
        exact = mix(hash_spans(data, low, high) + owner.astype(np.uint64))
        per_doc = np.bincount(owner, minlength=len(chunk.n_words))
        distinct = np.bincount(owner[np.unique(exact, return_index=True)[1]], minlength=len(chunk.n_words))
        hashes = chunk.hashes()
        counts.append(np.stack([
            chunk.n_words, chunk.sums(letters[chunk.end] - letters[chunk.start]),
            symbols[offsets[1:]] - symbols[offsets[:-1]], per_doc - distinct,
            _repeated_words(chunk, hashes, doc)]))
        # normalised lines: a sum over the words, each mixed with its place in the line
        n_words = np.diff(np.append(head, len(hashes)))
        place = np.arange(len(hashes)) - np.repeat(head, n_words)
        plain = np.concatenate([_NORMAL[data[:size]], np.zeros(8, np.uint8)])
        words = mix(hash_spans(plain, chunk.start, chunk.end) + place.astype(np.uint64))
        hashed.append(np.add.reduceat(words, head) if len(head) else words[:0])
        sizes.append(n_words)
        newlines = np.searchsorted(begin, offsets[:-1], "right") - 1
        numbers.append(line[head] - newlines[owner])
        bounds.append(np.cumsum(per_doc) + bounds[-1][-1])
    table, at = np.concatenate(counts, axis=1), np.concatenate(bounds)
    return [pa.array(row.astype(np.int64)) for row in table] + [
        lists(np.concatenate(hashed).view(np.int64), at),
        lists(np.concatenate(sizes).astype(np.int32), at),
        lists(np.concatenate(numbers).astype(np.int32), at)]


def judge_documents(docs: DataFrame, host: str = "source", max_documents: int = 4,
                    max_share_percent: int = 5, min_words: int = 20,
                    max_repeat_percent: int = 30, min_left_percent: int = 50) -> DataFrame:
    """One row per row of ``docs``: doc_id, the counts, ``base_failed``, ``removed_words``,
    ``removed_lines`` (numbers of the lines to remove, from 0) and ``kept``.

    A line is removed when more than ``max_share_percent`` of the documents of its host hold it, and
    more than ``max_documents``, so that a few pages alone prove nothing; a document is dropped when
    under ``min_left_percent`` of its words remain. Exact copies within a host count as one document,
    or a text copied often would lose all its lines; ids don't matter. Null hosts count as one host. Null and empty
    texts have no words and fail the base rules. Other columns of ``docs`` are not returned.
    """
    measured = annotate(docs.select("doc_id", F.xxhash64(host).alias("host"),
                                    F.xxhash64(host, "text").alias("text_key"), "text"), "text", _describe, _FIELDS)
    path = new_work_dir(docs.sparkSession, "line-frequency")
    measured.drop("text").withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    sizes = rows.select("host", "text_key").distinct().groupBy("host").agg(F.count("*").alias("documents"))
    texts = rows.select("host", "text_key", "line_hashes").dropDuplicates(["text_key"])
    frequent = (texts.select("host", F.explode(F.array_distinct("line_hashes")).alias("line"))
                .groupBy("host", "line").count().where(F.col("count") > max_documents).join(sizes, "host")
                .where(100 * F.col("count") > max_share_percent * F.col("documents"))
                .select(F.xxhash64("host", "line").alias("key")))
    lines = (rows.select("row", "host", F.explode(F.arrays_zip("line_hashes", "line_words", "line_numbers")).alias("l"))
             .select("row", F.xxhash64("host", "l.line_hashes").alias("key"),
                     F.col("l.line_words").alias("words"), F.col("l.line_numbers").alias("number")))
    removed = (lines.join(frequent, "key").groupBy("row")
               .agg(F.sum("words").alias("removed_words"), F.sort_array(F.collect_list("number")).alias("removed_lines")))
    failed = ((F.col("n_words") < min_words)
              | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    left = F.col("n_words") - F.col("removed_words")
    return (rows.drop("line_hashes", "line_words", "line_numbers").join(removed, "row", "left")
            .withColumns({"removed_words": F.coalesce("removed_words", F.lit(0)),
                          "removed_lines": F.coalesce("removed_lines", F.array().cast("array<int>")),
                          "base_failed": failed})
            .withColumn("kept", ~failed & (100 * left >= min_left_percent * F.col("n_words")))
            .select("doc_id", *_COUNTS, "base_failed", "kept", "removed_words", "removed_lines"))


def without_lines(text: Column, removed_lines: Column) -> Column:
    """The text without the lines whose numbers are listed."""
    return F.array_join(F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains(removed_lines, i)), "\n")
