"""Words, n-grams and their 64-bit hashes over Arrow string columns, computed with numpy.

A word is a run of bytes other than ASCII white space. Texts are read whole, in chunks of a few
megabytes that never cut a text, so memory follows the chunk size or the longest text. Hashes
depend on the bytes alone: every task and every run gives a word the same hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

CHUNK_BYTES = 4 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
AS_IS = np.arange(256, dtype=np.uint8)
LOWER = AS_IS.copy()
LOWER[65:91] += 32
#: Makes words of runs of letters and digits: ASCII punctuation and control characters become spaces.
TERMS = LOWER.copy()
TERMS[[b for b in range(128) if not chr(b).isalnum()]] = 32
_MASK = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash data[start:end] for each span; ``data`` ends in eight bytes of padding."""
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    length = end - start
    h = length.astype(np.uint64) * MULTIPLIER
    left, at, done = np.arange(len(start)), start, 0
    while left.size:
        size = length[left] - done
        h[left] = mix(h[left] * MULTIPLIER ^ (blocks[at] & _MASK[np.clip(size, 0, 8)]))
        left, done = left[size > 8], done + 8
        at = start[left] + done
    return h


class Chunk:
    """Some whole texts of a column: rows ``low`` to ``high``, their bytes and their words."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, low: int, table: np.ndarray):
        self.low, self.high, self.offsets = low, low + len(offsets) - 1, offsets
        size = int(offsets[-1])
        self.data = np.zeros(size + 8, np.uint8)
        self.data[:size] = table[data]
        solid = np.zeros(size + 2, bool)
        np.logical_not(_SPACE[self.data[:size]], out=solid[1:-1])
        edge = np.zeros(size + 1, bool)
        edge[offsets] = True
        here = solid[1:-1]
        self.start = np.flatnonzero(here & (~solid[:-2] | edge[:-1]))
        self.end = np.flatnonzero(here & (~solid[2:] | edge[1:])) + 1
        #: index of each text's first word, and one past the last word
        self.first = np.searchsorted(self.start, offsets)
        self.n_words = np.diff(self.first)

    @property
    def doc(self) -> np.ndarray:
        """The text (from 0 in this chunk) that each word belongs to."""
        return np.repeat(np.arange(len(self.n_words)), self.n_words)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.start, self.end)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """The sum of per-word integers over each text."""
        total = np.zeros(len(values) + 1, np.int64)
        np.cumsum(values, out=total[1:])
        return total[self.first[1:]] - total[self.first[:-1]]


def chunks(column: pa.Array, table: np.ndarray = AS_IS, size: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut a string column into chunks of whole texts; ``table`` replaces each byte before words are
    told apart. Null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, bounds, body = column.buffers()
    offsets = np.frombuffer(bounds, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(body, np.uint8) if body is not None else np.zeros(0, np.uint8)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, "right")) - 1)
        yield Chunk(data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low], low, table)
        low = high


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash every run of ``n`` consecutive words, also runs that cross from one text to the next."""
    size = max(0, len(hashes) - n + 1)
    h = np.zeros(size, np.uint64)
    for i in range(n):
        h = h * MULTIPLIER + hashes[i:i + size]
    return mix(h)


def inside(chunk: Chunk, n: int) -> np.ndarray:
    """Which runs of ``n`` words lie within one text."""
    doc = chunk.doc
    return doc[:max(0, len(doc) - n + 1)] == doc[n - 1:]


def lists(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """A list column whose row i holds values[bounds[i]:bounds[i + 1]]."""
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values))


def annotate(df: DataFrame, text: str, describe: Callable[[pa.Array], list[pa.Array]],
             fields: list[T.StructField]) -> DataFrame:
    """Add the columns that ``describe`` derives from whole texts; same-named columns are replaced."""
    names = {f.name.lower() for f in fields}
    kept = [f for f in df.schema.fields if f.name.lower() not in names]
    columns = [f.name for f in kept]
    source = df.select(*(df[f"`{c}`"] for c in columns), df[f"`{text}`"].alias("__text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                new = describe(batch.column(batch.num_columns - 1))
                yield pa.RecordBatch.from_arrays(batch.columns[:-1] + new, columns + [f.name for f in fields])

    return source.mapInArrow(run, T.StructType(kept + fields))
