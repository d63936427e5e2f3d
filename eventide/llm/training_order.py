"""Training-order materialisation: fixed-length token sequences in a keyed random order, as binary files.

Documents are joined to streams of token ids and cut into sequences of one length. A keyed Feistel
network permutes the sequence numbers: it is a permutation of the next power of four, and numbers
that fall beyond the last sequence go through it again until they fall inside (cycle-walking). Each
sequence so has a global slot, known from its number and the key alone. Slots are split into shards
of equal length, one file each, and a record has a fixed number of bytes: a reader that has seen
``n`` sequences resumes at byte ``n % shard_size * record_bytes(length)`` of shard ``n // shard_size``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.texts import mix
from eventide.llm.tokens import encoder, read_ranks
from eventide.session import new_work_dir

ROUNDS = 6
#: Sequences are stored and moved compressed; this level takes little time beside tokenising.
LEVEL = 9


def permute(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """The slot of each number below ``size``: a permutation of them, chosen by ``key``."""
    half = np.uint64(max(1, (max(size, 2) - 1).bit_length() + 1 >> 1))
    low = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) * np.uint64(2 * (key % (1 << 62)) + 1))
    found = numbers.astype(np.uint64)
    walking = np.arange(len(found))
    while len(walking):
        left, right = found[walking] >> half, found[walking] & low
        for k in keys:
            left, right = right, left ^ (mix(right + k) & low)
        found[walking] = left << half | right
        walking = walking[found[walking] >= size]
    return found.astype(np.int64)


def record_bytes(length: int) -> int:
    """Two bytes an id, and a line end."""
    return 2 * length + 1


def read_records(data: bytes, length: int) -> np.ndarray:
    """The ids of consecutive records, one row each."""
    return np.frombuffer(data, np.dtype([("ids", "<u2", length), ("end", "u1")]))["ids"]


def token_sequences(docs: DataFrame, vocabulary: str, length: int) -> DataFrame:
    """Sequences of ``length`` ids: doc_ids (documents with a part in it), n_tokens, ids (16-bit).

    Each document ends with a 0. The last sequence of each partition is filled up with 0; n_tokens
    leaves that out. Null and empty texts are their final 0 alone.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))
    kind = dict(docs.dtypes)["doc_id"]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks.value).encode
        waiting, names, size = [], [], 0

        def cut(stream: np.ndarray, count: int, tokens: list[int]) -> pa.RecordBatch:
            ends = np.cumsum([len(x) for x in waiting])
            first = np.searchsorted(ends, np.arange(count) * length, "right")
            last = np.searchsorted(ends, np.minimum(np.arange(1, count + 1) * length, ends[-1]), "left")
            return pa.RecordBatch.from_arrays([
                pa.array([names[a:b + 1] for a, b in zip(first, last)], pa.list_(id_type)), pa.array(tokens, pa.int64()),
                pa.array([row.tobytes() for row in stream.reshape(count, length)], pa.binary())],
                ["doc_ids", "n_tokens", "ids"])

        id_type = pa.int64()
        for batch in batches:
            id_type = batch.schema.field(0).type
            for name, text in zip(batch.column(0), batch.column(1)):
                waiting.append(np.frombuffer(encode(text.as_py()) + bytes(4), "<u4").astype("<u2"))
                names.append(name.as_py())
                size += len(waiting[-1])
                if size >= 256 * length:
                    stream, count = np.concatenate(waiting), size // length
                    yield cut(stream[:count * length], count, [length] * count)
                    size -= count * length
                    waiting, names = ([stream[count * length:]], names[-1:]) if size else ([], [])
        if size:
            count = -(-size // length)
            stream = np.concatenate([*waiting, np.zeros(count * length - size, "<u2")])
            yield cut(stream, count, [length] * (count - 1) + [size - (count - 1) * length])

    return docs.select("doc_id", "text").mapInArrow(join, f"doc_ids array<{kind}>, n_tokens long, ids binary")


def _compress(ids: pd.Series) -> pd.Series:
    codec = pa.Codec("zstd", compression_level=LEVEL)
    return ids.map(lambda x: codec.compress(x, asbytes=True))


def write_training_order(docs: DataFrame, vocabulary: str, path: str, key: int = 0, length: int = 2048,
                         shard_size: int = 4096) -> DataFrame:
    """Write the shards below ``path`` and return slot, shard, position (in it), doc_ids and n_tokens.

    The number in a file's name (part-00012-...) is its shard. A task writes one shard and its file
    appears when it is complete, so lost executors leave neither gaps nor repeats. An empty table
    gives no record.
    """
    spark, store = docs.sparkSession, new_work_dir(docs.sparkSession, "training-order")
    (token_sequences(docs, vocabulary, length).withColumn("row", F.monotonically_increasing_id())
     .write.option("parquet.compression.codec.zstd.level", LEVEL).parquet(store, compression="zstd"))
    rows = spark.read.parquet(store)
    # a row id holds its partition above bit 33 and the place in it below
    part = F.shiftright("row", 33)
    sizes = rows.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    total = rows.count()

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [pa.decompress(x.as_buffer(), 2 * length, "zstd", asbytes=True) for x in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary())], ["ids"])

    slot = F.pandas_udf(lambda number: pd.Series(permute(number.to_numpy(), total, key)), "long")
    # one row a partition, so small enough to send to every task
    placed = (rows.withColumn("part", part).join(F.broadcast(before), "part")
              .withColumn("slot", slot(F.col("before") + F.col("row").bitwiseAND((1 << 33) - 1)))
              .withColumn("shard", F.floor(F.col("slot") / shard_size).cast("int")))
    (placed.select("slot", "shard", F.pandas_udf(_compress, "binary")("ids").alias("ids")).repartitionById(max(1, -(-total // shard_size)), "shard")
     .sortWithinPartitions("slot").select("ids").mapInArrow(expand, "ids binary")
     .select(F.col("ids").cast("string").alias("value")).write.text(path, lineSep="\n"))
    return placed.select("slot", "shard", (F.col("slot") % shard_size).alias("position"), "doc_ids", "n_tokens")
