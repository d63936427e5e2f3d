"""Bounded training samples and sparse hashed features for the small linear models."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm.texts import Chunk, annotate, chunks, lists

#: Gives each text of a chunk its features: their buckets, and where each text's buckets start.
Features = Callable[[Chunk], tuple[np.ndarray, np.ndarray]]


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """The ``rows`` rows whose hashed keys are least (all rows of the last key): even over the table
    and the same on every run."""
    order = F.xxhash64(key)
    last = df.select(order.alias("h")).orderBy("h").limit(rows).agg(F.max("h")).first()[0]
    return df.limit(0) if last is None else df.where(order <= last)


def training_rows(df: DataFrame, label: str, table: np.ndarray, features: Features) -> list[tuple]:
    """Collect (label, buckets, shares) of each row of a bounded sample; a share is the part of the
    text's features that falls into a bucket. Texts without features are left out."""
    def describe(column: pa.Array) -> list[pa.Array]:
        buckets, shares, size = [], [], [0]
        for chunk in chunks(column, table):
            values, bounds = features(chunk)
            for low, high in zip(bounds[:-1], bounds[1:]):
                found, n = np.unique(values[low:high], return_counts=True)
                buckets.append(found.astype(np.int32))
                shares.append((n / max(1, high - low)).astype(np.float32))
                size.append(size[-1] + len(found))
        at = np.array(size)
        return [lists(np.concatenate(buckets), at), lists(np.concatenate(shares), at)]

    sparse = annotate(df.select(F.col(label).alias("label"), "text"), "text", describe, [
        T.StructField("buckets", T.ArrayType(T.IntegerType())), T.StructField("shares", T.ArrayType(T.FloatType()))])
    found = sparse.select("label", "buckets", "shares").toArrow()
    rows = zip(found["label"].to_pylist(), *(
        [np.asarray(x.values) for x in found[name]] for name in ("buckets", "shares")))
    return sorted((r for r in rows if len(r[1])), key=lambda r: (len(r[1]), r[1].tobytes(), str(r[0])))


def mean_weight(weights: np.ndarray, buckets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The mean weight of each text's buckets; 0 for a text without any."""
    total = np.zeros(len(bounds) - 1)
    some = bounds[1:] > bounds[:-1]
    if some.any():
        total[some] = np.add.reduceat(weights[buckets], bounds[:-1][some], dtype=np.float64)
    return total / np.maximum(1, np.diff(bounds))
