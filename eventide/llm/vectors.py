"""Counts of 64-bit keys within a task, and dense vectors summed over tasks in a tree."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENT = 1 << 16
SCHEMA = "segment long, task long, numbers binary"


def count_keys(arrays: Iterator[np.ndarray], most: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Count a task's keys: rows of key and n. A key comes back again only where more than ``most``
    distinct ones would have to be kept at a time."""
    found: list[tuple[np.ndarray, np.ndarray]] = []
    waiting = 0

    def merge() -> tuple[np.ndarray, np.ndarray]:
        keys, at = np.unique(np.concatenate([k for k, _ in found]), return_inverse=True)
        return keys, np.bincount(at, np.concatenate([n for _, n in found]), len(keys)).astype(np.int64)

    for array in arrays:
        found.append(np.unique(array, return_counts=True))
        waiting += len(found[-1][0])
        if waiting > most:
            found = [merge()]
            if len(found[0][0]) > most // 2:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in found.pop()], ["key", "n"])
            waiting = sum(len(keys) for keys, _ in found)
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in merge()], ["key", "n"])


def segments(vector: np.ndarray, task: int) -> pa.RecordBatch:
    """A task's vector as rows of ``SCHEMA``; segments of zeros are left out."""
    parts = [vector[i:i + SEGMENT] for i in range(0, len(vector), SEGMENT)]
    some = [i for i, part in enumerate(parts) if part.any()]
    return pa.RecordBatch.from_arrays(
        [pa.array(some, pa.int64()), pa.array([task] * len(some), pa.int64()), pa.array([parts[i].tobytes() for i in some], pa.binary())],
        ["segment", "task", "numbers"])


def tree_sum(vectors: DataFrame, size: int, dtype: type, tasks: int, fan_in: int = 32) -> np.ndarray:
    """The sum of the vectors of tasks 0 to ``tasks`` - 1, which come as rows of ``SCHEMA``.

    Segments are added up in groups of ``fan_in`` tasks, then these sums in turn, so no task meets all
    vectors at once. Only the finished sum, of a known size, reaches the driver.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for segment, task, numbers in zip(*(c.to_pylist() for c in batch.columns)):
                part = np.frombuffer(numbers, dtype)
                total[segment, task] = total[segment, task] + part if (segment, task) in total else part
        for (segment, task), part in total.items():
            yield pa.RecordBatch.from_arrays([pa.array([segment]), pa.array([task]), pa.array([part.tobytes()], pa.binary())],
                                             ["segment", "task", "numbers"])

    while tasks > 1:
        tasks = -(-tasks // fan_in)
        vectors = vectors.withColumn("task", F.floor(F.col("task") / fan_in)).repartition("segment", "task").mapInArrow(add, SCHEMA)
    result = np.zeros(size, dtype)
    for segment, _, numbers in vectors.toLocalIterator():
        part = np.frombuffer(numbers, dtype)
        result[segment * SEGMENT:segment * SEGMENT + len(part)] += part
    return result
