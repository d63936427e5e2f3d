"""Whole groups of rows in Python tasks, and large groups dealt out to several tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deal_pairs(df: DataFrame, key: str, weight: str, member: str, most: int) -> DataFrame:
    """Add ``cell`` so that any two rows of a key meet in a cell, and a cell holds about 2 * ``most``.

    A key whose rows weigh up to ``most`` is one cell. A heavier one is cut into parts by a hash of
    ``member``, and each pair of parts is a cell, so its rows repeat once for every other part.
    """
    parts = df.groupBy(key).agg(F.greatest(F.lit(1), F.ceil(F.sum(weight) / most)).cast("int").alias("parts"))
    rows = df.join(parts, key).withColumn("part", F.pmod(F.xxhash64(member), "parts").cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return (rows.where("parts = 1 or part != other")
            .withColumn("cell", F.xxhash64(key, F.least("part", "other"), F.greatest("part", "other")))
            .drop("parts", "part", "other"))


def map_groups(df: DataFrame, key: str, work: Callable[[pa.Table], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Give ``work`` tables in order of ``key`` (a long) that hold all rows of each of their keys."""
    columns = [key] + [c for c in df.columns if c != key]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            if not len(keys):
                continue
            cut = int(np.searchsorted(keys, keys[-1]))
            if waiting and (cut or waiting[-1].column(0)[-1].as_py() != keys[-1]):
                yield from work(pa.Table.from_batches([*waiting, batch.slice(0, cut)]))
                waiting = []
            elif cut:
                yield from work(pa.Table.from_batches([batch.slice(0, cut)]))
            waiting.append(batch.slice(cut))
        if waiting:
            yield from work(pa.Table.from_batches(waiting))

    return df.select(columns).repartition(key).sortWithinPartitions(key).mapInArrow(run, schema)


def bounds_of(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys starts, and the end."""
    return np.append(np.flatnonzero(np.append(True, keys[1:] != keys[:-1])), len(keys))
