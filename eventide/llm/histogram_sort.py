"""Sharding by histogram sort: exact byte counts fix the borders, then the rows move once.

Rows are ordered by a 63-bit key. The bytes and rows below 256 evenly spaced probes are counted over
all partitions; every border that no probe meets within the tolerance gets 256 finer probes between
its neighbours, until all borders are met or single keys are reached. Each shard consists of several
parts, so that numbering the rows has more tasks than there are shards.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.session import new_work_dir

KEY_BITS, PROBE_BITS = 63, 8


def document_key() -> Column:
    """Order by a hash of the text, then of doc_id: equal texts lie together, but can be parted."""
    text = F.shiftrightunsigned(F.xxhash64("text"), 25)
    return F.shiftleft(text, 24) + F.xxhash64("doc_id").bitwiseAND((1 << 24) - 1)


def find_borders(rows: DataFrame, parts: int, tolerance: float) -> list[tuple[int, int]]:
    """Least key of each part after the first and the exact number of rows below it, for ``parts``
    parts of near equal ``size``; ``tolerance`` is the error allowed, as a share of a part."""
    total = rows.agg(F.sum("size")).first()[0] or 0
    found: list[tuple[int, int]] = []
    shift, open_cells = KEY_BITS, {0: (0, 0, [total * i // parts for i in range(1, parts)])}
    while open_cells and parts > 1:
        cells = rows.where(F.shiftright("key", shift).isin(list(open_cells))) if shift < KEY_BITS else rows
        last, shift = shift, max(0, shift - PROBE_BITS)
        counted = cells.groupBy(F.shiftright("key", shift).alias("cell")).agg(F.sum("size"), F.count("*")).collect()
        finer: dict[int, tuple[int, int, list[int]]] = {}
        for cell, probes in groupby(sorted(counted), lambda r: r[0] >> last - shift):
            below, n_below, goals = open_cells.pop(cell)
            for probe, size, n in probes:
                here = [g for g in goals if g < below + size]
                goals = goals[len(here):]
                for goal in here:
                    low, high = goal - below, below + size - goal
                    if min(low, high) <= tolerance * total / parts or not shift:
                        found.append((probe << shift, n_below) if low <= high else (probe + 1 << shift, n_below + n))
                    else:
                        finer.setdefault(probe, (below, n_below, []))[2].append(goal)
                below, n_below = below + size, n_below + n
            found += [(1 << KEY_BITS, n_below) for _ in goals]
        open_cells = finer
    return sorted(found)


def _part_of(key: Column, borders: list[int], low: int = 0) -> Column:
    """How many borders are at or below the key, by halving."""
    if not borders:
        return F.lit(low)
    middle = len(borders) // 2
    return F.when(key < borders[middle], _part_of(key, borders[:middle], low)).otherwise(
        _part_of(key, borders[middle + 1:], low + middle + 1))


def shard_rows(rows: DataFrame, shards: int, parts_per_shard: int = 8, tolerance: float = 0.005) -> DataFrame:
    """``rows`` (key from 0 up to 2^63 - 1, size, others) with ``shard`` and ``slot``.

    Shards hold near equal sums of ``size``; slots count from 0 in each shard, in order of the key.
    ``rows`` is read several times and should be a stored table. An empty table gives an empty
    result, and with few rows some shards stay empty. Rows with one key stay together.
    """
    parts = shards * parts_per_shard
    borders = find_borders(rows, parts, tolerance)
    if len(borders) < parts - 1:
        borders += [(1 << KEY_BITS, 0)] * (parts - 1 - len(borders))
    below = [0, *(n for _, n in borders)]
    before = [n - below[i - i % parts_per_shard] for i, n in enumerate(below)]
    limits = [min(key, (1 << KEY_BITS) - 1) for key, _ in borders]
    place = F.row_number().over(Window.partitionBy("part").orderBy("key", "size"))
    return (rows.withColumn("part", _part_of(F.col("key"), limits))
            .withColumn("slot", place - 1 + F.element_at(F.array(*map(F.lit, before)).cast("array<long>"), F.col("part") + 1))
            .withColumn("shard", F.floor(F.col("part") / parts_per_shard).cast("int")).drop("part"))


def shard_documents(docs: DataFrame, shards: int = 40, columns: dict[str, Column] | None = None) -> DataFrame:
    """Shard and slot of every row of ``docs``: doc_id, size, key, ``columns``, shard, slot.

    The size of a row is the UTF-8 bytes of its text (null: none) plus 16. ``columns`` are computed
    from the documents and travel with the rows; pass the text to write the shards themselves.
    """
    path = new_work_dir(docs.sparkSession, "histogram-sort")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16
    docs.select("doc_id", size.alias("size"), document_key().alias("key"),
                *(c.alias(name) for name, c in (columns or {}).items())).write.parquet(path)
    return shard_rows(docs.sparkSession.read.parquet(path), shards)
