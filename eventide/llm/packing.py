"""Best-fit packing of token sequences by a grouping genetic algorithm on islands.

Documents become pieces of at most one sequence length. Pieces are dealt to cells of a few thousand,
and each cell is packed by several islands. A solution is a list of bins. Crossover injects
well-filled bins of one parent whole into the other, removes the bins there that hold the same pieces,
and puts the displaced pieces back by best fit, longest first. Between two epochs the best solution of
each island migrates to the other islands of its cell. Every cell ends with some bins that are not
full. The emptiest bins of all cells then migrate, with their pieces, to new cells and evolve there, which
joins the room that single cells could not use.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.tokens import encoder, read_ranks
from eventide.session import new_work_dir

CELL = 4096
#: How many of its emptiest bins a cell gives away in the end.
MIGRATING_BINS = 64
Bins = list[list[int]]


def tokenise(docs: DataFrame, vocabulary: str, length: int = 2048) -> DataFrame:
    """Pieces of every row of ``docs``: doc_id, piece, start, length, ids (unsigned 32-bit, little-endian).

    A document is its token ids and a final 0. Only one longer than ``length`` is cut, into pieces of
    ``length``; its first piece may be shorter. Null and empty texts are the final 0 alone.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks.value).encode
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                rows, found = [], []
                for i in range(low, min(low + 500, batch.num_rows)):
                    ids = encode(batch.column(1)[i].as_py()) + bytes(4)
                    end, start, piece = len(ids) // 4, 0, 0
                    while start < end:
                        size = (end - start) % length or length
                        rows.append(i)
                        found.append((piece, start, size, ids[4 * start:4 * (start + size)]))
                        start, piece = start + size, piece + 1
                piece, start, size, ids = zip(*found)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(rows)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                    pa.array(size, pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "piece", "start", "length", "ids"])

    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {dict(docs.dtypes)['doc_id']}, piece int, start long, length long, ids binary")


class Packer:
    """Packs items of given sizes into bins of ``room``."""

    def __init__(self, sizes: np.ndarray, room: int, seed: int):
        self.sizes, self.room = sizes.tolist(), room
        self.rng = np.random.default_rng(seed)

    def fill(self, items: list[int]) -> int:
        return sum(self.sizes[i] for i in items)

    def best_fit(self, bins: Bins, items: list[int]) -> Bins:
        """Put items into the fullest bins that still have room, or into new ones."""
        by_room: dict[int, Bins] = {}
        open_rooms = 0  # bit r is set if a bin has room r
        for b in bins:
            left = self.room - self.fill(b)
            by_room.setdefault(left, []).append(b)
            open_rooms |= 1 << left
        for item in items:
            size = self.sizes[item]
            fitting = open_rooms >> size
            if fitting:
                left = size + (fitting & -fitting).bit_length() - 1
                b = by_room[left].pop()
                if not by_room[left]:
                    open_rooms ^= 1 << left
            else:
                left, b = self.room, []
                bins.append(b)
            b.append(item)
            by_room.setdefault(left - size, []).append(b)
            open_rooms |= 1 << left - size
        return bins

    def longest_first(self, items: list[int]) -> list[int]:
        return sorted(items, key=self.sizes.__getitem__, reverse=True)

    def fitness(self, bins: Bins) -> tuple[int, int]:
        """Fewer bins are better, then more uneven ones."""
        return -len(bins), sum(self.fill(b) ** 2 for b in bins)

    def cross(self, giver: Bins, taker: Bins) -> Bins:
        full = [b for b in giver if self.fill(b) >= 0.995 * self.room] or giver[:1]
        chosen = [full[i] for i in np.flatnonzero(self.rng.random(len(full)) < 0.5)] or full[:1]
        inside = {i for b in chosen for i in b}
        child, displaced = [list(b) for b in chosen], []
        for b in taker:
            if inside.isdisjoint(b):
                child.append(list(b))
            else:
                displaced += [i for i in b if i not in inside]
        # the emptiest bins are opened too, which lets the displaced pieces combine anew
        child.sort(key=self.fill)
        opened = max(1, len(child) // 50)
        displaced += [i for b in child[:opened] for i in b]
        return self.best_fit(child[opened:], self.longest_first(displaced))

    def evolve(self, elites: list[Bins], population: int = 4, generations: int = 5) -> Bins:
        n = len(self.sizes)
        solutions = [*elites, self.best_fit([], self.longest_first(list(range(n))))]
        while len(solutions) < population:
            noise = np.array(self.sizes) * self.rng.uniform(0.8, 1.0, n)
            solutions.append(self.best_fit([], np.argsort(-noise).tolist()))
        least = -(-sum(self.sizes) // self.room)
        solutions.sort(key=self.fitness, reverse=True)
        for _ in range(generations):
            if len(solutions[0]) <= least:
                break
            a, b = self.rng.choice(len(solutions), 2, replace=False)
            solutions += [self.cross(solutions[a], solutions[b]), self.cross(solutions[0], solutions[b])]
            solutions = sorted(solutions, key=self.fitness, reverse=True)[:population]
        return solutions[0]


def _epoch(cells: DataFrame, room: int, turn: int) -> DataFrame:
    """Evolve each row's cell (cell, island, sizes, elites) and return its best packing."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                packer = Packer(np.array(row["sizes"]), room, hash((row["cell"], row["island"], turn)) & 0xFFFFFFFF)
                elites = []
                for numbers in row["elites"]:
                    bins: dict[int, list[int]] = {}
                    for item, number in enumerate(numbers):
                        bins.setdefault(number, []).append(item)
                    elites.append(list(bins.values()))
                best = packer.evolve(elites)
                numbers, offsets = np.zeros(len(row["sizes"]), np.int32), np.zeros(len(row["sizes"]), np.int64)
                for number, items in enumerate(best):
                    numbers[items] = number
                    offsets[items] = np.cumsum([0, *(packer.sizes[i] for i in items[:-1])])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["cell"]]), pa.array([len(best)], pa.int32()), pa.array([numbers.tolist()], pa.list_(pa.int32())),
                     pa.array([offsets.tolist()], pa.list_(pa.int64()))], ["cell", "bins", "numbers", "offsets"])

    return cells.select("cell", "island", "sizes", "elites").mapInArrow(
        run, "cell long, bins int, numbers array<int>, offsets array<long>")


def _evolve(pieces: DataFrame, room: int, islands: int, path: str, first_id: int) -> tuple[DataFrame, int]:
    """Pack ``pieces`` (__row, length, bin) in cells: __row, length, cell, sequence_id, offset; and the
    number of cells. Pieces with a ``bin`` keep together at first."""
    n_cells = max(1, -(-pieces.count() // CELL))
    # a bin's pieces go to one cell
    cell = F.pmod(F.xxhash64(F.coalesce("bin", "__row")), F.lit(n_cells))
    (pieces.groupBy(cell.alias("cell")).agg(F.collect_list(F.struct("__row", "length", "bin")).alias("items"))
     .select("cell", F.col("items.__row").alias("rows"), F.col("items.length").alias("sizes"),
             F.when(F.col("items.bin")[0].isNotNull(), F.array("items.bin")).otherwise(F.array().cast("array<array<long>>")).alias("elites"))
     .write.parquet(path))
    cells = pieces.sparkSession.read.parquet(path).repartition(n_cells, "cell")
    island = F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island")
    first = _epoch(cells.select("cell", "sizes", "elites", island), room, 0)
    elites = first.groupBy("cell").agg(F.collect_list("numbers").alias("elites"))
    second = _epoch(cells.drop("elites").join(elites, "cell").select("cell", "sizes", "elites", island), room, 1)
    best = second.groupBy("cell").agg(F.min(F.struct("bins", "numbers", "offsets")).alias("best"))
    zipped = F.arrays_zip("rows", "sizes", F.col("best.numbers").alias("numbers"), F.col("best.offsets").alias("offsets"))
    placed = cells.select("cell", "rows", "sizes").join(best, "cell").select("cell", F.explode(zipped).alias("i"))
    return placed.select(F.col("i.rows").alias("__row"), F.col("i.sizes").alias("length"), "cell",
                         (first_id + F.col("cell") * CELL * 4 + F.col("i.numbers")).alias("sequence_id"), F.col("i.offsets").alias("offset")), n_cells


def pack(pieces: DataFrame, length: int = 2048, islands: int = 2) -> DataFrame:
    """``pieces`` (length and any other columns) with ``sequence_id`` and ``offset``.

    Pieces of full length are sequences of their own; the rest share sequences of at most ``length``
    tokens without gaps. An empty table stays empty. Same-named columns are replaced.
    """
    spark, path = pieces.sparkSession, new_work_dir(pieces.sparkSession, "packing")
    pieces.drop("sequence_id", "offset").withColumn("__row", F.monotonically_increasing_id()).write.parquet(f"{path}/pieces")
    stored = spark.read.parquet(f"{path}/pieces")
    short = stored.where(F.col("length") < length).select("__row", "length", F.lit(None).cast("long").alias("bin"))
    placed, n_cells = _evolve(short, length, islands, f"{path}/cells", 0)
    if n_cells > 1:
        placed.write.parquet(f"{path}/placed")
        placed = spark.read.parquet(f"{path}/placed")
        fill = placed.groupBy("cell", "sequence_id").agg(F.sum("length").alias("fill"))
        emptiest = F.row_number().over(Window.partitionBy("cell").orderBy("fill", "sequence_id"))
        loose = fill.withColumn("n", emptiest).where(F.col("n") <= MIGRATING_BINS).select("sequence_id")
        moving = placed.join(loose, "sequence_id").select("__row", "length", F.col("sequence_id").alias("bin"))
        moved, _ = _evolve(moving, length, islands, f"{path}/migrated", n_cells * CELL * 4)
        placed = placed.join(loose, "sequence_id", "left_anti").unionByName(moved)
    placed = placed.select("__row", "sequence_id", "offset")
    return (stored.join(placed, "__row", "left")
            .withColumns({"sequence_id": F.coalesce("sequence_id", -1 - F.col("__row")), "offset": F.coalesce("offset", F.lit(0).cast("long"))})
            .drop("__row"))
