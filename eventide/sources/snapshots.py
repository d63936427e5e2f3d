"""State tables: mergeable states kept as per-batch partials and compacted snapshots.

Plain Parquet folders under ``root``::

    partials/batch_id=N/...   states of one input batch, replaced when the batch is run again
    snapshots/K/...           one row per key: an earlier snapshot and the partials folded into it
    folded/                   which batches each snapshot added, and the last expired day

A table's rows are its newest snapshot and the partials that are not folded yet. The partials that a
snapshot holds are no longer needed and may be removed. They serve only to run a folded batch again:
then the newest snapshot without that batch is the base, and the other batches folded since come from
their partials once more. If one of these is gone, the rerun is refused before anything is written.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventide.operators.states import Measure, rollup_compact
from eventide.sources.tables import overwrite_partitions, rebalanced, table_exists

_BATCH = re.compile(r"/batch_id=(-?\d+)/")
_FOLDED = "version INT, folder INT, base INT, batches ARRAY<LONG>, expired DATE"


@dataclass(frozen=True)
class _Snapshot:
    """``folder`` holds the states of ``batches``; days up to ``expired`` no longer count."""
    version: int = -1
    folder: int | None = None
    batches: frozenset[int] = frozenset()
    expired: date | None = None


class StateTable:
    """A table of mergeable states keyed by ``keys`` and maintained batch by batch.

    ``date_key`` names the key that states expire by.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], measures: list[Measure],
                 schema: StructType, partition_by: list[str] | None = None, date_key: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys, self.measures, self.schema = list(keys), list(measures), schema
        self.partition_by, self.date_key = list(partition_by or []), date_key
        self.partials_path, self.folded_path = f"{self.root}/partials", f"{self.root}/folded"

    # -- writing -------------------------------------------------------------------------
    def write_batch(self, states: DataFrame, batch_id: int) -> None:
        """Store the states of batch ``batch_id``, replacing any earlier write of it."""
        self._reopen({int(batch_id)})
        writer = rebalanced(states.select(*self.schema.names), self.partition_by).write.mode("overwrite")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(f"{self.partials_path}/batch_id={int(batch_id)}")

    def write_batches(self, states: DataFrame) -> None:
        """Store states of several batches at once; ``states`` carries a ``batch_id`` column.

        Each batch with a row replaces its earlier write.
        """
        tagged = states.select(*self.schema.names, F.col("batch_id").cast("long"))
        if self._snapshots():
            self._reopen({r[0] for r in tagged.select("batch_id").distinct().collect()})
        overwrite_partitions(tagged, self.partials_path, ["batch_id", *self.partition_by])

    def _reopen(self, batches: set[int]) -> None:
        """Go back to the newest snapshot without ``batches`` if the current one holds any of them."""
        history = self._snapshots()
        current = history[-1] if history else _Snapshot()
        if not batches & current.batches:
            return
        base = next((s for s in reversed(history) if not batches & s.batches), _Snapshot())
        missing = current.batches - base.batches - batches - self._stored_batches()
        if missing:
            raise ValueError(f"cannot run folded batches {sorted(batches & current.batches)[:5]} again: "
                             f"the partial states of {sorted(missing)[:5]} are gone")
        self._commit(current.version + 1, base.folder, base.version, [], current.expired)

    # -- reading -------------------------------------------------------------------------
    def _snapshots(self) -> list[_Snapshot]:
        """All snapshots, oldest first."""
        if not table_exists(self.spark, self.folded_path):
            return []
        found = {-1: _Snapshot()}
        for version, folder, base, batches, expired in sorted(
                self.spark.read.schema(_FOLDED).parquet(self.folded_path).collect(), key=lambda r: r[0]):
            found[version] = _Snapshot(version, folder, found[base].batches | set(batches), expired)
        return list(found.values())[1:]

    def _commit(self, version: int, folder: int | None, base: int, batches: list[int], expired: date | None) -> None:
        (self.spark.createDataFrame([(version, folder, base, batches, expired)], _FOLDED).coalesce(1)
         .write.mode("append").parquet(self.folded_path))

    def _stored_batches(self) -> set[int]:
        """Batches with partials, from the file listing; no data is read."""
        if not table_exists(self.spark, self.partials_path):
            return set()
        files = self.spark.read.parquet(self.partials_path).inputFiles()
        return {int(m.group(1)) for f in files if (m := _BATCH.search(f))}

    def _rows(self, snapshot: _Snapshot, batches: set[int]) -> DataFrame:
        """The live rows of a snapshot and of the partials of ``batches``."""
        rows = self.spark.createDataFrame([], self.schema)
        reader = self.spark.read.schema(self.schema)
        if snapshot.folder is not None:
            rows = reader.parquet(f"{self.root}/snapshots/{snapshot.folder}").select(*self.schema.names)
        if batches:
            paths = [f"{self.partials_path}/batch_id={b}" for b in sorted(batches)]
            partials = reader.option("basePath", self.partials_path).parquet(*paths).select(*self.schema.names)
            rows = partials if snapshot.folder is None else rows.unionByName(partials)
        return rows if snapshot.expired is None else rows.where(F.col(self.date_key) > F.lit(snapshot.expired))

    def read_states(self) -> DataFrame:
        """Every live state row: the newest snapshot plus the partials it has not folded."""
        current = (self._snapshots() or [_Snapshot()])[-1]
        return self._rows(current, self._stored_batches() - current.batches)

    # -- upkeep --------------------------------------------------------------------------
    def compact(self, expired: date | None = None) -> int:
        """Fold the newest snapshot and all other partials into a new snapshot; return its number.

        States of days up to ``expired`` are dropped, and so are those that a later batch or a rerun
        brings for such days.
        """
        current = (self._snapshots() or [_Snapshot()])[-1]
        batches = self._stored_batches() - current.batches
        last = max(filter(None, (expired, current.expired)), default=None)
        if current.version >= 0 and not batches and last == current.expired:
            return current.version
        version = current.version + 1
        rows = self._rows(_Snapshot(version, current.folder, current.batches, last), batches)
        writer = rebalanced(rollup_compact(rows, self.keys, self.measures).select(*self.schema.names),
                            self.partition_by).write.mode("overwrite")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(f"{self.root}/snapshots/{version}")
        self._commit(version, version, current.version, sorted(batches), last)
        return version

    def folded_batches(self) -> frozenset[int]:
        """The batches that the newest snapshot holds."""
        return (self._snapshots() or [_Snapshot()])[-1].batches
