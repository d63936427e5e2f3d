"""Tables rewritten as a sequence of versions that share unchanged partitions.

Layout under ``root``::

    snapshot=K/<partition>=<value>/...   data folders written by version K
    manifest/version=K/                  the data folders that make up version K

A version lists *leaf* data folders (one per partition value combination, or the whole
``snapshot=K`` folder of an unpartitioned table), wherever they were written. A new version
writes only its new or rewritten rows into its own folder and carries every other leaf of
the previous version by reference, so:

* expiry rewrites only the partitions that straddle the cutoff and drops wholly expired
  ones without copying the rest;
* replacing a batch's partitions swaps exactly those leaves, so a rerun is idempotent;
* readers of version ``K`` are never disturbed by the write of ``K + 1``, which becomes
  visible only when its manifest folder is written (the commit point).

Partition columns are expected to hold integers or plain text (no characters that need
escaping in folder names).
"""

from __future__ import annotations

import re
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventide.sources.tables import rebalanced, table_exists


_VERSION_FOLDER = re.compile(r"/version=(\d+)/")

# Folder name Spark writes for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, schema: StructType,
                 partition_by: list[str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_by = list(partition_by or [])
        self.manifest_path = f"{self.root}/manifest"

    # -- versions ------------------------------------------------------------------------
    def current_version(self) -> int:
        """Newest committed version, -1 when the table has none."""
        if not table_exists(self.spark, self.manifest_path):
            return -1
        # the version folders are read from the file listing; no data is scanned
        versions = [int(m.group(1)) for f in self.spark.read.parquet(self.manifest_path).inputFiles()
                    if (m := _VERSION_FOLDER.search(f))]
        return max(versions, default=-1)

    def path(self, version: int) -> str:
        return f"{self.root}/snapshot={version}"

    def exists(self) -> bool:
        return self.current_version() >= 0

    def locations(self, version: int | None = None) -> list[str]:
        """Data folders of a version, relative to the table root (one row per leaf)."""
        version = self.current_version() if version is None else version
        if version < 0:
            return []
        rows = (self.spark.read.parquet(f"{self.manifest_path}/version={version}")
                .where(F.col("location").isNotNull()).select("location").collect())
        return sorted(r["location"] for r in rows)

    def _commit(self, version: int, locations: list[str]) -> int:
        rows = [(loc,) for loc in locations] or [(None,)]
        (self.spark.createDataFrame(rows, "location STRING").coalesce(1)
         .write.mode("overwrite").parquet(f"{self.manifest_path}/version={version}"))
        return version

    def _leaves(self, version: int) -> list[str]:
        """Leaf data folders written into version ``version``'s own folder.

        Taken from the file listing of the folder (no data is read); Spark lists large
        folders in parallel.
        """
        folder = self.path(version)
        if not table_exists(self.spark, folder):
            return []
        if not self.partition_by:
            return [f"snapshot={version}"]
        marker = f"/snapshot={version}/"
        leaves = set()
        for file_path in self.spark.read.parquet(folder).inputFiles():
            rest = file_path.split(marker, 1)[1] if marker in file_path else ""
            if "/" in rest:
                leaves.add(f"snapshot={version}/{unquote(rest.rsplit('/', 1)[0])}")
        return sorted(leaves)

    @staticmethod
    def leaf_key(location: str) -> str:
        """The partition part of a leaf location (``event_month=202507/batch_id=3``)."""
        return location.split("/", 1)[1] if "/" in location else ""

    @staticmethod
    def leaf_value(location: str, column: str) -> str | None:
        """The value of one partition column in a leaf location."""
        for part in location.split("/")[1:]:
            name, _, value = part.partition("=")
            if name == column:
                return None if value == NULL_PARTITION else unquote(value)
        return None

    # -- reading -------------------------------------------------------------------------
    def read(self, version: int | None = None) -> DataFrame:
        return self.read_leaves(self.locations(version))

    def read_leaves(self, locations: list[str]) -> DataFrame:
        """Rows of the given leaf folders, with their partition columns."""
        cols = [c.name for c in self.schema.fields]
        if not locations:
            return self.spark.createDataFrame([], self.schema)
        return (self.spark.read.schema(self.schema).option("basePath", self.root)
                .parquet(*[f"{self.root}/{loc}" for loc in locations]).select(*cols))

    # -- writing -------------------------------------------------------------------------
    def create(self) -> bool:
        """Create an empty first version unless the table exists; return whether created."""
        if self.exists():
            return False
        self._commit(0, [])
        return True

    def _write_own(self, df: DataFrame, version: int, sort_by: list[str] | None = None,
                   rebalance: bool = True) -> list[str]:
        out = df.select(*[F.col(c.name).cast(c.dataType).alias(c.name) for c in self.schema.fields])
        if sort_by:
            keys = [*self.partition_by, *sort_by]
            out = out.repartitionByRange(*[F.col(k) for k in keys]).sortWithinPartitions(*keys)
        elif rebalance:
            out = rebalanced(out, self.partition_by)
        writer = out.write.mode("overwrite")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(self.path(version))
        return self._leaves(version)

    def write(self, df: DataFrame, sort_by: list[str] | None = None) -> int:
        """Write ``df`` as the whole next version and commit it; returns the version number."""
        version = self.current_version() + 1
        return self._commit(version, self._write_own(df, version, sort_by))

    def rewrite(self, df: DataFrame, keep: Callable[[str], bool], sort_by: list[str] | None = None,
                base: int | None = None, version: int | None = None) -> int:
        """Version ``version`` (default: the next one): the leaves of version ``base`` (default: the one
        before) for which ``keep(location)`` holds, plus the rows of ``df`` (which must not overlap them)."""
        version = self.current_version() + 1 if version is None else version
        base = version - 1 if base is None else base
        carried = [loc for loc in self.locations(base) if keep(loc)]
        return self._commit(version, carried + self._write_own(df, version, sort_by))

    def append(self, df: DataFrame, batches: list[int] | None = None, sort_by: list[str] | None = None) -> int:
        """Add rows as a new version that carries the previous one.

        ``batches`` are the ids that ``df`` holds all rows of. Everything stored under them in the
        partition column ``batch_id`` is left out of the new version, also where ``df`` has no row
        for a partition any more, so a rerun of a batch replaces it.
        """
        self.create()
        previous = self.current_version()
        version = previous + 1
        written = self._write_own(df, version, sort_by)
        replaced = {str(b) for b in batches or []}
        carried = [loc for loc in self.locations(previous) if self.leaf_value(loc, "batch_id") not in replaced]
        return self._commit(version, carried + written)

    def expire_months(self, alive: Column, month_col: str, earliest_live_month: int,
                      sort_by: list[str] | None = None) -> int:
        """Next version without expired rows of a table partitioned by a year-month column.

        Months before ``earliest_live_month`` are dropped unread, later months are carried
        unread, and only the month holding the cutoff (and rows without a month) are
        rewritten with the rows for which ``alive`` holds.
        """
        previous = self.locations()
        month_of = {loc: self.leaf_value(loc, month_col) for loc in previous}
        carried = [loc for loc in previous
                   if month_of[loc] is not None and int(month_of[loc]) > earliest_live_month]
        # rows without a month are tested one by one, like those of the cutoff month
        straddling = [loc for loc in previous
                      if month_of[loc] is None or int(month_of[loc]) == earliest_live_month]
        version = self.current_version() + 1
        written = (self._write_own(self.read_leaves(straddling).where(alive), version, sort_by)
                   if straddling else [])
        return self._commit(version, carried + written)
