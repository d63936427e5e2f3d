"""Tables with the current rows of each key, into which batches are merged.

Rows are dealt to parts by a hash of their key. Merging a batch rewrites the parts that hold its keys
and keeps the others as they are. Reading never writes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from eventide.sources.versioned import VersionedTable


class KeyedTable:
    """``key`` is a SQL expression over the columns of both the table and its batches."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType, key: str, parts: int = 16):
        self.schema, self.part = schema, F.pmod(F.xxhash64(F.expr(key)), F.lit(parts)).cast("int")
        self.table = VersionedTable(spark, root, StructType([*schema.fields, StructField("part", IntegerType())]), ["part"])

    def _touched(self, rows: DataFrame) -> set[str]:
        return {str(r[0]) for r in rows.select(self.part).distinct().collect()}

    def stored(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """The rows that share a part with ``rows``, as they were before batch ``batch_id``."""
        touched = self._touched(rows)
        leaves = [x for x in self.table.locations(batch_id) if VersionedTable.leaf_value(x, "part") in touched]
        return self.table.read_leaves(leaves).select(*self.schema.names)

    def merge(self, rows: DataFrame, merged: Callable[[DataFrame, DataFrame], DataFrame], batch_id: int | None = None) -> None:
        """Replace the rows that share a part with ``rows`` by ``merged(stored, rows)``.

        With a ``batch_id`` (0, 1, 2, ...), merging that batch again starts from the table as it was
        before, so a replayed batch counts once.
        """
        self.table.create()
        base = self.table.current_version() if batch_id is None else batch_id
        touched = self._touched(rows)
        previous = self.table.locations(base)
        leaves = [x for x in previous if VersionedTable.leaf_value(x, "part") in touched]
        new = merged(self.table.read_leaves(leaves).select(*self.schema.names), rows)
        self.table.rewrite(new.select(*self.schema.names).withColumn("part", self.part),
                           lambda x: VersionedTable.leaf_value(x, "part") not in touched, base=base, version=base + 1)

    def start(self, rows: DataFrame) -> None:
        """Fill the table unless it exists."""
        if not self.table.exists():
            self.table.write(rows.select(*self.schema.names).withColumn("part", self.part))

    def read(self) -> DataFrame:
        return self.table.read().select(*self.schema.names)
