"""Mergeable aggregate states ("rollups"): partial states, merging, compaction, final values.

A measure keeps one state column per key. States of any split of the input merge to the
states of the whole input, so a rollup can be maintained batch by batch, compacted at any
time, and merged over wider keys (days into months) without recounting raw rows.

* ``DistinctCount`` - a theta sketch of the values (``lg_nom_entries=16``: exact up to
  65,536 distinct values per key, about 0.4% relative error beyond).
* ``Total``         - a sum; nulls count as zero.
* ``RowCount``      - a count of rows.
* ``Maximum``       - a max, null when no value.
* ``Mean``          - ``struct(sum, count)`` of the non-null values; never an average of averages.
* ``Latest``        - the greatest row by a rank (newest version wins); ``max(struct(...))``.

All merges are Spark aggregates with map-side partial aggregation, so a hot key is
pre-reduced in every task before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LG_NOM_ENTRIES = 16


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


class Measure:
    """A named measure with a single state column of the same name."""

    name: str

    def state(self) -> Column:
        """Aggregate building the state from raw rows."""
        raise NotImplementedError

    def merge(self) -> Column:
        """Aggregate merging state rows into one state."""
        raise NotImplementedError

    def final(self) -> Column:
        """Final value from a merged state column."""
        raise NotImplementedError

    def merge_final(self) -> Column:
        """Aggregate merging states straight to the final value."""
        return self.merge()


@dataclass(frozen=True)
class DistinctCount(Measure):
    name: str
    value: Column | str
    lg_nom_entries: int = LG_NOM_ENTRIES

    def state(self) -> Column:
        return F.theta_sketch_agg(_col(self.value), self.lg_nom_entries).alias(self.name)

    def merge(self) -> Column:
        return F.theta_union_agg(F.col(self.name), self.lg_nom_entries).alias(self.name)

    def final(self) -> Column:
        return F.theta_sketch_estimate(F.col(self.name)).alias(self.name)

    def merge_final(self) -> Column:
        return F.theta_sketch_estimate(
            F.theta_union_agg(F.col(self.name), self.lg_nom_entries)).alias(self.name)


@dataclass(frozen=True)
class Total(Measure):
    """Sum of ``value`` (0 when every value is null) as ``dtype``: a long for counts and
    points, a decimal for money, so partial sums merge exactly in any order."""
    name: str
    value: Column | str
    dtype: str = "long"

    def state(self) -> Column:
        return F.coalesce(F.sum(_col(self.value)), F.lit(0)).cast(self.dtype).alias(self.name)

    def merge(self) -> Column:
        return F.coalesce(F.sum(F.col(self.name)), F.lit(0)).cast(self.dtype).alias(self.name)

    def final(self) -> Column:
        return F.col(self.name)


@dataclass(frozen=True)
class RowCount(Measure):
    name: str

    def state(self) -> Column:
        return F.count(F.lit(1)).alias(self.name)

    def merge(self) -> Column:
        return F.coalesce(F.sum(F.col(self.name)), F.lit(0)).cast("long").alias(self.name)

    def final(self) -> Column:
        return F.col(self.name)


@dataclass(frozen=True)
class Maximum(Measure):
    name: str
    value: Column | str

    def state(self) -> Column:
        return F.max(_col(self.value)).alias(self.name)

    def merge(self) -> Column:
        return F.max(F.col(self.name)).alias(self.name)

    def final(self) -> Column:
        return F.col(self.name)


@dataclass(frozen=True)
class Mean(Measure):
    name: str
    value: Column | str

    def state(self) -> Column:
        v = _col(self.value)
        return F.struct(F.sum(v).cast("long").alias("sum"),
                        F.count(v).alias("count")).alias(self.name)

    def merge(self) -> Column:
        return F.struct(F.sum(F.col(f"{self.name}.sum")).cast("long").alias("sum"),
                        F.coalesce(F.sum(F.col(f"{self.name}.count")), F.lit(0))
                        .cast("long").alias("count")).alias(self.name)

    def final(self) -> Column:
        s = F.col(f"{self.name}.sum").cast("double")
        n = F.col(f"{self.name}.count")
        return F.when(n > 0, s / n).alias(self.name)

    def merge_final(self) -> Column:
        s = F.sum(F.col(f"{self.name}.sum")).cast("double")
        n = F.sum(F.col(f"{self.name}.count"))
        return F.when(n > 0, s / n).alias(self.name)


@dataclass(frozen=True)
class Latest(Measure):
    """The row with the greatest ``rank`` tuple; ties fall to the row values themselves."""

    name: str
    rank: tuple = field(default_factory=tuple)
    values: tuple = field(default_factory=tuple)

    def state(self) -> Column:
        ranked = F.struct(*[_col(r).alias(f"r{i}") for i, r in enumerate(self.rank)],
                          F.struct(*[_col(v) for v in self.values]).alias("row"))
        return F.max(ranked).alias(self.name)

    def merge(self) -> Column:
        return F.max(F.col(self.name)).alias(self.name)

    def final(self) -> Column:
        return F.col(f"{self.name}.row").alias(self.name)


def rollup_states(df: DataFrame, keys: list[Column | str], measures: list[Measure]) -> DataFrame:
    """Partial states per key of one batch of raw rows."""
    return df.groupBy(*keys).agg(*[m.state() for m in measures])


def rollup_compact(states: DataFrame, keys: list[str], measures: list[Measure]) -> DataFrame:
    """Fold state rows into one still-mergeable row per key."""
    return states.groupBy(*keys).agg(*[m.merge() for m in measures])


def rollup_finalize(states: DataFrame, keys: list[Column | str], measures: list[Measure]) -> DataFrame:
    """Merge state rows per key (possibly coarser keys) and return final values."""
    return states.groupBy(*keys).agg(*[m.merge_final() for m in measures])
