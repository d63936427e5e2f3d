"""Scalar expressions shared by the jobs: percentages, null-safe comparisons, run stamps, row hashes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, VariantType


def percent_of(part: Column | str, total: Column | str, scale: int = 2) -> Column:
    """``100 * part / total`` as a double, rounded to ``scale`` places, halves to even.

    Null when ``total`` is zero. ``rint`` rounds halves to even, as a float percentage does.
    """
    part = F.col(part) if isinstance(part, str) else part
    total = F.col(total) if isinstance(total, str) else total
    factor = float(10 ** scale)
    ratio = F.try_divide(F.lit(100.0) * part.cast("double"), total.cast("double"))
    return F.rint(ratio * factor) / factor


def value_changed(old: Column | str, new: Column | str) -> Column:
    """Null-safe inequality (``IS DISTINCT FROM``): null to null is no change."""
    old = F.col(old) if isinstance(old, str) else old
    new = F.col(new) if isinstance(new, str) else new
    return ~old.eqNullSafe(new)


def holds(cond: Column) -> Column:
    """A condition that is false, not null, when its field is missing."""
    return F.coalesce(cond, F.lit(False))


def row_hash(df: DataFrame, columns: list[str] | None = None) -> Column:
    """A 64-bit hash of ``columns`` (default: the whole row; map and variant columns, which
    do not hash, are left out). Unlike ``rand()``, it gives the same value when a task is
    recomputed. Naming only the columns a plan needs keeps the others pruned from its scan."""
    fields = [f for f in df.schema.fields if columns is None or f.name in columns]
    cols = [F.col(f.name) for f in fields if not isinstance(f.dataType, (MapType, VariantType))]
    return F.xxhash64(F.lit(0), *cols)
