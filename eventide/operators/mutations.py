"""Updates, deletes and expiry as pure DataFrame transforms.

Parquet tables are immutable, so a mutation returns the new table contents; callers write it
as a new snapshot (``sources.snapshots``) instead of rewriting the folder being read.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.expressions import holds
from eventide.functions.time import alive_after


def update_all(df: DataFrame, cond: Column | None, values: dict[str, Column | object]) -> DataFrame:
    """Set ``values`` on every matching row; a new column is null on the other rows."""
    updates = {}
    for name, v in values.items():
        new = v if isinstance(v, Column) else F.lit(v)
        if cond is None:
            updates[name] = new
        else:
            old = F.col(name) if name in df.columns else F.lit(None)
            updates[name] = F.when(holds(cond), new).otherwise(old)
    return df.withColumns(updates)


def delete_where(df: DataFrame, cond: Column) -> tuple[DataFrame, DataFrame]:
    """Remove matching rows. Returns the kept rows and a one-row count of deleted rows.

    A row whose condition is null (missing field) is kept.
    """
    kept = df.where(~holds(cond))
    deleted = df.agg(F.count_if(holds(cond)).alias("deleted_count"))
    return kept, deleted


def expire_rows(df: DataFrame, time_col: str, days: int, as_of: Column,
                month_col: str | None = None, as_of_month: int | None = None,
                instant: bool = True) -> DataFrame:
    """Keep rows still inside their lifetime: ``time_col + days > as_of``.

    With a month partition column and the earliest live month, whole expired partitions are
    pruned at the scan as well.
    """
    kept = df.where(alive_after(F.col(time_col), days, as_of))
    if month_col is not None and as_of_month is not None:
        kept = kept.where(F.col(month_col) >= F.lit(as_of_month))
    return kept


def earliest_live_month(as_of: datetime, days: int) -> int:
    """Year-month of the oldest instant that can still be alive (for partition pruning)."""
    from datetime import timedelta
    cutoff = as_of - timedelta(days=days)
    return cutoff.year * 100 + cutoff.month
