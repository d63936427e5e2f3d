"""Grouped aggregates used across the jobs: first times, conditional counts, averages,
distinct values and sorting. All are partially aggregated before the shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def group_average(df: DataFrame, key: str | list[str], value: str, alias: str = "avg_price",
                  count_alias: str | None = None) -> DataFrame:
    """Mean of the non-null values per group (null when a group has none)."""
    keys = [key] if isinstance(key, str) else key
    aggs = [F.avg(value).alias(alias)]
    if count_alias:
        aggs.insert(0, F.count(F.lit(1)).alias(count_alias))
    return df.groupBy(*keys).agg(*aggs)


def distinct_values(df: DataFrame, path: str, keep_null: bool = False) -> DataFrame:
    """Distinct values of one field, compared exactly."""
    out = df.select(F.col(path).alias(path.split(".")[-1])).distinct()
    return out if keep_null else out.where(F.col(path.split(".")[-1]).isNotNull())
