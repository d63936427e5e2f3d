"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime, timezone
from decimal import Decimal

import duckdb

TABLES = [
    "point_events", "ad_events", "web_sessions", "order_versions", "goods_categories",
    "products", "product_feed", "profile_events", "archived_users", "user_accounts",
    "user_updates",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def norm(value):
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else round(value, 6)
    if isinstance(value, Decimal):
        return round(float(value), 6)
    if hasattr(value, "asDict"):
        value = value.asDict()
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(v) for v in row) for row in df.collect()]


def sql_rows(tables_dir: str, sql: str) -> list[tuple]:
    return [tuple(norm(v) for v in row) for row in duck(tables_dir).sql(sql).fetchall()]


def assert_same_rows(df, tables_dir: str, sql: str, ordered: bool = False) -> None:
    got, want = spark_rows(df), sql_rows(tables_dir, sql)
    if ordered:
        assert got == want
        return
    diff_got = Counter(got) - Counter(want)
    diff_want = Counter(want) - Counter(got)
    assert not diff_got and not diff_want, (
        f"{len(got)} rows vs {len(want)}; extra {list(diff_got.items())[:5]}; "
        f"missing {list(diff_want.items())[:5]}")


def multiset(df) -> Counter:
    """The rows of a DataFrame as a multiset of normalised tuples."""
    return Counter(spark_rows(df))
