from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from eventide.plans import sessions, tables
from eventide.sources.schemas import USER_ACCOUNTS
from eventide.sources.tables import create_table, layout_stats, write_interleaved
from oracle import multiset


def test_roundtrip_appends_and_second_run_doubles(spark, tiny, scratch_dir):
    accounts = spark.read.schema(USER_ACCOUNTS).parquet(f"{tiny}/user_accounts.parquet")
    path = f"{scratch_dir}/accounts"
    assert tables.roundtrip(spark, accounts, path).count() == accounts.count()
    assert tables.roundtrip(spark, accounts, path).count() == 2 * accounts.count()
    assert create_table(spark, path, USER_ACCOUNTS) is False


def test_declared_tables_are_created_once(spark, scratch_dir):
    first = {r["table_name"]: r["created"] for r in tables.create_declared(spark, scratch_dir).collect()}
    again = {r["table_name"]: r["created"] for r in tables.create_declared(spark, scratch_dir).collect()}
    assert all(first.values()) and not any(again.values())


def files_read(stats, key, values):
    """The mean share of files whose range of ``key`` holds a value."""
    files = [(r[f"min_{key}"], r[f"max_{key}"]) for r in stats if r[f"min_{key}"] is not None]
    return sum(low <= v <= high for v in values for low, high in files) / len(values) / len(stats)


def test_lookups_by_either_key_skip_most_files(spark, scratch_dir):
    # one user holds a third of the rows
    start = datetime(2025, 1, 1)
    rows = [(0 if i % 3 == 0 else i * 7919 % 1000, start + timedelta(minutes=i * 104729 % 50_000), i) for i in range(20_000)]
    df = spark.createDataFrame([*rows, (None, start, -1), (5, None, -2), (None, None, -3)], "user_id long, at timestamp, n long")
    write_interleaved(df, f"{scratch_dir}/t", ["user_id", "at"], files=64)
    assert multiset(spark.read.parquet(f"{scratch_dir}/t")) == multiset(df)
    stats = layout_stats(spark, f"{scratch_dir}/t", ["user_id", "at"]).collect()
    assert len(stats) >= 60 and max(r["row_count"] for r in stats) < 1000
    assert files_read(stats, "user_id", range(1, 1000, 50)) < 0.3
    assert files_read(stats, "at", [start + timedelta(minutes=m) for m in range(10, 50_000, 2500)]) < 0.3
    write_interleaved(df.where(F.lit(False)), f"{scratch_dir}/none", ["user_id", "at"])
    assert spark.read.schema(df.schema).parquet(f"{scratch_dir}/none").isEmpty()


def test_two_key_layout_keeps_every_session(spark, tiny):
    stats = sessions.session_two_key_layout(spark, tiny).collect()
    assert sum(r["row_count"] for r in stats) == spark.read.parquet(f"{tiny}/web_sessions.parquet").count()
