"""Versioned tables: leaves carried by reference, replaced per batch, expired per month."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType, TimestampType

from eventide.functions.time import alive_after, utc_instant, utc_month
from eventide.operators.mutations import earliest_live_month
from eventide.sources.versioned import VersionedTable

SCHEMA = StructType([
    StructField("id", LongType(), False),
    StructField("t", TimestampType(), True),
    StructField("batch_id", LongType(), False),
    StructField("event_month", IntegerType(), True),
])


def _rows(spark, rows):
    df = spark.createDataFrame(rows, "id LONG, t TIMESTAMP, batch_id LONG")
    return df.withColumn("event_month", utc_month("t"))


def _ids(df):
    return sorted(r["id"] for r in df.select("id").collect())


def test_append_replaces_only_the_batch_it_rewrites(spark, scratch_dir):
    table = VersionedTable(spark, f"{scratch_dir}/t", SCHEMA, partition_by=["event_month", "batch_id"])
    t0 = datetime(2025, 11, 20)
    table.append(_rows(spark, [(1, t0, 0), (2, t0 + timedelta(days=15), 0)]), [0])
    table.append(_rows(spark, [(3, t0, 1)]), [1])
    first_batch_one = [loc for loc in table.locations() if loc.endswith("batch_id=1")]
    # a rerun of batch 1 with different rows replaces it; batch 0 is untouched
    table.append(_rows(spark, [(4, t0, 1)]), [1])
    assert _ids(table.read()) == [1, 2, 4]
    assert [loc for loc in table.locations() if loc.endswith("batch_id=1")] != first_batch_one
    # older versions stay readable
    assert _ids(table.read(1)) == [1, 2]
    assert _ids(table.read(2)) == [1, 2, 3]
    # a rerun without rows for a month, or without any, leaves none of the batch's old rows
    table.append(_rows(spark, [(1, t0, 0)]), [0])
    assert _ids(table.read()) == [1, 4]
    table.append(_rows(spark, []), [1])
    assert _ids(table.read()) == [1]


def test_month_expiry_rewrites_only_the_cutoff_month(spark, scratch_dir):
    table = VersionedTable(spark, f"{scratch_dir}/t", SCHEMA, partition_by=["event_month", "batch_id"])
    times = [datetime(2025, 10, 3), datetime(2025, 11, 1), datetime(2025, 11, 25, 12),
             datetime(2025, 12, 1, 23, 59, 59), datetime(2025, 12, 2), datetime(2025, 12, 30),
             datetime(2026, 1, 2), datetime(2026, 1, 2), None]
    table.append(_rows(spark, [(i, t, i % 2) for i, t in enumerate(times)]))
    before = table.locations()
    as_of, days = datetime(2026, 1, 1), 30
    alive = alive_after(F.col("t"), days, utc_instant(as_of))
    table.expire_months(alive, "event_month", earliest_live_month(as_of, days))

    cutoff = as_of - timedelta(days=days)
    expected = [i for i, t in enumerate(times) if t is not None and t > cutoff]
    assert _ids(table.read()) == expected
    after = table.locations()
    # months after the cutoff month (December) are carried by reference, the cutoff month
    # is rewritten, months before it are gone
    assert {loc for loc in before if "event_month=202601" in loc} <= set(after)
    assert not {loc for loc in before if "event_month=202512" in loc} & set(after)
    assert not any("event_month=202510" in loc for loc in after)
    assert not any("event_month=202511" in loc for loc in after)
