"""Streams over landed files equal their batch jobs across a stop, a replay and a restart."""

from __future__ import annotations

import os
from datetime import timedelta

from pyspark.sql import functions as F

from eventide.plans import accounts, ads, event_rollup, event_sessions, orders
from eventide.sources.schemas import AD_EVENTS, ORDER_VERSIONS, POINT_EVENTS, USER_UPDATES
from eventide.streaming import jobs
from fixtures import T0, point_events
from oracle import assert_same_rows, multiset


def land(df, landing, chunks, order_col):
    """Write ``df`` into ``landing`` as one file per chunk along ``order_col``."""
    ranked = df.withColumn("_chunk", F.pmod(F.abs(F.xxhash64(order_col)), F.lit(chunks)))
    for k in range(chunks):
        ranked.where(F.col("_chunk") == k).drop("_chunk").coalesce(1).write.mode("append").parquet(landing)


def uncommit_last(checkpoint):
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    checksum = os.path.join(commits, f".{last}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)


def run_twice(start, df, order_col, scratch_dir, *target):
    landing, checkpoint = f"{scratch_dir}/landing", f"{scratch_dir}/checkpoint"
    first, rest = df.randomSplit([0.5, 0.5], seed=3)
    land(first, landing, 3, order_col)
    start(df.sparkSession, landing, *target, checkpoint).awaitTermination()
    uncommit_last(checkpoint)
    land(rest, landing, 3, order_col)
    start(df.sparkSession, landing, *target, checkpoint).awaitTermination()


def test_event_rollup_stream(spark, tiny, scratch_dir):
    events = spark.read.schema(POINT_EVENTS).parquet(f"{tiny}/point_events.parquet")
    root = f"{scratch_dir}/states"
    run_twice(jobs.start_event_rollup_stream, events, "ingest_time", scratch_dir, root)
    assert multiset(jobs.event_rollup_report(spark, root)) == \
        multiset(event_rollup.daily_event_rollup(spark, tiny))


def test_ad_stats_stream(spark, tiny, scratch_dir):
    clicks = spark.read.schema(AD_EVENTS).parquet(f"{tiny}/ad_events.parquet")
    root = f"{scratch_dir}/states"
    run_twice(jobs.start_ad_stats_stream, clicks, "event_time", scratch_dir, root)
    batch = ads.ad_daily_states(clicks)
    assert multiset(jobs.ad_stats_report(spark, root)) == multiset(ads.ad_report(batch))


def test_latest_orders_stream_ignores_late_older_versions(spark, tiny, scratch_dir):
    versions = spark.read.schema(ORDER_VERSIONS).parquet(f"{tiny}/order_versions.parquet")
    root = f"{scratch_dir}/target"
    run_twice(jobs.start_latest_orders_stream, versions, "order_id", scratch_dir, root)
    assert multiset(jobs.latest_orders_report(spark, root)) == \
        multiset(orders.latest_order_versions(versions))


def test_ingest_stream_writes_each_valid_row_once(spark, tiny, scratch_dir):
    events = spark.read.schema(POINT_EVENTS).parquet(f"{tiny}/point_events.parquet")
    root = f"{scratch_dir}/store"
    run_twice(jobs.start_event_ingest_stream, events, "ingest_time", scratch_dir, root)
    valid = event_rollup.conform_point_events(events).where("reject_reason IS NULL").drop("reject_reason")
    expected = valid.withColumn("event_month", event_rollup.utc_month("event_time"))
    assert multiset(jobs.ingested_events(spark, root)) == multiset(expected)
    assert jobs.quarantined_events(spark, root).count() == events.count() - valid.count()


def test_audit_stream_audits_each_change_once(spark, tiny, scratch_dir):
    changes = spark.read.schema(USER_UPDATES).parquet(f"{tiny}/user_updates.parquet")
    sink = f"{scratch_dir}/audit"
    run_twice(jobs.start_audit_stream, changes, "change_id", scratch_dir, sink)
    batch = accounts.audit_changes(accounts.distinct_changes(changes)).select(*jobs.AUDIT_SINK_COLUMNS[:6])
    assert multiset(jobs.audit_sink_rows(spark, sink)) == multiset(batch)


def test_event_sessions_stream_joins_late_events(spark, tiny, scratch_dir):
    events = spark.read.schema(POINT_EVENTS).parquet(f"{tiny}/point_events.parquet")
    root = f"{scratch_dir}/sessions"
    run_twice(jobs.start_event_sessions_stream, events, "ingest_time", scratch_dir, root)
    assert_same_rows(jobs.event_sessions_report(spark, root), tiny, event_sessions.EVENT_SESSIONS_SQL)


def test_sessions_end_after_the_gap_and_are_joined_by_late_events(spark, scratch_dir):
    store = event_sessions.EventSessions(spark, f"{scratch_dir}/sessions")

    def merge(batch_id, *minutes):
        store.merge(point_events(spark, [(1, None, None, T0 + timedelta(minutes=m)) for m in minutes]), batch_id)
        return sorted((r["duration_sec"], r["events"]) for r in store.report().collect())
    assert merge(0, 0, 30, 61, 61) == [(0, 2), (1800, 2)]
    assert merge(1, 45) == [(61 * 60, 5)]
    assert merge(1, 45) == [(61 * 60, 5)]  # the same batch once more
    assert merge(2, -31) == [(0, 1), (61 * 60, 5)]


def test_row_audit_stream_remembers_former_rows(spark, tiny, scratch_dir):
    changes = spark.read.schema(USER_UPDATES).parquet(f"{tiny}/user_updates.parquet")
    starting = spark.read.parquet(f"{tiny}/user_accounts.parquet")
    root, landing, checkpoint = (f"{scratch_dir}/{name}" for name in ("audit", "landing", "checkpoint"))
    bounds = [r[0] for r in changes.select("change_id").orderBy("change_id").collect()][::len(changes.collect()) // 4 + 1] + [1 << 62]
    for n, (low, high) in enumerate(zip(bounds, bounds[1:])):
        # each part brings the last changes of the one before once more
        changes.where((F.col("change_id") >= low - 3) & (F.col("change_id") < high)).coalesce(1).write.mode("append").parquet(landing)
        jobs.start_row_audit_stream(spark, landing, starting, root, checkpoint).awaitTermination()
        if n == 1:
            uncommit_last(checkpoint)
    former, want = {r["id"]: r for r in starting.collect()}, []
    for r in sorted({r["change_id"]: r for r in changes.collect()}.values(), key=lambda r: r["change_id"]):
        new = r["after_image"]
        old = former.get(new["id"])
        want += [(r["change_id"], new["id"], r["committed_at"], r["changed_by"], f, old[f], new[f])
                 for f in ("name", "email", "role") if old and old[f] != new[f]]
        former[new["id"]] = new
    assert sorted(map(tuple, jobs.row_audit_rows(spark, root).collect()), key=str) == sorted(want, key=str)
