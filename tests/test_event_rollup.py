from __future__ import annotations

import shutil
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from eventide.plans import event_rollup as ev
from fixtures import AS_OF, T0, point_events, seed_events
from oracle import multiset


def test_daily_figures_of_made_up_events(spark):
    rows = ev.daily_report(ev.daily_event_states(seed_events(spark))).collect()
    day = {(r["event_date"], r["event_type"]): (r["unique_users"], r["total_spent"], r["total_actions"]) for r in rows}
    noon = AS_OF - timedelta(hours=12)
    assert len(day) == 7
    assert day[(noon - timedelta(days=4)).date(), "view"] == (1, 3, 2)
    assert day[(noon - timedelta(days=1)).date(), "login"] == (2, 0, 2)


def _table(spark, scratch_dir):
    return ev.event_state_table(spark, f"{scratch_dir}/states")


def test_any_batch_split_and_rerun_gives_the_same_rollup(spark, tiny, scratch_dir):
    events = spark.read.parquet(f"{tiny}/point_events.parquet")
    direct = multiset(ev.daily_event_rollup(spark, tiny))
    table = _table(spark, scratch_dir)
    batches = events.withColumn("batch_id", F.pmod(F.xxhash64("user_id", "event_time"), F.lit(5)))
    table.write_batches(ev.daily_event_states(batches, ["batch_id"]))
    table.write_batches(ev.daily_event_states(batches.where("batch_id = 3"), ["batch_id"]))  # rerun
    assert multiset(ev.daily_report(table.read_states())) == direct


def test_compaction_is_idempotent_and_merges_with_later_batches(spark, tiny, scratch_dir):
    events = spark.read.parquet(f"{tiny}/point_events.parquet").withColumn(
        "batch_id", F.pmod(F.xxhash64("user_id"), F.lit(4)))
    direct = multiset(ev.daily_event_rollup(spark, tiny))
    table = _table(spark, scratch_dir)
    table.write_batches(ev.daily_event_states(events.where("batch_id < 2"), ["batch_id"]))
    table.compact()
    table.compact()
    table.write_batches(ev.daily_event_states(events.where("batch_id >= 2"), ["batch_id"]))
    assert multiset(ev.daily_report(table.read_states())) == direct
    table.compact()
    assert table.folded_batches() == {0, 1, 2, 3}
    assert multiset(ev.daily_report(table.read_states())) == direct


def test_raw_expiry_boundary_and_law(spark, scratch_dir):
    cutoff = AS_OF - timedelta(days=30)
    rows = [(1, "a", 1, cutoff), (2, "b", 1, cutoff + timedelta(seconds=1)),
            (3, "c", 1, cutoff - timedelta(days=40)), (3, "c", 1, cutoff + timedelta(days=2))]
    store = ev.EventStore(spark, f"{scratch_dir}/store")
    store.raw.write(point_events(spark, rows).withColumn("event_month", ev.utc_month("event_time"))
                    .withColumn("batch_id", F.lit(0).cast("long")))
    store.expire_raw("2026-01-01 00:00:00")
    kept = sorted(r["user_id"] for r in store.raw.read().collect())
    assert kept == [2, 3]
    store.expire_raw("2026-01-02 00:00:00")
    assert sorted(r["user_id"] for r in store.raw.read().collect()) == [3]


def test_conform_checks_in_order(spark):
    rows = [(-1, None, None, T0), (1, None, -5, T0), (1, "x", None, T0), (1, "x", 2 ** 32, T0),
            (2 ** 32, "x", 1, T0), (0, "  Odd Case ", 4294967295, T0)]
    got = [r["reject_reason"] for r in ev.conform_point_events(point_events(spark, rows)).collect()]
    assert got == ["user_id_range", "event_type_null", "points_null", "points_range", "user_id_range", None]


def test_event_job_rerun_changes_nothing(spark, tiny, scratch_dir):
    events = spark.read.parquet(f"{tiny}/point_events.parquet")
    first = multiset(ev.run_event_job(spark, events, f"{scratch_dir}/job"))
    again = multiset(ev.run_event_job(spark, events, f"{scratch_dir}/job"))
    assert first == again


def test_rows_of_folded_and_earlier_batches_still_count(spark, tiny, scratch_dir):
    events = spark.read.parquet(f"{tiny}/point_events.parquet").withColumn("batch_id", F.pmod(F.xxhash64("user_id", "event_time"), F.lit(4)))
    table = _table(spark, scratch_dir)
    # batch 2 is folded half full, batch 0 arrives after higher ones were folded
    table.write_batches(ev.daily_event_states(events.where("batch_id in (1, 3) or batch_id = 2 and points_spent > 50"), ["batch_id"]))
    table.compact()
    table.write_batches(ev.daily_event_states(events.where("batch_id in (0, 2)"), ["batch_id"]))
    direct = multiset(ev.daily_event_rollup(spark, tiny))
    assert multiset(ev.daily_report(table.read_states())) == direct
    table.compact()
    assert multiset(ev.daily_report(table.read_states())) == direct


def test_expiry_with_an_offset_equals_the_same_utc_instant(spark, tiny):
    a, b = (ev.expire_raw_events(spark, tiny, as_of).count() for as_of in ("2025-12-30T22:00:00-05:00", "2025-12-31 03:00:00"))
    assert a == b


def _states(spark, rows):
    return ev.daily_event_states(point_events(spark, rows))


def _actions(table):
    return sorted((r["event_type"], r["total_actions"]) for r in ev.daily_report(table.read_states()).collect())


def test_folded_partials_may_be_removed(spark, scratch_dir):
    table = _table(spark, scratch_dir)
    for batch, name in enumerate("abc"):
        table.write_batch(_states(spark, [(1, name, 1, T0)]), batch)
        if batch:
            table.compact()
    shutil.move(f"{scratch_dir}/states/partials/batch_id=0", f"{scratch_dir}/removed")
    assert _actions(table) == [("a", 1), ("b", 1), ("c", 1)]
    # batch 2 was folded after the others, so it can run again without them
    table.write_batch(_states(spark, [(1, "c", 1, T0), (2, "c", 1, T0)]), 2)
    table.compact()
    assert _actions(table) == [("a", 1), ("b", 1), ("c", 2)]
    # batch 1 was folded together with batch 0, whose partials are gone
    with pytest.raises(ValueError, match="gone"):
        table.write_batch(_states(spark, []), 1)
    assert _actions(table) == [("a", 1), ("b", 1), ("c", 2)]


def test_rerun_after_expiry_brings_no_expired_rows_back(spark, scratch_dir):
    table, old = _table(spark, scratch_dir), T0 - timedelta(days=200)
    batch = [(1, "old", 1, old), (1, "new", 1, T0)]
    table.write_batch(_states(spark, batch), 0)
    table.write_batch(_states(spark, [(2, "other", 1, T0)]), 1)
    table.compact(ev.last_expired_day(T0.date()))
    table.write_batch(_states(spark, batch), 0)
    assert _actions(table) == [("new", 1), ("other", 1)]
    table.compact()
    assert _actions(table) == [("new", 1), ("other", 1)]
    table.write_batch(_states(spark, []), 0)  # a rerun may also have no rows any more
    assert _actions(table) == [("other", 1)]
