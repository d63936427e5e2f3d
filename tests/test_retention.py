from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from eventide.functions.expressions import percent_of
from eventide.plans.retention import retention, retention_7d, user_retention_flags, user_retention_flags_report
from fixtures import T0, point_events, seed_events




def summary(df):
    row = retention(df).first()
    return row["total_users_day_0"], row["returned_in_7_days"], row["retention_7d_percent"]


def test_three_of_four_users_return(spark):
    assert summary(seed_events(spark)) == (4, 3, 75.0)


def test_window_is_open_at_start_and_closed_at_end(spark):
    rows = [
        (1, "login", 0, T0), (1, "view", 0, T0 + timedelta(seconds=1)),
        (2, "login", 0, T0), (2, "view", 0, T0 + timedelta(days=7)),
        (3, "login", 0, T0), (3, "view", 0, T0 + timedelta(days=7, seconds=1)),
        (4, "login", 0, T0), (4, "view", 0, T0),
    ]
    flags = {r["user_id"]: r["has_return_in_7d"] for r in user_retention_flags(point_events(spark, rows)).collect()}
    assert flags == {1: True, 2: True, 3: False, 4: False}


def test_repeated_rows_count_once_per_copy(spark):
    rows = [(1, "login", 0, T0)] + [(1, "view", 0, T0 + timedelta(days=1))] * 3
    row = user_retention_flags(point_events(spark, rows)).first()
    assert row["events_within_7d"] == 3 and row["first_event_time"] == T0


def test_percentage_rounds_halves_to_even(spark):
    rows = [(u, "login", 0, T0) for u in range(32)] + [(0, "view", 0, T0 + timedelta(hours=1))]
    assert summary(point_events(spark, rows)) == (32, 1, 3.12)
    assert spark.range(1).select(percent_of(F.lit(1), F.lit(8), 2)).first()[0] == 12.5


def test_empty_input_gives_null_percentage(spark):
    assert summary(point_events(spark, [])) == (0, 0, None)


def test_hot_user_is_salted_without_changing_results(spark):
    # One user holds most rows; with a one-key hot list it is spread over salt buckets.
    rows = [(7, "view", 0, T0 + timedelta(minutes=i)) for i in range(400)]
    rows += [(u, "login", 0, T0 + timedelta(days=u)) for u in range(20)]
    rows += [(u, "view", 0, T0 + timedelta(days=u + 8)) for u in range(0, 20, 2)]
    events = point_events(spark, rows)
    salted = {r["user_id"]: (r["first_event_time"], r["events_within_7d"])
              for r in user_retention_flags(events, hot_keys=1).collect()}
    expected = {}
    for u, _, _, t in rows:
        first = min(ts for uu, _, _, ts in rows if uu == u)
        within = sum(1 for uu, _, _, ts in rows if uu == u and first < ts <= first + timedelta(days=7))
        expected[u] = (first, within)
    assert salted == expected


def test_retention_reads_two_columns_once(spark, tiny, capsys):
    retention_7d(spark, tiny).explain("formatted")
    plan = capsys.readouterr().out
    scans = [line for line in plan.splitlines() if "ReadSchema: " in line]
    assert len(scans) == 1 and "struct<user_id:bigint,event_time:timestamp>" in scans[0]
    assert "Join" not in plan


def test_flags_scan_the_events_once_more_after_the_first_events_are_stored(spark, tiny, capsys):
    user_retention_flags_report(spark, tiny).explain("formatted")
    places = [line for line in capsys.readouterr().out.splitlines() if line.startswith("Location: ")]
    assert sum("point_events" in line for line in places) == 1
    assert all("first-events" in line for line in places if "point_events" not in line)


def test_null_times_and_users(spark):
    events = spark.createDataFrame([(1, None), (2, T0), (2, None), (None, T0)], "user_id long, event_time timestamp")
    assert summary(events) == (2, 0, 0.0)
