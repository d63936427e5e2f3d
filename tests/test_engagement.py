"""Funnels against a loop, merged quantile and frequency states within their bounds, reinstated users."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from eventide.plans import archive, engagement, sessions
from eventide.sources.schemas import ARCHIVED_USERS, WEB_SESSIONS
from eventide.sources.versioned import VersionedTable
from fixtures import T0, point_events


def steps_reached(rows, steps, limit):
    """The number of steps one user takes in order, trying every start."""
    best = 0
    for start in (t for name, t in rows if name == steps[0]):
        at, n = start, 1
        while n < len(steps):
            later = [t for name, t in rows if name == steps[n] and at < t <= start + limit]
            if not later:
                break
            at, n = min(later), n + 1
        best = max(best, n)
    return best


def test_funnel_equals_a_loop_over_users(spark):
    rng, steps = random.Random(5), ("a", "b", "a", "c")
    rows = [(rng.randrange(60), rng.choice("aabcx"), None, T0 + timedelta(hours=6 * rng.randrange(120))) for _ in range(1500)]
    # a chain of exactly two days, one a second longer, and one without time between its steps
    for user, hours in ((100, (0, 12, 24, 48)), (101, (0, 12, 24, 48.0003)), (102, (0, 0, 0, 0))):
        rows += [(user, name, None, T0 + timedelta(hours=h)) for name, h in zip(steps, hours)]
    by_user = defaultdict(list)
    for user, name, _, t in rows:
        by_user[user].append((name, t))
    reached = Counter(steps_reached(found, steps, timedelta(days=2)) for found in by_user.values())
    want = [sum(n for step, n in reached.items() if step > i) for i in range(4)]
    got = engagement.funnel(point_events(spark, rows + rows[:50]), steps, 2).orderBy("step").collect()
    assert [r["users"] for r in got] == want and want[3] > 1
    assert [r["percent_of_first"] for r in engagement.funnel(point_events(spark, [])).collect()] == [None] * 3


def test_quantiles_keep_their_bounds_over_any_split(spark):
    rng = random.Random(8)
    durations = [int(rng.paretovariate(0.6)) for _ in range(20_000)]
    rows = spark.createDataFrame([(str(i), None, T0, d, None) for i, d in enumerate(durations + [None])], WEB_SESSIONS)
    parts = [sessions.duration_states(rows.where(F.pmod(F.xxhash64("session_id"), F.lit(7)) == i)) for i in range(7)]
    merged = parts[0]
    for part in parts[1:]:
        merged = merged.union(part)
    (found,) = sessions.duration_quantiles(merged).collect()
    assert found["session_day"] == T0.date() and found["sessions"] == 20_000
    for q, value in ((0.5, found["median_duration"]), (0.95, found["p95_duration"])):
        assert value in durations
        assert sum(d < value for d in durations) <= (q + 0.01) * 20_000 and sum(d <= value for d in durations) >= (q - 0.01) * 20_000


def test_frequent_pages_are_complete_over_any_split(spark):
    rng, share = random.Random(9), 0.01
    paths = [[f"/{int(rng.paretovariate(0.7))}?q={i}" for _ in range(20)] + [None] for i in range(2000)]
    rows = spark.createDataFrame([(str(i), None, T0, 1, p) for i, p in enumerate(paths)] + [("x", None, T0, 1, None)], WEB_SESSIONS)
    states = [sessions.page_states(rows.where(F.pmod(F.xxhash64("session_id"), F.lit(3)) == i), share) for i in range(3)]
    got = {r["page"]: r["visits"] for r in sessions.frequent_pages_of(states[0].union(states[1]).union(states[2]), share).collect()}
    count = Counter(p.split("?")[0] for path in paths for p in path if p)
    total = sum(count.values())
    assert {p for p, n in count.items() if n >= share * total} <= set(got)
    assert all(count[p] >= 0.9 * share * total and abs(n - count[p]) <= 0.1 * share * total for p, n in got.items())
    assert sessions.frequent_pages_of(sessions.page_states(rows.limit(0), share), share).count() == 0


def test_reinstated_users_leave_the_ledger(spark, scratch_dir):
    day = date(2025, 10, 1)
    rows = [(1, day), (1, None), (1, date(2025, 9, 1)), (2, day), (3, None), (4, day)]
    ledger = VersionedTable(spark, f"{scratch_dir}/ledger", ARCHIVED_USERS)
    ledger.write(spark.createDataFrame(rows, ARCHIVED_USERS))
    events = spark.createDataFrame([(1, datetime(2025, 10, 2)), (1, datetime(2025, 10, 5)), (2, datetime(2025, 10, 1, 23, 59)),
                                    (3, datetime(2025, 12, 1)), (5, datetime(2025, 12, 1))], "user_id LONG, event_time TIMESTAMP_NTZ")
    back = archive.reinstate_returned(spark, ledger, events).collect()
    assert [tuple(r) for r in back] == [(1, day, datetime(2025, 10, 2), 2)]
    assert sorted(r["user_id"] for r in ledger.read().collect()) == [2, 3, 4]
    assert archive.reinstate_returned(spark, ledger, events).count() == 0
