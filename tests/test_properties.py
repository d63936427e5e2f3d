"""Randomised properties checked against brute-force Python on small generated inputs.

* a rollup built from partial states of any batch split equals a direct count;
* seven-day retention equals a per-user loop, with or without hot-key salting;
* newest-version selection equals a per-key maximum and is idempotent.
"""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.types import LongType, StructField, StructType

from eventide.operators.states import rollup_finalize
from eventide.plans import event_rollup, orders
from eventide.plans.retention import user_retention_flags
from eventide.sources.schemas import ORDER_VERSIONS, POINT_EVENTS

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
START = datetime(2025, 12, 1)

# a few users, one of them frequent, so groups repeat and one key is hot
users = st.one_of(st.none(), st.sampled_from([1, 2, 3]), st.just(7))
times = st.integers(min_value=0, max_value=20 * 24 * 3600).map(lambda s: START + timedelta(seconds=s))
event_rows = st.lists(
    st.tuples(users, st.sampled_from(["buy", "view", None]),
              st.one_of(st.none(), st.integers(min_value=0, max_value=50)), times,
              st.integers(min_value=0, max_value=3)),
    min_size=0, max_size=40)


def _events(spark, rows):
    data = [(u, e, p, t, t) for u, e, p, t, _ in rows]
    return spark.createDataFrame(data, POINT_EVENTS)


@SETTINGS
@given(rows=event_rows)
def test_rollup_of_any_batch_split_equals_a_direct_count(spark, rows):
    schema = StructType([*POINT_EVENTS.fields, StructField("batch_id", LongType(), False)])
    batches = spark.createDataFrame([(u, e, p, t, t, b) for u, e, p, t, b in rows], schema)
    states = event_rollup.daily_event_states(batches, ["batch_id"])
    got = sorted((tuple(r) for r in event_rollup.daily_report(states).collect()), key=repr)

    groups: dict = defaultdict(lambda: [set(), 0, 0])
    for u, e, p, t, _ in rows:
        g = groups[(t.date(), e)]
        if u is not None:
            g[0].add(u)
        g[1] += p or 0
        g[2] += 1
    want = sorted(((d, e, len(s), pts, n) for (d, e), (s, pts, n) in groups.items()), key=repr)
    assert got == want


@SETTINGS
@given(rows=event_rows, hot=st.sampled_from([0, 1, 1000]))
def test_retention_flags_equal_a_per_user_loop(spark, rows, hot):
    flags = user_retention_flags(_events(spark, rows), hot_keys=hot)
    got = {r["user_id"]: (r["first_event_time"], r["events_within_7d"], r["has_return_in_7d"])
           for r in flags.collect()}

    by_user: dict = defaultdict(list)
    for u, _, _, t, _ in rows:
        if u is not None:
            by_user[u].append(t)
    want = {}
    for u, ts in by_user.items():
        first = min(ts)
        within = sum(1 for t in ts if first < t <= first + timedelta(days=7))
        want[u] = (first, within, within > 0)
    assert got == want


order_rows = st.lists(
    st.tuples(st.sampled_from(["a", "A", "b", None]), st.sampled_from([Decimal(1), Decimal(2), None]),
              st.one_of(st.none(), times),
              st.sampled_from([Decimal("1.00"), Decimal("2.50"), None]),
              st.sampled_from(["created", "paid", "canceled", "refunded", None])),
    min_size=0, max_size=30)


def _order_rank(row):
    # ranking of versions: order date, status code, amount, user id, status text; nulls lowest
    _, user, when, amount, status = row
    code = {"created": 1, "paid": 2, "canceled": 3}.get(status, 0)

    def key(v):
        return (v is not None, v if v is not None else 0)
    return (key(when), code, key(amount), key(user), key(status))


@SETTINGS
@given(rows=order_rows)
def test_newest_version_equals_a_per_key_maximum_and_is_idempotent(spark, rows):
    versions = spark.createDataFrame(rows, ORDER_VERSIONS)
    latest = orders.latest_order_versions(versions)
    got = sorted((tuple(r) for r in latest.collect()), key=repr)

    best: dict = {}
    for row in rows:
        k = row[0].lower() if row[0] is not None else None
        if k not in best or _order_rank(row) > _order_rank(best[k]):
            best[k] = row
    want = sorted(((k, *row[1:]) for k, row in best.items()), key=repr)
    assert got == want
    again = sorted((tuple(r) for r in orders.latest_order_versions(latest).collect()), key=repr)
    assert again == got


def test_finalize_of_no_states_is_empty(spark):
    empty = event_rollup.daily_event_states(_events(spark, []))
    assert rollup_finalize(empty, event_rollup.EVENT_KEYS, event_rollup.EVENT_MEASURES).count() == 0
