from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from eventide.plans import attribution, catalog, orders, sessions
from eventide.sources.schemas import AD_EVENTS, GOODS_CATEGORIES, ORDER_VERSIONS, PRODUCTS, WEB_SESSIONS
from oracle import multiset

T = datetime(2025, 8, 1, 10, 0, 0)
UID = "1b4e28ba-2fa1-11d2-883f-0016d3cca427"


def test_newest_version_and_tie_breaks(spark):
    rows = [
        (UID, Decimal(1), T, Decimal("5.00"), "created"),
        (UID.upper(), Decimal(1), T, Decimal("5.00"), "paid"),         # same second, higher status
        ("o-2", Decimal(1), T, Decimal("9.00"), "refunded"),
        ("o-2", Decimal(1), T, None, "created"),                        # created beats unknown
        ("o-3", Decimal(1), T, None, "paid"), ("o-3", Decimal(2), T, Decimal("1.00"), "paid"),
        ("o-4", Decimal(1), datetime(2025, 8, 2), None, None), ("o-4", Decimal(1), T, Decimal("1"), "paid"),
    ]
    versions = spark.createDataFrame(rows, ORDER_VERSIONS)
    latest = {r["order_id"]: (r["status"], r["amount"]) for r in orders.latest_order_versions(versions).collect()}
    assert latest == {UID: ("paid", Decimal("5.00")), "o-2": ("created", None),
                      "o-3": ("paid", Decimal("1.00")), "o-4": (None, None)}
    once = orders.latest_order_versions(versions)
    assert multiset(orders.latest_order_versions(once)) == multiset(once)


def test_order_checks(spark):
    rows = [(UID.upper(), Decimal(1), T, Decimal("1.00"), "paid"),
            (UID + "\n", Decimal(1), T, Decimal("1.00"), "paid"),
            (UID, Decimal("18446744073709551616"), T, Decimal("1.00"), "paid"),
            (UID, Decimal(1), T, None, "paid"),
            (UID, Decimal(1), T, Decimal("-1.00"), " created")]
    got = [(r["order_id"], r["reject_reason"]) for r in
           orders.conform_order_versions(spark.createDataFrame(rows, ORDER_VERSIONS).coalesce(1)).collect()]
    assert got == [(UID, None), (UID + "\n", "order_id_format"), (UID, "user_id_range"),
                   (UID, "amount_null"), (UID, "status_domain")]


def test_session_checks(spark):
    rows = [(UID, Decimal(1), T, 10, []), (UID[:-2], Decimal(1), T, 10, ["/"]),
            (UID, Decimal(1), T, None, ["/"]), (UID, Decimal(1), T, -1, ["/"]),
            (UID, Decimal(1), T, 2 ** 32, ["/"]), (UID, Decimal(1), T, 5, None)]
    got = [r["reject_reason"] for r in
           sessions.conform_web_sessions(spark.createDataFrame(rows, WEB_SESSIONS).coalesce(1)).collect()]
    assert got == [None, "session_id_format", "duration_null", "duration_range", "duration_range", "pages_null"]


def test_clustered_layout_laws(spark, tiny):
    stats = sessions.session_layout_stats(spark, tiny).collect()
    total = spark.read.parquet(f"{tiny}/web_sessions.parquet").count()
    assert sum(r["row_count"] for r in stats) == total
    ranges = sorted((r["min_user_id"], r["max_user_id"]) for r in stats)
    assert all(lo <= hi for lo, hi in ranges)
    assert all(prev[1] <= nxt[0] for prev, nxt in zip(ranges, ranges[1:]))


def test_session_states_merge_over_any_split(spark, tiny, scratch_dir):
    raw = spark.read.schema(WEB_SESSIONS).parquet(f"{tiny}/web_sessions.parquet")
    table = sessions.session_state_table(spark, scratch_dir)
    table.write_batches(sessions.session_states(
        raw.withColumn("batch_id", F.pmod(F.xxhash64("session_id"), F.lit(3))), ["batch_id"]))
    table.compact()
    assert multiset(sessions.session_report(table.read_states())) == \
        multiset(sessions.session_duration_stats(spark, tiny))


def test_status_history_lists_each_status_once_in_first_seen_order(spark):
    hot = [(UID, Decimal(1), datetime(2025, 8, 1, 10, m % 60), Decimal("5.00"), "paid")
           for m in range(300)]                                   # one order with many versions
    rows = hot + [
        (UID.upper(), Decimal(1), datetime(2025, 7, 31), Decimal("5.00"), "created"),
        (UID, Decimal(1), datetime(2025, 8, 3), Decimal("5.00"), "canceled"),
        (UID, Decimal(1), None, Decimal("5.00"), "refunded"),     # time unknown: listed last
        (UID, Decimal(1), datetime(2025, 8, 4), Decimal("5.00"), None),   # counted, not listed
        ("o-2", Decimal(1), T, None, "paid"), ("o-2", Decimal(1), T, None, "created"),   # tie: by text
        ("o-3", Decimal(1), None, None, None),
    ]
    versions = spark.createDataFrame(rows, ORDER_VERSIONS)
    got = {r["order_id"]: (r["versions"], r["first_order_date"], r["last_order_date"], r["statuses"])
           for r in orders.order_status_history_of(versions).collect()}
    assert got == {
        UID: (304, datetime(2025, 7, 31), datetime(2025, 8, 4),
              ["created", "paid", "canceled", "refunded"]),
        "o-2": (2, T, T, ["created", "paid"]),
        "o-3": (1, None, None, []),
    }


def test_page_stats_count_records_pages_and_first_pages(spark):
    rows = [
        ("s1", Decimal(7), T, 10, ["/home", "/beer/1"]),
        ("s2", Decimal(7), T, 20, ["/home"]),
        ("s3", Decimal(7), T, 30, ["/login", "/home", "/orders"]),
        ("s4", Decimal(7), T, 40, []),                               # no page: none visited
        ("s5", Decimal(7), T, 50, None),
        ("s6", None, T, 5, ["/x"]),
    ]
    stats = {r["user_id"]: (r["sessions"], r["pages_visited"], r["distinct_first_pages"])
             for r in sessions.session_page_stats_of(spark.createDataFrame(rows, WEB_SESSIONS)).collect()}
    assert stats == {Decimal(7): (5, 6, 2), None: (1, 1, 1)}


def test_order_job_is_the_same_for_any_batches(spark, tiny, scratch_dir):
    versions = spark.read.schema(ORDER_VERSIONS).parquet(f"{tiny}/order_versions.parquet")
    whole = multiset(orders.run_order_job(spark, [versions], f"{scratch_dir}/whole"))
    part = F.pmod(F.xxhash64(*versions.columns), F.lit(3))
    batches = [versions.where(part == k) for k in (2, 0, 1, 0)]
    assert multiset(orders.run_order_job(spark, batches, f"{scratch_dir}/parts")) == whole


def test_orders_go_to_the_last_live_click(spark):
    day = datetime(2025, 8, 1)
    clicks = [(day, 1, 5, None, None), (day, 1, 7, None, None), (day.replace(day=20), 1, 6, None, None), (day, 2, 8, None, None)]
    bought = [("at once", 1, day), ("before", 1, datetime(2025, 7, 31, 23, 59, 59)), ("between", 1, day.replace(day=19)),
              ("after", 1, datetime(2025, 9, 18, 23, 59, 59)), ("expired", 1, datetime(2025, 9, 19)), ("other", 3, day)]
    frame = spark.createDataFrame(bought, "order_id string, user_id long, order_date timestamp")
    got = attribution.credit_orders(frame, spark.createDataFrame(clicks, AD_EVENTS))
    assert {r["order_id"]: r["ad_id"] for r in got.collect()} == \
        {"at once": 7, "before": None, "between": 7, "after": 6, "expired": None, "other": None}


def test_page_moves(spark):
    rows = [("a", ["/x?q=1", None, "/x", "/y"]), ("a", ["/x?q=1", None, "/x", "/y"]), ("b", ["?", "/x", "/x", "/x"]),
            ("c", []), ("d", None), ("e", [None])]
    frame = spark.createDataFrame([(i, None, T, None, p) for i, p in rows], WEB_SESSIONS)
    got = {tuple(r) for r in sessions.page_transitions_of(frame).collect()}
    assert got == {(None, "/x", 1, 1), ("/x", "/x", 3, 2), ("/x", "/y", 1, 1), ("/y", None, 1, 1),
                   (None, "", 1, 1), ("", "/x", 1, 1), ("/x", None, 1, 1)}


def test_category_branches_follow_long_chains_and_circles(spark):
    chain = [(i, f"c{i}", i - 1) for i in range(1, 21)]
    circle = [(31, "x", 33), (32, "y", 31), (33, "z", 32), (34, "below", 33), (40, "twice", 1), (40, "again", 2), (41, "lost", 40)]
    categories = spark.createDataFrame(chain + circle, GOODS_CATEGORIES)
    blank = dict.fromkeys(PRODUCTS.names)
    products = [blank | {"product_id": str(n), "category_id": c, "price": p} for n, (c, p) in
                enumerate([(20, 1.0), (20, None), (1, 4.0), (34, 2.0), (40, 9.0), (None, 9.0), (0, 9.0)])]
    got = {r["category_id"]: tuple(r)[2:] for r in catalog.branch_totals(spark.createDataFrame(products, PRODUCTS), categories).collect()}
    assert got[1] == (19, 1, 3, 2.5) and got[2] == (18, 0, 2, 1.0) and got[20] == (0, 2, 2, 1.0)
    assert got[31] == got[32] == got[33] == (3, 0, 1, 2.0) and got[34] == (0, 1, 1, 2.0)
    assert got[41] == (0, 0, 0, None) and 40 not in got and len(got) == 25
