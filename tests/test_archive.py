from __future__ import annotations

import json
import os
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from eventide.plans import archive
from eventide.sources.documents import decode_documents
from eventide.sources.schemas import ARCHIVED_USERS, PROFILE_EVENTS

AS_OF = datetime(2025, 11, 13)


def events(spark, rows):
    """Profile events from (user_id, event_time, registration_date) tuples; emails are made up."""
    return spark.createDataFrame(
        [(u, "login", t, None if r is False else (f"user{u}@example.invalid", r)) for u, t, r in rows],
        PROFILE_EVENTS)


def run(spark, scratch_dir, rows, ledger_rows=()):
    ledger = f"{scratch_dir}/ledger"
    archive.start_ledger(spark.createDataFrame(list(ledger_rows), ARCHIVED_USERS), ledger)
    report = archive.run_archive(spark, events(spark, rows), ledger, f"{scratch_dir}/reports", AS_OF)
    return report.first(), ledger


def test_cutoffs_are_strict_and_each_user_is_archived_once(spark, scratch_dir):
    old = AS_OF - timedelta(days=200)
    rows = [
        (123, AS_OF - timedelta(days=60), old),                     # dormant
        (124, AS_OF - timedelta(days=60), AS_OF - timedelta(days=10)),  # recent registrant
        (125, AS_OF - timedelta(days=60), old), (125, AS_OF - timedelta(days=1), old),  # active
        (126, AS_OF - timedelta(days=60), old),                     # already in the ledger
        (127, AS_OF - timedelta(days=60), AS_OF - timedelta(days=30)),  # registered exactly at cutoff
        (128, AS_OF - timedelta(days=14), old),                     # event exactly at idle cutoff
        (129, AS_OF - timedelta(days=90), old), (129, AS_OF - timedelta(days=80), old),
        (129, AS_OF - timedelta(days=70), old),                     # three old events
        (130, AS_OF - timedelta(days=90), False),                   # no user_info
    ]
    report, _ = run(spark, scratch_dir, rows, [(126, date(2025, 1, 1))])
    assert report["date"] == "2025-11-13"
    assert report["archived_user_ids"] == [123, 128, 129]
    assert report["archived_users_count"] == 3


def test_same_day_rerun_adds_nobody_and_rewrites_the_same_report(spark, scratch_dir):
    rows = [(u, AS_OF - timedelta(days=60), AS_OF - timedelta(days=100)) for u in (5, 3, 9)]
    first, ledger = run(spark, scratch_dir, rows)
    again = archive.run_archive(spark, events(spark, rows), ledger, f"{scratch_dir}/reports", AS_OF).first()
    assert first == again and first["archived_user_ids"] == [3, 5, 9]
    assert archive.read_ledger(spark, ledger).count() == 3
    files = [f for f in os.listdir(f"{scratch_dir}/reports/2025-11-13") if f.endswith(".json")]
    with open(f"{scratch_dir}/reports/2025-11-13/{files[0]}", encoding="utf-8") as handle:
        assert json.loads(handle.readline())["archived_user_ids"] == [3, 5, 9]


def test_nobody_qualifying_still_gives_a_report(spark, scratch_dir):
    report, _ = run(spark, scratch_dir, [(1, AS_OF - timedelta(days=1), AS_OF - timedelta(days=100))])
    assert (report["archived_users_count"], report["archived_user_ids"]) == (0, [])


def test_profile_documents_decode_to_the_same_values(spark, odd):
    table = spark.read.schema(PROFILE_EVENTS).parquet(f"{odd}/profile_events.parquet")
    docs = table.select("user_id", "event_type", "event_time", "user_info",
                        archive.encode_documents(table).alias("doc"))
    decoded = docs.select("*", decode_documents(F.col("doc"), PROFILE_EVENTS).alias("d"))
    mismatched = decoded.where(~F.struct("user_id", "event_type", "event_time", "user_info")
                               .eqNullSafe(F.struct("d.user_id", "d.event_type", "d.event_time", "d.user_info")))
    assert mismatched.count() == 0
