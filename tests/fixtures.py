"""Small hand-built inputs shared by the tests."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from eventide.sources.schemas import POINT_EVENTS

AS_OF = datetime(2026, 1, 1)
T0 = datetime(2025, 9, 1, 12, 0, 0)

# Made-up events: (days before as_of, user, type, points). Users 11 to 13 come back within a week.
SEED_EVENTS = [
    (9, 11, "login", 0), (9, 12, "view", 5), (4, 11, "refund", 7), (4, 12, "view", 1), (4, 12, "view", 2),
    (1, 12, "login", 0), (1, 13, "login", 0), (0, 13, "purchase", 40), (0, 14, "login", 3),
]


def point_events(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Point events from (user_id, event_type, points_spent, event_time) tuples."""
    return spark.createDataFrame(
        [(u, t, p, ts, ts + timedelta(minutes=5)) for u, t, p, ts in rows], POINT_EVENTS)


def seed_events(spark: SparkSession) -> DataFrame:
    base = AS_OF - timedelta(hours=12)
    return point_events(spark, [(u, t, p, base - timedelta(days=d)) for d, u, t, p in SEED_EVENTS])
