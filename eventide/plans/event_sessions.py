"""User sessions built from the raw event feed.

A session is a longest run of one user's events in which each follows the one before within a gap.
Events in one time slot of gap length always belong together, so they are first reduced to one run per
user and slot, in every task. Joining runs to sessions then handles at most one row for each slot of a
user, however many events they have. Stored sessions are runs too: a late event extends or joins them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from eventide.sources.keyed import KeyedTable

GAP_MINUTES = 30

EVENT_SESSIONS = StructType([
    StructField("user_id", LongType()), StructField("start_time", TimestampType()),
    StructField("end_time", TimestampType()), StructField("events", LongType())])

# Reference SQL (DuckDB) for the sessions of all events, with a gap of 30 minutes.
EVENT_SESSIONS_SQL = """
WITH steps AS (SELECT user_id, event_time, coalesce(event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE, true) AS starts
               FROM point_events WINDOW w AS (PARTITION BY user_id ORDER BY event_time)),
numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY event_time RANGE UNBOUNDED PRECEDING) AS n FROM steps)
SELECT user_id, min(event_time) AS start_time, max(event_time) AS end_time,
       (epoch(max(event_time)) - epoch(min(event_time)))::BIGINT AS duration_sec, count(*)::BIGINT AS events
FROM numbered GROUP BY user_id, n
"""


def event_runs(events: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Events reduced to one run for each user and slot of gap length."""
    slot = F.floor(F.unix_micros("event_time") / (gap_minutes * 60_000_000))
    return events.groupBy("user_id", slot.alias("_slot")).agg(
        F.min("event_time").alias("start_time"), F.max("event_time").alias("end_time"), F.count("*").alias("events")).drop("_slot")


def join_runs(runs: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Sessions (``EVENT_SESSIONS``) from runs that lie within the gap of each other."""
    along = Window.partitionBy("user_id").orderBy("start_time", "end_time")
    last_end = F.max("end_time").over(along.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("start_time") > last_end + F.make_dt_interval(mins=F.lit(gap_minutes)), F.lit(True))
    numbered = runs.withColumn("_starts", starts.cast("int")).withColumn("_session", F.sum("_starts").over(along))
    return numbered.groupBy("user_id", "_session").agg(
        F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"), F.sum("events").alias("events")).drop("_session")


def with_duration(sessions: DataFrame) -> DataFrame:
    """Sessions with their length in whole seconds."""
    return sessions.select("user_id", "start_time", "end_time",
                           (F.unix_seconds("end_time") - F.unix_seconds("start_time")).alias("duration_sec"), "events")


class EventSessions:
    """The stored sessions below ``root``, into which batches of events are merged."""

    def __init__(self, spark: SparkSession, root: str, gap_minutes: int = GAP_MINUTES):
        self.gap_minutes = gap_minutes
        self.sessions = KeyedTable(spark, root, EVENT_SESSIONS, "user_id")

    def merge(self, events: DataFrame, batch_id: int | None = None) -> None:
        """Extend and join stored sessions with a batch of events, or add new ones."""
        self.sessions.merge(event_runs(events, self.gap_minutes),
                            lambda stored, runs: join_runs(stored.union(runs), self.gap_minutes), batch_id)

    def report(self) -> DataFrame:
        return with_duration(self.sessions.read())
