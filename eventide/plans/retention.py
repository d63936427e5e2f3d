"""Seven-day user retention over an event feed.

A user's first event is their earliest event time. The user returned when any of their
events lies strictly after it and at most ``days`` days after it. Every user counts in the
total, including those whose window runs past the end of the data.

The summaries need one scan and no join. The per-user event counts join the events with each
user's first event (hot users spread over several tasks).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.expressions import percent_of
from eventide.functions.time import utc_day, utc_instant, within_days_after
from eventide.operators.joins import DEFAULT_HOT_KEYS, attach_first_event
from eventide.operators.mutations import expire_rows
from eventide.sources.tables import read_table

DEFAULT_AS_OF = "2026-01-01 00:00:00"

# Every event with its age: the seconds since its user's first event.
_AGED = """(SELECT user_id, event_time, epoch(event_time) - min(epoch(event_time)) OVER (PARTITION BY user_id) AS age
  FROM point_events WHERE user_id IS NOT NULL)"""
_RETURNED = "coalesce(age > 0 AND age <= 7 * 86400, false)"

# Reference SQL (DuckDB) for the seven-day return flags of every user.
USER_RETENTION_FLAGS_SQL = f"""
SELECT user_id, min(event_time) AS first_event_time, sum({_RETURNED}::INT)::BIGINT AS events_within_7d,
       bool_or({_RETURNED}) AS has_return_in_7d
FROM {_AGED} GROUP BY user_id
"""

# Reference SQL (DuckDB) for the one-row seven-day retention summary.
RETENTION_7D_SQL = f"""
SELECT users AS total_users_day_0, returned AS returned_in_7_days,
       round_even(100.0 * returned / nullif(users, 0) * 100, 0) / 100 AS retention_7d_percent
FROM (SELECT count(DISTINCT user_id)::BIGINT AS users,
             count(DISTINCT CASE WHEN {_RETURNED} THEN user_id END)::BIGINT AS returned FROM {_AGED})
"""

# Reference SQL (DuckDB) for retention over rows alive after the 30-day expiry at 2026-01-01.
RETENTION_7D_AFTER_EXPIRY_SQL = RETENTION_7D_SQL.replace(
    "point_events", "(SELECT * FROM point_events WHERE event_time + INTERVAL 30 DAY > TIMESTAMPTZ '2026-01-01 00:00:00+00')")

# Reference SQL (DuckDB) for seven-day retention per daily cohort of first events.
RETENTION_BY_COHORT_DAY_SQL = f"""
SELECT cohort_day, count(*)::BIGINT AS users, count(*) FILTER (WHERE has_return_in_7d)::BIGINT AS returned_in_7_days,
       round_even(100.0 * count(*) FILTER (WHERE has_return_in_7d) / count(*) * 100, 0) / 100 AS retention_7d_percent
FROM (SELECT (first_event_time AT TIME ZONE 'UTC')::DATE AS cohort_day, has_return_in_7d FROM ({USER_RETENTION_FLAGS_SQL}))
GROUP BY cohort_day
"""


def user_returns(events: DataFrame, key: str = "user_id", time_col: str = "event_time", days: int = 7) -> DataFrame:
    """Per user: first event time and a returned flag, from one scan and without a join.

    Only the first and last event of each user's active days matter: a user returned if the first
    day holds a later event, or if the next active day begins within the window.
    """
    spans = (events.where(F.col(key).isNotNull()).groupBy(key, utc_day(time_col).alias("_day"))
             .agg(F.min(time_col).alias("low"), F.max(time_col).alias("high")))
    active = F.sort_array(F.collect_list(F.when(F.col("low").isNotNull(), F.struct("low", "high"))))
    first, following = F.get("_active", F.lit(0)), F.get("_active", F.lit(1))
    returned = (first["high"] > first["low"]) | within_days_after(following["low"], first["low"], days)
    return (spans.groupBy(key).agg(active.alias("_active"))
            .select(key, first["low"].alias("first_event_time"), F.coalesce(returned, F.lit(False)).alias("has_return")))


def user_retention_flags(events: DataFrame, key: str = "user_id", time_col: str = "event_time",
                         days: int = 7, hot_keys: int = DEFAULT_HOT_KEYS) -> DataFrame:
    """Per user: first event time, events in the ``days`` after it, and a returned flag."""
    joined = attach_first_event(events.select(key, time_col), key, time_col,
                                "first_event_time", hot_keys)
    within = within_days_after(F.col(time_col), F.col("first_event_time"), days)
    return (joined.groupBy(key, "first_event_time")
            .agg(F.count_if(within).alias("events_within_7d"))
            .withColumn("has_return_in_7d", F.col("events_within_7d") > 0))


def retention(events: DataFrame, key: str = "user_id", time_col: str = "event_time",
              days: int = 7) -> DataFrame:
    """One row: all users, users who returned within ``days`` days, and the percentage."""
    flags = user_returns(events, key, time_col, days)
    return (flags.agg(F.count(F.lit(1)).alias("total_users_day_0"),
                      F.count_if("has_return").alias("returned_in_7_days"))
            .withColumn("retention_7d_percent",
                        percent_of("returned_in_7_days", "total_users_day_0")))


def retention_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day retention of every user of the point-event feed."""
    return retention(read_table(spark, tables_dir, "point_events"))


def user_retention_flags_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user first event, events within seven days after it, and the returned flag."""
    flags = user_retention_flags(read_table(spark, tables_dir, "point_events"))
    return flags.select("user_id", "first_event_time", "events_within_7d", "has_return_in_7d")


def retention_7d_after_expiry(spark: SparkSession, tables_dir: str,
                              as_of: str | datetime = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Seven-day retention over the events that survive the raw table's expiry at ``as_of``."""
    events = read_table(spark, tables_dir, "point_events")
    kept = expire_rows(events, "event_time", days, utc_instant(as_of))
    return retention(kept)


def retention_by_cohort(events: DataFrame, key: str = "user_id", time_col: str = "event_time",
                        days: int = 7) -> DataFrame:
    """Seven-day retention per cohort: users grouped by the UTC day of their first event."""
    flags = user_returns(events, key, time_col, days)
    return (flags.groupBy(utc_day("first_event_time").alias("cohort_day"))
            .agg(F.count(F.lit(1)).alias("users"),
                 F.count_if("has_return").alias("returned_in_7_days"))
            .withColumn("retention_7d_percent", percent_of("returned_in_7_days", "users")))


def retention_by_cohort_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day retention of each daily cohort of new users in the point-event feed."""
    return retention_by_cohort(read_table(spark, tables_dir, "point_events"))
