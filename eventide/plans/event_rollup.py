"""Daily event rollup over the point-event feed, kept as mergeable partial states.

States per (event_date, event_type) hold a theta sketch of users, the points spent and the
number of actions. They can be built batch by batch, compacted, expired after 180 days and
merged over any span of days. The raw table is month-partitioned and expires after 30 days;
expiring raw rows never retracts states.

``event_date`` is the UTC date of ``event_time``; ``event_type`` is kept exactly as stored
(case and white space make different groups, null is a group of its own).
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from eventide.functions.time import (
    alive_after, date_of, utc_datetime, utc_day, utc_instant, utc_month,
)
from eventide.operators.conform import Check, conform_types, not_null, split_conformed, uint32
from eventide.operators.mutations import earliest_live_month
from eventide.operators.states import (
    DistinctCount, RowCount, Total, rollup_finalize, rollup_states,
)
from eventide.session import new_work_dir
from eventide.sources.schemas import DAILY_EVENT_STATES, POINT_EVENTS, POINT_EVENTS_MONTHLY
from eventide.sources.snapshots import StateTable
from eventide.sources.tables import read_table, write_clustered
from eventide.sources.versioned import VersionedTable

DEFAULT_AS_OF = "2026-01-01 00:00:00"
RAW_TTL_DAYS = 30
STATE_TTL_DAYS = 180

EVENT_KEYS = ["event_date", "event_type"]
EVENT_MEASURES = [
    DistinctCount("unique_users", "user_id"),
    Total("total_spent", "points_spent"),
    RowCount("total_actions"),
]
REPORT_COLUMNS = ["event_date", "event_type", "unique_users", "total_spent", "total_actions"]


def point_event_checks() -> list[Check]:
    """Declared unsigned 32-bit columns of the raw event table, checked in this order."""
    return [
        Check("user_id_range", uint32("user_id")),
        Check("event_type_null", not_null("event_type")),
        Check("points_null", not_null("points_spent")),
        Check("points_range", uint32("points_spent")),
    ]

# Reference SQL (DuckDB) for the daily per-type report over every raw row.
DAILY_EVENT_ROLLUP_SQL = """
SELECT (event_time AT TIME ZONE 'UTC')::DATE AS event_date, event_type,
       count(DISTINCT user_id)::BIGINT AS unique_users,
       coalesce(sum(points_spent), 0)::BIGINT AS total_spent,
       count(*)::BIGINT AS total_actions
FROM point_events GROUP BY 1, 2 ORDER BY 1, 2 NULLS FIRST
"""

# Reference SQL (DuckDB) for the daily report after the 180-day state expiry at 2026-01-01.
EXPIRE_DAILY_ROLLUP_SQL = """
SELECT * FROM (""" + DAILY_EVENT_ROLLUP_SQL + """) r
WHERE r.event_date + INTERVAL 180 DAY > DATE '2026-01-01'
"""

# Reference SQL (DuckDB) for the whole job at 2026-01-01: valid rows only, live days only.
EVENT_ROLLUP_JOB_SQL = """
SELECT (event_time AT TIME ZONE 'UTC')::DATE AS event_date, event_type,
       count(DISTINCT user_id)::BIGINT AS unique_users,
       coalesce(sum(points_spent), 0)::BIGINT AS total_spent,
       count(*)::BIGINT AS total_actions
FROM point_events
WHERE user_id BETWEEN 0 AND 4294967295 AND event_type IS NOT NULL
  AND points_spent BETWEEN 0 AND 4294967295
  AND (event_time AT TIME ZONE 'UTC')::DATE + INTERVAL 180 DAY > DATE '2026-01-01'
GROUP BY 1, 2
"""

# Reference SQL (DuckDB) for per-type figures over 2025-12-01 to 2025-12-31.
EVENT_UNIQUE_USERS_RANGE_SQL = """
SELECT event_type, count(DISTINCT user_id)::BIGINT AS unique_users,
       coalesce(sum(points_spent), 0)::BIGINT AS total_spent, count(*)::BIGINT AS total_actions
FROM point_events
WHERE (event_time AT TIME ZONE 'UTC')::DATE BETWEEN DATE '2025-12-01' AND DATE '2025-12-31'
GROUP BY 1
"""

# Reference SQL (DuckDB) for the raw rows alive after the 30-day expiry at 2026-01-01.
EXPIRE_RAW_EVENTS_SQL = """
SELECT * FROM point_events WHERE event_time + INTERVAL 30 DAY > TIMESTAMPTZ '2026-01-01 00:00:00+00'
"""

# Reference SQL (DuckDB) for the unsigned-type checks of the raw feed.
CONFORM_POINT_EVENTS_SQL = """
SELECT *, CASE
  WHEN NOT coalesce(user_id BETWEEN 0 AND 4294967295, false) THEN 'user_id_range'
  WHEN event_type IS NULL THEN 'event_type_null'
  WHEN points_spent IS NULL THEN 'points_null'
  WHEN NOT (points_spent BETWEEN 0 AND 4294967295) THEN 'points_range'
END AS reject_reason
FROM point_events
"""

# Reference SQL (DuckDB) for the month-partitioned copy of the feed.
CLUSTER_POINT_EVENTS_SQL = """
SELECT *, (year(event_time AT TIME ZONE 'UTC') * 100 + month(event_time AT TIME ZONE 'UTC'))::INTEGER AS event_month
FROM point_events
"""

# Reference SQL (DuckDB) for the figures of each day when published and in the end.
LATE_EVENT_RESTATEMENT_SQL = f"""
WITH valid AS (SELECT *, (event_time AT TIME ZONE 'UTC')::DATE AS event_date FROM ({CONFORM_POINT_EVENTS_SQL}) WHERE reject_reason IS NULL),
marked AS (SELECT *, (ingest_time AT TIME ZONE 'UTC') < event_date + INTERVAL 48 HOUR AS early FROM valid)
SELECT event_date, event_type, count(*) FILTER (WHERE early)::BIGINT AS published_actions, count(*)::BIGINT AS final_actions,
       coalesce(sum(points_spent) FILTER (WHERE early), 0)::BIGINT AS published_spent, sum(points_spent)::BIGINT AS final_spent,
       max(ingest_time) AS last_arrival
FROM marked GROUP BY 1, 2
"""

RAW_TABLE_SCHEMA = StructType([*POINT_EVENTS_MONTHLY.fields, StructField("batch_id", LongType(), True)])
QUARANTINE_SCHEMA = StructType([*POINT_EVENTS.fields, StructField("reject_reason", StringType(), True),
                                StructField("batch_id", LongType(), True)])


def conform_point_events(events: DataFrame) -> DataFrame:
    """Every row with ``reject_reason``: the first failed unsigned-type check, null if valid."""
    return conform_types(events, point_event_checks())


def with_event_date(events: DataFrame) -> DataFrame:
    return events.withColumn("event_date", utc_day("event_time"))


def daily_event_states(events: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """Partial states per (event_date, event_type), optionally per batch as well."""
    return rollup_states(with_event_date(events), [*(extra_keys or []), *EVENT_KEYS], EVENT_MEASURES)


def daily_report(states: DataFrame) -> DataFrame:
    """Final daily figures per event type, ordered by date then type (null type first)."""
    return (rollup_finalize(states, EVENT_KEYS, EVENT_MEASURES)
            .select(*REPORT_COLUMNS)
            .orderBy(F.asc("event_date"), F.asc_nulls_first("event_type")))


def state_alive(as_of_day: date, days: int = STATE_TTL_DAYS) -> Column:
    """State rows still inside their lifetime: ``event_date + days > as_of``, written as a
    comparison with a constant date so that it is pushed to the scan of the state table."""
    return F.col("event_date") > F.lit(last_expired_day(as_of_day, days))


def last_expired_day(as_of_day: date, days: int = STATE_TTL_DAYS) -> date:
    return as_of_day - timedelta(days=days)


def event_state_table(spark: SparkSession, root: str) -> StateTable:
    """Daily states of point events, which expire by their date."""
    return StateTable(spark, root, EVENT_KEYS, EVENT_MEASURES, DAILY_EVENT_STATES, date_key="event_date")


def ingest_day_batch(events: DataFrame, time_col: str = "ingest_time", batch_days: int = 1) -> DataFrame:
    """Tag each row with its batch: arrival days in UTC, ``batch_days`` days per batch."""
    day_number = F.unix_date(utc_day(time_col))
    return events.withColumn("batch_id", F.floor(day_number / batch_days).cast("long"))


def restatement(events: DataFrame, hours: int = 24) -> DataFrame:
    """Per day and event type: actions and points when published, ``hours`` after the day's end, and now.

    Only rows that pass the type checks count.
    """
    valid = with_event_date(split_conformed(conform_point_events(events))[0])
    published = F.timestamp_seconds((F.unix_date("event_date") + 1).cast("long") * 86_400 + hours * 3600)
    early = F.col("ingest_time") < published
    return valid.groupBy("event_date", "event_type").agg(
        F.count_if(early).alias("published_actions"), F.count("*").alias("final_actions"),
        F.coalesce(F.sum(F.when(early, F.col("points_spent"))), F.lit(0)).alias("published_spent"),
        F.sum("points_spent").alias("final_spent"), F.max("ingest_time").alias("last_arrival"))


class EventStore:
    """The raw event table, its quarantine and the daily state table under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.raw = VersionedTable(spark, f"{self.root}/raw", RAW_TABLE_SCHEMA,
                                  partition_by=["event_month", "batch_id"])
        self.quarantine = VersionedTable(spark, f"{self.root}/quarantine", QUARANTINE_SCHEMA,
                                         partition_by=["batch_id"])
        self.states = event_state_table(spark, f"{self.root}/states")

    def _store_conformed(self, conformed: DataFrame) -> DataFrame:
        valid, rejected = split_conformed(conformed)
        batches = [r[0] for r in conformed.select("batch_id").distinct().collect()]
        self.quarantine.append(rejected, batches)
        self.raw.append(valid.withColumn("event_month", utc_month("event_time")), batches)
        return valid

    def store_raw(self, batches: DataFrame) -> None:
        """Validate rows of one or more batches (a ``batch_id`` column) and store them.

        Rejected rows go to the quarantine with their reason; valid rows go to the
        month-partitioned raw table. Each batch replaces only its own partitions, so
        rerunning a batch changes nothing. Each table scans the input for itself: the checks are
        cheap, and keeping a whole feed on the executors' disks isn't.
        """
        self._store_conformed(conform_point_events(batches))

    def ingest(self, batches: DataFrame) -> None:
        """``store_raw``, and fold the valid rows into per-batch partial states."""
        valid = self._store_conformed(conform_point_events(batches))
        self.states.write_batches(daily_event_states(valid, ["batch_id"]))

    def compact_states(self, as_of: str | datetime, days: int = STATE_TTL_DAYS) -> int:
        """Fold all partial states into one row per key, dropping days past their lifetime."""
        return self.states.compact(last_expired_day(date_of(as_of), days))

    def expire_raw(self, as_of: str | datetime, days: int = RAW_TTL_DAYS) -> int:
        """Drop raw rows past their lifetime, as a new version of the raw table.

        Wholly expired months are dropped and wholly live months carried without being read;
        only the month holding the cutoff is rewritten.
        """
        moment = utc_datetime(as_of)
        alive = alive_after(F.col("event_time"), days, utc_instant(as_of))
        return self.raw.expire_months(alive, "event_month", earliest_live_month(moment, days),
                                      sort_by=["event_time", "user_id"])

    def report(self, as_of: str | datetime, days: int = STATE_TTL_DAYS) -> DataFrame:
        """Daily figures read from the states, limited to days alive at ``as_of``."""
        return daily_report(self.states.read_states().where(state_alive(date_of(as_of), days)))


def run_event_job(spark: SparkSession, events: DataFrame, root: str,
                  as_of: str | datetime = DEFAULT_AS_OF, batch_days: int = 7) -> DataFrame:
    """The whole event job at ``as_of``: ingest in arrival batches of ``batch_days`` days,
    compact and expire states, expire raw rows, and report from the states."""
    store = EventStore(spark, root)
    store.ingest(ingest_day_batch(events, batch_days=batch_days))
    store.compact_states(as_of)
    store.expire_raw(as_of)
    return store.report(as_of)


# -- queries over the raw tables -------------------------------------------------------------

def daily_event_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily per-type distinct users, points and actions from partial states of the feed."""
    return daily_report(daily_event_states(read_table(spark, tables_dir, "point_events")))


def event_rollup_job(spark: SparkSession, tables_dir: str,
                     as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    """Run the whole event job on the feed into a fresh store and return its report."""
    return run_event_job(spark, read_table(spark, tables_dir, "point_events"),
                         new_work_dir(spark, "event-job"), as_of)


def rollup_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partial states written one batch per arrival day, compacted, then reported."""
    events = ingest_day_batch(read_table(spark, tables_dir, "point_events"))
    table = event_state_table(spark, new_work_dir(spark, "rollup-compaction"))
    table.write_batches(daily_event_states(events, ["batch_id"]))
    table.compact()
    return daily_report(table.read_states())


def expire_daily_rollup(spark: SparkSession, tables_dir: str,
                        as_of: str | date = "2026-01-01", days: int = STATE_TTL_DAYS) -> DataFrame:
    """Daily rollup of the feed after the state table's expiry at ``as_of``."""
    table = event_state_table(spark, new_work_dir(spark, "expire-rollup"))
    table.write_batch(daily_event_states(read_table(spark, tables_dir, "point_events")), 0)
    table.compact(last_expired_day(date_of(as_of), days))
    return daily_report(table.read_states())


def event_unique_users_range(spark: SparkSession, tables_dir: str,
                             first: str | date = "2025-12-01",
                             last: str | date = "2025-12-31") -> DataFrame:
    """Per event type over a span of UTC days: distinct users, points and actions.

    Daily states are merged over the span, so users are counted once across days. The span
    is also given as a time range on ``event_time`` so the scan skips other row groups.
    """
    first_day, last_day = date_of(first), date_of(last)
    events = read_table(spark, tables_dir, "point_events")
    span_start = utc_instant(first_day)
    span_end = utc_instant(datetime(last_day.year, last_day.month, last_day.day)) + F.expr("INTERVAL 1 DAY")
    in_span = events.where((F.col("event_time") >= span_start) & (F.col("event_time") < span_end))
    states = daily_event_states(in_span)
    return (rollup_finalize(states, ["event_type"], EVENT_MEASURES)
            .select("event_type", "unique_users", "total_spent", "total_actions"))


def expire_raw_events(spark: SparkSession, tables_dir: str,
                      as_of: str | datetime = DEFAULT_AS_OF, days: int = RAW_TTL_DAYS) -> DataFrame:
    """The raw table as of ``as_of``: a snapshot of the rows within their 30-day lifetime.

    The bound on ``event_time`` reaches the scan, so expired rows are neither read nor written.
    """
    store = EventStore(spark, new_work_dir(spark, "expire-raw"))
    events = read_table(spark, tables_dir, "point_events")
    alive = alive_after(F.col("event_time"), days, utc_instant(as_of))
    store.raw.write(events.where(alive).withColumn("event_month", utc_month("event_time"))
                    .withColumn("batch_id", F.lit(0).cast("long")), sort_by=["event_time", "user_id"])
    return store.raw.read().select(*[c.name for c in POINT_EVENTS.fields])


def conform_point_events_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the feed's unsigned types: valid rows go to the typed table, rejected rows to
    the quarantine; returns both, read back, with ``reject_reason``."""
    store = EventStore(spark, new_work_dir(spark, "conform-events"))
    store.ingest(read_table(spark, tables_dir, "point_events").withColumn("batch_id", F.lit(0).cast("long")))
    cols = [c.name for c in POINT_EVENTS.fields]
    valid = store.raw.read().select(*cols, F.lit(None).cast("string").alias("reject_reason"))
    rejected = store.quarantine.read().select(*cols, "reject_reason")
    return valid.unionByName(rejected)


def cluster_point_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the feed month-partitioned and sorted by event time then user, read back."""
    path = f"{new_work_dir(spark, 'clustered-events')}/point_events"
    events = read_table(spark, tables_dir, "point_events").withColumn("event_month", utc_month("event_time"))
    write_clustered(events, path, ["event_month", "event_time", "user_id"], partition_by=["event_month"],
                    range_by=["event_month", "event_time"])
    cols = [c.name for c in POINT_EVENTS_MONTHLY.fields]
    return spark.read.schema(POINT_EVENTS_MONTHLY).parquet(path).select(*cols)


def late_event_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far late events changed each day's figures after they were published."""
    return restatement(read_table(spark, tables_dir, "point_events"))
