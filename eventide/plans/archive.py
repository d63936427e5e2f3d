"""Dormant-user archiving over nested profile events, with a dated JSON run report.

A user is archived at ``as_of`` when some event of theirs shows a registration more than
``min_age_days`` before ``as_of``, none of their events is after ``as_of - idle_days``, and
the ledger does not list them yet (under any date). Both cutoffs are strict: a registration
exactly at its cutoff is too recent and an event exactly at its cutoff is not activity.

The ledger is append-only and partitioned by archive date, then by the run that wrote the
rows; each user gets one ledger row, however many events they have. The report is built
from the stored ledger and reads only its own date's partitions, so a same-day rerun adds
nobody and rewrites the same report, and the cost of a report does not grow with the
ledger's history.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from eventide.functions.expressions import holds
from eventide.functions.time import date_of, naive_instant, shift_days
from eventide.operators.joins import exclude_known
from eventide.session import new_work_dir
from eventide.sources.documents import encode_documents
from eventide.sources.schemas import ARCHIVE_REPORT, ARCHIVED_USERS
from eventide.sources.tables import append_rows, read_table, write_json_report
from eventide.sources.versioned import VersionedTable

DEFAULT_AS_OF = "2026-01-01 00:00:00"
# The ledger's partition columns: the archive date, then the run that added the rows.
LEDGER_PARTITIONS = ["archived_on", "run_date"]
LEDGER_SCHEMA = StructType([*ARCHIVED_USERS.fields, StructField("run_date", StringType(), True)])
EARLIER_RUNS = "earlier"
MIN_AGE_DAYS = 30
IDLE_DAYS = 14

# Reference SQL (DuckDB) for users archived at 2026-01-01 against the given ledger.
ARCHIVE_DORMANT_USERS_SQL = """
SELECT user_id, DATE '2026-01-01' AS archived_on FROM profile_events
GROUP BY user_id
HAVING bool_or(coalesce(user_info.registration_date < TIMESTAMP '2026-01-01' - INTERVAL 30 DAY, false))
   AND NOT bool_or(event_time > TIMESTAMP '2026-01-01' - INTERVAL 14 DAY)
   AND user_id NOT IN (SELECT user_id FROM archived_users WHERE user_id IS NOT NULL)
"""

# Reference SQL (DuckDB) for the run report of 2026-01-01.
ARCHIVE_REPORT_SQL = """
WITH ledger AS (
  SELECT user_id, archived_on FROM archived_users
  UNION ALL (""" + ARCHIVE_DORMANT_USERS_SQL + """))
SELECT '2026-01-01' AS date, count(DISTINCT user_id)::BIGINT AS archived_users_count,
       coalesce(list_sort(list(DISTINCT user_id)), []) AS archived_user_ids
FROM ledger WHERE archived_on = DATE '2026-01-01'
"""

# Reference SQL (DuckDB) for users listed more than once in the ledger.
LEDGER_KEY_VIOLATIONS_SQL = """
SELECT user_id, count(*)::BIGINT AS occurrences, min(archived_on) AS first_archived_on,
       (count(archived_on) = 0) OR (count(archived_on) = count(*) AND min(archived_on) = max(archived_on)) AS same_day
FROM archived_users GROUP BY user_id HAVING count(*) > 1
"""


# Reference SQL (DuckDB) for archived users with events after their archiving date.
REINSTATE_ARCHIVED_SQL = """
SELECT user_id, archived_on, min(event_time) AS returned_at, count(*)::BIGINT AS events_since
FROM (SELECT user_id, max(archived_on) AS archived_on FROM archived_users GROUP BY user_id) JOIN profile_events USING (user_id)
WHERE event_time >= archived_on + INTERVAL 1 DAY GROUP BY user_id, archived_on
"""


def dormant_users(events: DataFrame, ledger: DataFrame, as_of: str | datetime = DEFAULT_AS_OF,
                  min_age_days: int = MIN_AGE_DAYS, idle_days: int = IDLE_DAYS) -> DataFrame:
    """Users to archive at ``as_of``: ``user_id`` and ``archived_on`` (the date of ``as_of``).

    One grouped pass over the events decides both conditions per user (a registration before
    the age cutoff on any event; no event after the idle cutoff), then an anti-join drops
    users the ledger already lists. Both steps aggregate before shuffling.
    """
    moment = naive_instant(as_of)
    registered_before = shift_days(moment, -min_age_days)
    active_after = shift_days(moment, -idle_days)
    per_user = events.groupBy("user_id").agg(
        F.bool_or(holds(F.col("user_info.registration_date") < registered_before)).alias("_old"),
        F.bool_or(holds(F.col("event_time") > active_after)).alias("_active"))
    candidates = per_user.where(F.col("_old") & ~F.col("_active")).select("user_id")
    return (exclude_known(candidates, ledger, "user_id")
            .withColumn("archived_on", F.lit(date_of(as_of))))


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Ledger rows with their ``run_date``; filters on ``archived_on`` or ``run_date`` prune
    partitions."""
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)


def start_ledger(earlier: DataFrame, ledger_path: str) -> None:
    """Start a ledger from rows of earlier runs (``user_id``, ``archived_on``)."""
    append_rows(earlier.select("user_id", "archived_on", F.lit(EARLIER_RUNS).alias("run_date")),
                ledger_path, partition_by=LEDGER_PARTITIONS)


def archive_report_of(ledger: DataFrame, as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    """One row for the date of ``as_of``: date, number of users, their ids ascending.

    Also one row, with 0 and an empty list, when nobody was archived on that date.
    """
    day = date_of(as_of)
    ids = F.sort_array(F.collect_set("user_id"))
    return (ledger.where(F.col("archived_on") == F.lit(day))
            .agg(ids.alias("archived_user_ids"))
            .select(F.lit(day.isoformat()).alias("date"),
                    F.size("archived_user_ids").cast("long").alias("archived_users_count"),
                    "archived_user_ids"))


def run_archive(spark: SparkSession, events: DataFrame, ledger_path: str, report_dir: str,
                as_of: str | datetime = DEFAULT_AS_OF, min_age_days: int = MIN_AGE_DAYS,
                idle_days: int = IDLE_DAYS) -> DataFrame:
    """Archive dormant users into the ledger and write the dated report; return the report.

    The new ledger rows land in the run date's partition (append, so earlier rows stay).
    The report is then computed from the stored ledger and written as UTF-8 JSON under
    ``report_dir/<yyyy-MM-dd>``, replacing an earlier report of that date.
    """
    new_rows = dormant_users(events, read_ledger(spark, ledger_path), as_of, min_age_days, idle_days)
    append_rows(new_rows.withColumn("run_date", F.col("archived_on").cast("string")), ledger_path,
                partition_by=LEDGER_PARTITIONS)
    report = archive_report_of(read_ledger(spark, ledger_path), as_of)
    target = f"{report_dir.rstrip('/')}/{date_of(as_of).isoformat()}"
    write_json_report(report, target)
    return spark.read.schema(ARCHIVE_REPORT).json(target)


def returned_users(ledger: DataFrame, events: DataFrame) -> DataFrame:
    """Archived users with an event after the day they were archived on: user_id, archived_on,
    returned_at (the first such event) and events_since.

    The last date of a user counts; one without any date stays archived. Events are reduced to users and
    days before the join.
    """
    archived = ledger.groupBy("user_id").agg(F.max("archived_on").alias("archived_on")).where("archived_on is not null")
    days = events.groupBy("user_id", F.to_date("event_time").alias("_day")).agg(F.min("event_time").alias("_first"), F.count("*").alias("_n"))
    return (days.join(archived, "user_id").where(F.col("_day") > F.col("archived_on")).groupBy("user_id", "archived_on")
            .agg(F.min("_first").alias("returned_at"), F.sum("_n").alias("events_since")))


def reinstate_returned(spark: SparkSession, ledger: VersionedTable, events: DataFrame) -> DataFrame:
    """Take returned users off the ledger, as its next version; return one row for each of them."""
    before = ledger.current_version()
    ledger.write(exclude_known(ledger.read(before), returned_users(ledger.read(before), events), "user_id"))
    return returned_users(ledger.read(before), events)


def seed_ledger(spark: SparkSession, tables_dir: str, ledger_path: str) -> None:
    """Start a ledger from the archived-users table of earlier runs."""
    start_ledger(read_table(spark, tables_dir, "archived_users"), ledger_path)


# -- queries over the raw tables -------------------------------------------------------------

def archive_dormant_users(spark: SparkSession, tables_dir: str,
                          as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    """Run the archiving job against a copy of the ledger; return the ledger rows it added."""
    root = new_work_dir(spark, "archive")
    ledger_path = f"{root}/archived_users"
    seed_ledger(spark, tables_dir, ledger_path)
    run_archive(spark, read_table(spark, tables_dir, "profile_events"), ledger_path,
                f"{root}/reports", as_of)
    run_key = date_of(as_of).isoformat()
    return (read_ledger(spark, ledger_path).where(F.col("run_date") == run_key)
            .select("user_id", "archived_on"))


def archive_report(spark: SparkSession, tables_dir: str,
                   as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    """Run the archiving job against a copy of the ledger; return its dated report."""
    root = new_work_dir(spark, "archive-report")
    ledger_path = f"{root}/archived_users"
    seed_ledger(spark, tables_dir, ledger_path)
    return run_archive(spark, read_table(spark, tables_dir, "profile_events"), ledger_path,
                       f"{root}/reports", as_of)


def ledger_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users listed more than once in the archive ledger, with their first date and whether
    all their rows carry the same date (nulls equal only to each other)."""
    ledger = read_table(spark, tables_dir, "archived_users")
    nulls = F.count(F.lit(1)) - F.count("archived_on")
    same = (nulls == F.count(F.lit(1))) | ((nulls == 0) & (F.min("archived_on") == F.max("archived_on")))
    return (ledger.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("occurrences"), F.min("archived_on").alias("first_archived_on"),
                 same.alias("same_day"))
            .where(F.col("occurrences") > 1))


def profile_events_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each profile event as a JSON document that decodes back to the same typed values."""
    events = read_table(spark, tables_dir, "profile_events")
    return events.select("user_id", encode_documents(events).alias("doc"))


def reinstate_archived_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take users who came back off a copy of the ledger; return them."""
    ledger = VersionedTable(spark, f"{new_work_dir(spark, 'reinstate')}/archived_users", ARCHIVED_USERS)
    ledger.write(read_table(spark, tables_dir, "archived_users"))
    return reinstate_returned(spark, ledger, read_table(spark, tables_dir, "profile_events"))
