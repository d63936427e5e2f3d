"""Web session jobs: type checks, per-user duration statistics and a clustered layout.

Duration states per user are ``struct(sum, count)`` and ``max`` of the non-null durations,
so the average is always a sum over a count, never an average of averages.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from eventide.functions.time import utc_day, utc_month
from eventide.operators.conform import (
    Check, conform_types, not_null, split_conformed, uint32, uint64, uuid_text,
)
from eventide.operators.states import (
    DistinctCount, Maximum, Mean, RowCount, Total, rollup_finalize, rollup_states,
)
from eventide.session import new_work_dir
from eventide.sources.schemas import SESSION_STATES, WEB_SESSIONS
from eventide.sources.snapshots import StateTable
from eventide.sources.tables import layout_stats, read_table, write_clustered, write_interleaved
from eventide.sources.versioned import VersionedTable

SESSION_KEYS = ["user_id"]
SESSION_MEASURES = [Mean("avg_duration", "duration_sec"), Maximum("max_duration", "duration_sec")]
SESSION_COLUMNS = [f.name for f in WEB_SESSIONS.fields]
PAGE_MEASURES = [RowCount("sessions"), Total("pages_visited", "_page_count"),
                 DistinctCount("distinct_first_pages", "_first_page")]
QUARANTINE_SCHEMA = StructType([*WEB_SESSIONS.fields, StructField("reject_reason", StringType(), True)])

# Reference SQL (DuckDB) for per-user average and maximum session duration.
SESSION_DURATION_STATS_SQL = """
SELECT user_id, avg(duration_sec)::DOUBLE AS avg_duration, max(duration_sec) AS max_duration
FROM web_sessions GROUP BY user_id
"""

#: Sketches of this size know a value's rank to well within 0.01.
QUANTILE_SKETCH = 800

# Reference SQL (DuckDB) for per-user sessions, pages visited and distinct first pages.
SESSION_PAGE_STATS_SQL = """
SELECT user_id, count(*)::BIGINT AS sessions, coalesce(sum(len(pages)), 0)::BIGINT AS pages_visited,
       count(DISTINCT pages[1])::BIGINT AS distinct_first_pages
FROM web_sessions GROUP BY user_id
"""

# Reference SQL (DuckDB) for the moves between pages, with entries and exits.
PAGE_TRANSITIONS_SQL = """
WITH visits AS (SELECT DISTINCT ON (session_id) session_id, pages FROM web_sessions ORDER BY session_id),
paths AS (SELECT session_id, list_transform(list_filter(pages, lambda p: p IS NOT NULL), lambda p: split_part(p, '?', 1)) AS p FROM visits),
moves AS (SELECT session_id, p[i] AS from_page, p[i + 1] AS to_page
          FROM (SELECT *, unnest(range(0, len(p) + 1)) AS i FROM paths WHERE len(p) > 0))
SELECT from_page, to_page, count(*)::BIGINT AS moves, count(DISTINCT session_id)::BIGINT AS sessions
FROM moves GROUP BY ALL
"""

# Reference SQL (DuckDB) for the UUID and unsigned checks of raw sessions.
CONFORM_WEB_SESSIONS_SQL = """
SELECT CASE WHEN reject_reason IS NULL THEN lower(session_id) ELSE session_id END AS session_id,
       user_id, start_time, duration_sec, pages, reject_reason
FROM (SELECT *, CASE
  WHEN NOT coalesce(regexp_full_match(session_id,
       '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'), false) THEN 'session_id_format'
  WHEN NOT coalesce(user_id BETWEEN 0 AND 18446744073709551615, false) THEN 'user_id_range'
  WHEN duration_sec IS NULL THEN 'duration_null'
  WHEN NOT (duration_sec BETWEEN 0 AND 4294967295) THEN 'duration_range'
  WHEN pages IS NULL THEN 'pages_null'
END AS reject_reason FROM web_sessions)
"""

# Reference SQL (DuckDB) for the clustered copy: the same rows.
CLUSTER_WEB_SESSIONS_SQL = "SELECT * FROM web_sessions"


def web_session_checks() -> list[Check]:
    """Declared UUID, unsigned 64-bit and unsigned 32-bit session columns, in check order."""
    return [
        Check("session_id_format", uuid_text("session_id")),
        Check("user_id_range", uint64("user_id")),
        Check("duration_null", not_null("duration_sec")),
        Check("duration_range", uint32("duration_sec")),
        Check("pages_null", not_null("pages")),
    ]


def conform_web_sessions(sessions: DataFrame) -> DataFrame:
    """Every session with ``reject_reason``; valid session ids are lower-cased."""
    return conform_types(sessions, web_session_checks(),
                         normalise={"session_id": F.lower(F.col("session_id"))})


def session_states(sessions: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    return rollup_states(sessions, [*(extra_keys or []), *SESSION_KEYS], SESSION_MEASURES)


def session_report(states: DataFrame) -> DataFrame:
    return (rollup_finalize(states, SESSION_KEYS, SESSION_MEASURES)
            .select("user_id", "avg_duration", "max_duration"))


def session_page_states(sessions: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """Partial page states per user: session count, pages visited (a session without a page
    list counts none) and a sketch of the first pages."""
    pages = sessions.select(
        *(extra_keys or []), *SESSION_KEYS,
        F.coalesce(F.size("pages"), F.lit(0)).alias("_page_count"),
        F.concat(F.lit("/"), F.try_element_at("pages", F.lit(1))).alias("_first_page"))
    return rollup_states(pages, [*(extra_keys or []), *SESSION_KEYS], PAGE_MEASURES)


def session_state_table(spark: SparkSession, root: str) -> StateTable:
    return StateTable(spark, root, SESSION_KEYS, SESSION_MEASURES, SESSION_STATES)


def session_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: mean and maximum non-null session duration, from mergeable states."""
    return session_report(session_states(read_table(spark, tables_dir, "web_sessions")))


def session_page_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: sessions, total pages visited and distinct first pages, from mergeable
    states (each session record counts once, as in the duration statistics)."""
    return session_page_stats_of(read_table(spark, tables_dir, "web_sessions"))


def session_page_stats_of(sessions: DataFrame) -> DataFrame:
    """Final page statistics per user from the session records."""
    return (rollup_finalize(session_page_states(sessions), SESSION_KEYS, PAGE_MEASURES)
            .select("user_id", "sessions", "pages_visited", "distinct_first_pages"))


def page_transitions_of(sessions: DataFrame) -> DataFrame:
    """Moves between pages within sessions: from_page, to_page, moves and sessions that make them.

    A null from_page is an entry and a null to_page an exit. A page is an address up to its first
    ``?``; null entries are skipped. Rows that share a session_id are copies and count once.
    """
    pages = F.transform(F.filter("pages", lambda p: p.isNotNull()), lambda p: F.substring_index(p, "?", 1))
    outside = F.array(F.lit(None).cast("string"))
    paths = (sessions.select("session_id", pages.alias("path")).dropDuplicates(["session_id"])
             .where(F.size("path") > 0))
    steps = F.arrays_zip(F.concat(outside, "path").alias("from_page"), F.concat("path", outside).alias("to_page"))
    # the copies were dropped by session, so counting within a session needs no further shuffle
    per_session = (paths.select("session_id", F.inline(steps)).groupBy("session_id", "from_page", "to_page")
                   .agg(F.count(F.lit(1)).alias("times")))
    return per_session.groupBy("from_page", "to_page").agg(
        F.sum("times").alias("moves"), F.count(F.lit(1)).alias("sessions"))


def page_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How visitors move from page to page within their sessions."""
    return page_transitions_of(read_table(spark, tables_dir, "web_sessions"))


def duration_states(sessions: DataFrame) -> DataFrame:
    """Mergeable states per UTC day of start: the number of durations and a quantile sketch of them."""
    known = sessions.where("duration_sec is not null")
    return known.groupBy(utc_day("start_time").alias("session_day")).agg(
        F.count("*").alias("sessions"), F.kll_sketch_agg_bigint("duration_sec", QUANTILE_SKETCH).alias("durations"))


def duration_quantiles(states: DataFrame) -> DataFrame:
    """Median and 95th percentile per day from any states of it, each a duration that occurs."""
    merged = states.groupBy("session_day").agg(
        F.sum("sessions").alias("sessions"), F.kll_merge_agg_bigint("durations", QUANTILE_SKETCH).alias("durations"))
    return merged.select("session_day", "sessions", *[F.kll_sketch_get_quantile_bigint("durations", F.lit(q)).alias(name)
                                                      for q, name in ((0.5, "median_duration"), (0.95, "p95_duration"))])


def session_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 95th percentile of session duration per day, from mergeable states."""
    sessions = read_table(spark, tables_dir, "web_sessions")
    return duration_quantiles(duration_states(sessions))


def page_states(sessions: DataFrame, share: float) -> DataFrame:
    """One mergeable state of page visits: their number and a summary of the most frequent pages.

    The summary keeps enough pages to know each count to within a tenth of ``share`` of all visits.
    """
    tracked = 2 ** math.ceil(math.log2(40 / share))
    visits = sessions.select(F.explode("pages").alias("page")).where("page is not null").select(F.substring_index("page", "?", 1).alias("page"))
    return visits.agg(F.count("*").alias("total"), F.call_function("approx_top_k_accumulate", "page", F.lit(tracked)).alias("pages"))


def frequent_pages_of(states: DataFrame, share: float) -> DataFrame:
    """Pages with at least ``share`` of all visits, from any page states: page, visits.

    A count is exact or too high by at most a tenth of ``share`` of all visits, so no such page is
    missed, and none with less than nine tenths of it is listed.
    """
    tracked = 2 ** math.ceil(math.log2(40 / share))
    merged = states.agg(F.sum("total").alias("total"), F.call_function("approx_top_k_combine", "pages", F.lit(tracked)).alias("pages"))
    most = F.call_function("approx_top_k_estimate", "pages", F.lit(math.ceil(2 / share)))
    return (merged.where("total > 0").select("total", F.inline(most)).where(F.col("count") >= share * F.col("total"))
            .select(F.col("item").alias("page"), F.col("count").alias("visits")))


def frequent_pages(spark: SparkSession, tables_dir: str, share: float = 0.001) -> DataFrame:
    """The pages with at least a thousandth of all visits."""
    return frequent_pages_of(page_states(read_table(spark, tables_dir, "web_sessions"), share), share)


def session_stats_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duration states written one batch per start month, compacted, then reported."""
    sessions = read_table(spark, tables_dir, "web_sessions")
    batches = sessions.withColumn("batch_id", utc_month("start_time").cast("long"))
    table = session_state_table(spark, new_work_dir(spark, "session-compaction"))
    table.write_batches(session_states(batches, ["batch_id"]))
    table.compact()
    return session_report(table.read_states())


def conform_web_sessions_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check raw sessions; valid rows go to the typed table, rejected rows to the quarantine.

    Returns both, read back, with ``reject_reason``.
    """
    root = new_work_dir(spark, "conform-sessions")
    valid, rejected = split_conformed(conform_web_sessions(read_table(spark, tables_dir, "web_sessions")))
    typed = VersionedTable(spark, f"{root}/web_sessions", WEB_SESSIONS)
    quarantine = VersionedTable(spark, f"{root}/quarantine", QUARANTINE_SCHEMA)
    typed.write(valid)
    quarantine.write(rejected)
    return (typed.read().withColumn("reject_reason", F.lit(None).cast("string"))
            .unionByName(quarantine.read()))


def clustered_sessions_path(spark: SparkSession, tables_dir: str) -> str:
    """Write the session table range-partitioned by user and sorted by user then start time."""
    path = f"{new_work_dir(spark, 'clustered-sessions')}/web_sessions"
    write_clustered(read_table(spark, tables_dir, "web_sessions"), path, ["user_id", "start_time"])
    return path


def cluster_web_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The session table rewritten for per-user reads, read back."""
    path = clustered_sessions_path(spark, tables_dir)
    return spark.read.schema(WEB_SESSIONS).parquet(path).select(*SESSION_COLUMNS)


def session_layout_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and user / start-time ranges per data file of the clustered session table."""
    path = clustered_sessions_path(spark, tables_dir)
    return layout_stats(spark, path, ["user_id", "start_time"]).select(
        "file_name", "row_count", "min_user_id", "max_user_id", "min_start_time", "max_start_time")


def session_two_key_layout(spark: SparkSession, tables_dir: str, files: int | None = None) -> DataFrame:
    """The session table rewritten for lookups by user as well as by start time: rows and ranges per file."""
    path = f"{new_work_dir(spark, 'sessions-two-keys')}/web_sessions"
    write_interleaved(read_table(spark, tables_dir, "web_sessions"), path, ["user_id", "start_time"], files)
    return layout_stats(spark, path, ["user_id", "start_time"]).select(
        "file_name", "row_count", "min_user_id", "max_user_id", "min_start_time", "max_start_time")
