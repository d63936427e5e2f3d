"""Ad click statistics: daily clicks and distinct users per ad, kept as mergeable states.

Daily states per (event_day, ad_id) hold a row count and a theta sketch of users; merging
them by month gives monthly distinct users without recounting raw clicks. The click table
itself is month-partitioned, sorted by time and user, and expires after 30 days.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from eventide.functions.time import alive_after, month_bucket, utc_datetime, utc_day, utc_instant, utc_month
from eventide.operators.mutations import earliest_live_month
from eventide.operators.states import DistinctCount, RowCount, Total, rollup_finalize, rollup_states
from eventide.session import new_work_dir
from eventide.sources.schemas import AD_DAILY_STATES, AD_EVENTS_MONTHLY
from eventide.sources.snapshots import StateTable
from eventide.sources.tables import read_table
from eventide.sources.versioned import VersionedTable

DEFAULT_AS_OF = "2026-01-01 00:00:00"
AD_TTL_DAYS = 30

AD_KEYS = ["event_day", "ad_id"]
AD_MEASURES = [RowCount("clicks"), DistinctCount("unique_users", "user_id")]
PLATFORM_KEYS = ["event_day", "platform"]
PLATFORM_MEASURES = [RowCount("clicks"), DistinctCount("unique_users", "user_id"),
                     Total("revenue", "price", "decimal(38,4)")]
AD_STATE_SCHEMA = StructType([*AD_DAILY_STATES.fields, StructField("event_month", IntegerType(), True)])

# Reference SQL (DuckDB) for daily clicks and distinct users per ad.
AD_DAILY_STATS_SQL = """
SELECT (event_time AT TIME ZONE 'UTC')::DATE AS event_day, ad_id,
       count(*)::BIGINT AS clicks, count(DISTINCT user_id)::BIGINT AS unique_users
FROM ad_events GROUP BY 1, 2
"""

# Reference SQL (DuckDB) for monthly clicks and distinct users per ad.
AD_MONTHLY_UNIQUE_USERS_SQL = """
SELECT (year(event_time AT TIME ZONE 'UTC') * 100 + month(event_time AT TIME ZONE 'UTC'))::INTEGER AS event_month,
       ad_id, count(*)::BIGINT AS clicks, count(DISTINCT user_id)::BIGINT AS unique_users
FROM ad_events GROUP BY 1, 2
"""

# Reference SQL (DuckDB) for the click table after its 30-day expiry at 2026-01-01.
AD_EVENTS_MONTHLY_STORE_SQL = """
SELECT *, (year(event_time AT TIME ZONE 'UTC') * 100 + month(event_time AT TIME ZONE 'UTC'))::INTEGER AS event_month
FROM ad_events WHERE event_time + INTERVAL 30 DAY > TIMESTAMPTZ '2026-01-01 00:00:00+00'
"""


# Reference SQL (DuckDB) for daily clicks, distinct users and revenue per normalised platform.
AD_PLATFORM_DAILY_STATS_SQL = """
SELECT (event_time AT TIME ZONE 'UTC')::DATE AS event_day, lower(trim(platform)) AS platform,
       count(*)::BIGINT AS clicks, count(DISTINCT user_id)::BIGINT AS unique_users,
       coalesce(sum(price::DECIMAL(18,4)), 0)::DECIMAL(38,4) AS revenue
FROM ad_events GROUP BY 1, 2
"""


def normalised_platform(platform: Column | str = "platform") -> Column:
    """Platform name trimmed of spaces and lower-cased (``" Android "`` is ``android``);
    a missing platform stays null and is reported as its own group."""
    c = F.col(platform) if isinstance(platform, str) else platform
    return F.lower(F.trim(c))


def ad_platform_states(clicks: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """Partial states per (event_day, platform): clicks, a user sketch and revenue.

    Prices are summed as ``decimal(18,4)``, so partial sums merge exactly in any order.
    """
    days = (clicks.withColumn("event_day", utc_day("event_time"))
            .withColumn("platform", normalised_platform())
            .withColumn("price", F.col("price").cast("decimal(18,4)")))
    return rollup_states(days, [*(extra_keys or []), *PLATFORM_KEYS], PLATFORM_MEASURES)


def ad_daily_states(clicks: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """Partial states per (event_day, ad_id), with the month of the day for partitioning."""
    days = clicks.withColumn("event_day", utc_day("event_time"))
    states = rollup_states(days, [*(extra_keys or []), *AD_KEYS], AD_MEASURES)
    return states.withColumn("event_month", month_bucket("event_day"))


def ad_state_table(spark: SparkSession, root: str) -> StateTable:
    """Daily ad states, partitioned by the month of ``event_day``."""
    return StateTable(spark, root, [*AD_KEYS, "event_month"], AD_MEASURES, AD_STATE_SCHEMA,
                      partition_by=["event_month"])


def ad_report(states: DataFrame) -> DataFrame:
    return (rollup_finalize(states, AD_KEYS, AD_MEASURES)
            .select("event_day", "ad_id", "clicks", "unique_users"))


def ad_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks and distinct users per day and ad, through the month-partitioned state table."""
    table = ad_state_table(spark, new_work_dir(spark, "ad-states"))
    table.write_batch(ad_daily_states(read_table(spark, tables_dir, "ad_events")), 0)
    return ad_report(table.read_states())


def ad_platform_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks, distinct users and revenue per UTC day and normalised platform, merged from
    partial states of the click feed."""
    states = ad_platform_states(read_table(spark, tables_dir, "ad_events"))
    return (rollup_finalize(states, PLATFORM_KEYS, PLATFORM_MEASURES)
            .select("event_day", "platform", "clicks", "unique_users", "revenue"))


def ad_monthly_unique_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly clicks and distinct users per ad, merged from daily states."""
    states = ad_daily_states(read_table(spark, tables_dir, "ad_events"))
    return (rollup_finalize(states, ["event_month", "ad_id"], AD_MEASURES)
            .select("event_month", "ad_id", "clicks", "unique_users"))


def ad_stats_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily ad states written one batch per click day, compacted, then reported."""
    clicks = read_table(spark, tables_dir, "ad_events")
    batches = clicks.withColumn("batch_id", F.unix_date(utc_day("event_time")).cast("long"))
    table = ad_state_table(spark, new_work_dir(spark, "ad-compaction"))
    table.write_batches(ad_daily_states(batches, ["batch_id"]))
    table.compact()
    return ad_report(table.read_states())


def store_ad_events(spark: SparkSession, clicks: DataFrame, root: str,
                    as_of: str | datetime = DEFAULT_AS_OF, days: int = AD_TTL_DAYS) -> DataFrame:
    """Append live clicks to the month-partitioned click table, then apply its expiry.

    The table is created if absent. Clicks past their lifetime are not read from the input. Expiry writes a new version: expired months disappear
    unread, live months are carried unread, and the month holding the cutoff is rewritten.
    """
    table = VersionedTable(spark, root, AD_EVENTS_MONTHLY, partition_by=["event_month"])
    table.create()
    moment, order = utc_datetime(as_of), ["event_time", "user_id"]
    alive = alive_after(F.col("event_time"), days, utc_instant(as_of))
    table.append(clicks.where(alive).withColumn("event_month", utc_month("event_time")), sort_by=order)
    table.expire_months(alive, "event_month", earliest_live_month(moment, days), sort_by=order)
    return table.read()


def ad_events_monthly_store(spark: SparkSession, tables_dir: str,
                            as_of: str | datetime = DEFAULT_AS_OF, days: int = AD_TTL_DAYS) -> DataFrame:
    """The month-partitioned click table after its 30-day expiry at ``as_of``."""
    return store_ad_events(spark, read_table(spark, tables_dir, "ad_events"),
                           new_work_dir(spark, "ad-events"), as_of, days)

