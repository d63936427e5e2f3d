"""How users engage over time: ordered funnels, retention curves and an overview of all activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, LongType, StructField, StructType, TimestampType

from eventide.functions.expressions import percent_of
from eventide.functions.time import SECONDS_PER_DAY, utc_day
from eventide.plans.orders import LATEST_ORDER_VERSIONS_SQL, latest_order_versions
from eventide.session import new_work_dir
from eventide.sources.schemas import UINT64
from eventide.sources.tables import read_table
from eventide.sources.versioned import VersionedTable

FUNNEL_STEPS = ("signup", "login", "purchase")

USER_ACTIVITY = StructType([
    StructField("user_id", UINT64), StructField("first_active", TimestampType()), StructField("last_active", TimestampType()),
    *(StructField(c, LongType()) for c in ("active_days", "events", "clicks", "sessions", "orders")),
    StructField("paid_amount", DecimalType(20, 2))])

# Reference SQL (DuckDB) for the funnel from signup through login to purchase within seven days.
EVENT_FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT user_id, event_type, event_time AS t FROM point_events),
two AS (SELECT b.user_id, b.t, max(a.t) AS since FROM e a JOIN e b ON a.user_id = b.user_id AND a.event_type = 'signup'
        AND b.event_type = 'login' AND b.t > a.t AND b.t <= a.t + INTERVAL 168 HOUR GROUP BY 1, 2),
users AS (SELECT 1 AS step, 'signup' AS event_type, count(DISTINCT user_id) AS users FROM e WHERE event_type = 'signup'
          UNION ALL SELECT 2, 'login', count(DISTINCT user_id) FROM two
          UNION ALL SELECT 3, 'purchase', count(DISTINCT e.user_id) FROM two JOIN e ON e.user_id = two.user_id
          AND e.event_type = 'purchase' AND e.t > two.t AND e.t <= two.since + INTERVAL 168 HOUR)
SELECT step::INT AS step, event_type, users::BIGINT AS users,
       round_even(100.0 * users / nullif(first_value(users) OVER (ORDER BY step), 0) * 100, 0) / 100 AS percent_of_first FROM users
"""

# Reference SQL (DuckDB) for activity and return on each of the 30 days after a user's first.
RETENTION_CURVE_SQL = """
WITH days AS (SELECT DISTINCT user_id, (event_time AT TIME ZONE 'UTC')::DATE AS day FROM point_events),
ages AS (SELECT user_id, day - min(day) OVER (PARTITION BY user_id) AS age, (SELECT max(day) FROM days) - min(day) OVER (PARTITION BY user_id) AS seen FROM days),
counted AS (SELECT n AS day_number, count(DISTINCT user_id) FILTER (WHERE n <= seen) AS users,
                   count(*) FILTER (WHERE age = n) AS active, count(DISTINCT user_id) FILTER (WHERE n <= seen AND age BETWEEN 1 AND n) AS returned
            FROM ages, range(31) r(n) GROUP BY n)
SELECT day_number::INT AS day_number, users::BIGINT AS users, active::BIGINT AS active, returned::BIGINT AS returned,
       round_even(100.0 * active / nullif(users, 0) * 100, 0) / 100 AS active_percent,
       round_even(100.0 * returned / nullif(users, 0) * 100, 0) / 100 AS returned_percent FROM counted
"""

# Reference SQL (DuckDB) for one row per user over events, clicks, sessions and orders.
USER_ACTIVITY_SQL = f"""
WITH times AS (
  SELECT user_id::DECIMAL(20,0) AS u, event_time AS t, 'e' AS kind FROM point_events UNION ALL SELECT user_id, event_time, 'c' FROM ad_events
  UNION ALL SELECT user_id, start_time, 's' FROM web_sessions UNION ALL SELECT user_id, order_date, 'o' FROM order_versions),
seen AS (SELECT u, min(t) AS first_active, max(t) AS last_active, count(DISTINCT (t AT TIME ZONE 'UTC')::DATE) AS active_days,
                count(*) FILTER (WHERE kind = 'e') AS events, count(*) FILTER (WHERE kind = 'c') AS clicks FROM times GROUP BY u),
visits AS (SELECT user_id, count(DISTINCT session_id) AS sessions FROM web_sessions GROUP BY user_id),
current_orders AS (SELECT user_id, count(*) AS orders, sum(amount) FILTER (WHERE status = 'paid') AS paid FROM ({LATEST_ORDER_VERSIONS_SQL}) GROUP BY user_id)
SELECT u AS user_id, first_active, last_active, active_days::BIGINT AS active_days, events::BIGINT AS events, clicks::BIGINT AS clicks,
       coalesce(sessions, 0)::BIGINT AS sessions, coalesce(orders, 0)::BIGINT AS orders, coalesce(paid, 0)::DECIMAL(20,2) AS paid_amount
FROM seen LEFT JOIN visits v ON v.user_id = u LEFT JOIN current_orders o ON o.user_id = u
"""


def funnel(events: DataFrame, steps: tuple[str, ...] = FUNNEL_STEPS, days: int = 7) -> DataFrame:
    """How many users take each step in order: step, event_type, users, percent_of_first.

    A user reaches a step if one event for each step up to it follow one another strictly in time, the
    last at most ``days`` after the first. For an event of a step, the latest possible start of such a
    chain is the greatest start among earlier events of the step before. Chains are no longer than
    ``days``, so each lies within two neighbouring slots of that length: events join the slot before
    theirs too, and a user with very many events is spread over the slots.
    """
    micros, span = F.unix_micros("event_time"), days * SECONDS_PER_DAY * 1_000_000
    slot = F.floor(F.col("at") / span)
    rows = (events.where(F.col("event_type").isin(*steps)).select("user_id", "event_type", micros.alias("at")).distinct()
            .withColumn("slot", F.explode(F.array(slot - 1, slot))))
    earlier = Window.partitionBy("user_id", "slot").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    start, reached = F.when(F.col("event_type") == steps[0], F.col("at")), []
    for number, name in enumerate(steps):
        if number:
            latest = F.max(f"start_{number - 1}").over(earlier)
            start = F.when((F.col("event_type") == name) & (F.col("at") - latest <= span), latest)
        rows = rows.withColumn(f"start_{number}", start)
        reached.append(F.max(F.col(f"start_{number}").isNotNull()).alias(f"reached_{number}"))
    users = rows.groupBy("user_id").agg(*reached)
    counts = users.agg(*[F.count_if(f"reached_{i}").alias(f"users_{i}") for i in range(len(steps))])
    table = F.inline(F.array(*[F.struct(F.lit(i + 1).alias("step"), F.lit(name).alias("event_type"), F.col(f"users_{i}").alias("users"),
                                        percent_of(f"users_{i}", "users_0").alias("percent_of_first")) for i, name in enumerate(steps)]))
    return counts.select(table)


def retention_curve_of(events: DataFrame, days: int = 30) -> DataFrame:
    """Users active on, and back by, each day after their first: one row for day 0 to ``days``.

    A day counts by its UTC date, unlike the return rate within seven days, which counts seconds from
    the first event. Only users whose day lies within the feed's time count for it. Events are reduced
    to one row for each user and day before anything else.
    """
    active = events.groupBy("user_id", utc_day("event_time").alias("day")).agg(F.count("*").alias("n"))
    last = events.agg(F.max(utc_day("event_time"))).first()[0]
    users = active.groupBy("user_id").agg(F.min("day").alias("first"), F.collect_list("day").alias("active_days"))
    ages = F.transform("active_days", lambda day: F.date_diff(day, "first"))
    seen = users.select(ages.alias("ages"), F.array_min(F.filter(ages, lambda age: age > 0)).alias("back"),
                        F.least(F.date_diff(F.lit(last).cast("date"), "first"), F.lit(days)).alias("seen"))
    counted = (seen.select("ages", "back", F.explode(F.sequence(F.lit(0), "seen")).alias("day_number")).groupBy("day_number")
               .agg(F.count("*").alias("users"), F.count_if(F.array_contains("ages", F.col("day_number"))).alias("active"),
                    F.count_if(F.col("back") <= F.col("day_number")).alias("returned")))
    numbers = events.sparkSession.range(days + 1).select(F.col("id").cast("int").alias("day_number"))
    return (numbers.join(counted, "day_number", "left").fillna(0, ["users", "active", "returned"])
            .withColumns({"active_percent": percent_of("active", "users"), "returned_percent": percent_of("returned", "users")}))


def user_activity(events: DataFrame, clicks: DataFrame, sessions: DataFrame, versions: DataFrame) -> DataFrame:
    """One row (``USER_ACTIVITY``) for each user of any of the four tables.

    Every table is reduced to users and days before they come together. Copies of a session count once,
    and an order belongs to the user of its newest version.
    """
    def part(rows: DataFrame, time: str | None, **counts) -> DataFrame:
        at = F.col(time) if time else F.lit(None).cast("timestamp")
        totals = {c: counts.get(c, F.lit(0).cast("long")) for c in ("events", "clicks", "sessions", "orders")}
        paid = counts.get("paid", F.lit(None).cast("decimal(20,2)"))
        return rows.groupBy(F.col("user_id").cast(UINT64).alias("user_id"), utc_day(at).cast(DateType()).alias("day")).agg(
            F.min(at).alias("low"), F.max(at).alias("high"), *[F.max(v).alias(c) if c not in counts else v.alias(c) for c, v in totals.items()],
            F.sum(paid).cast("decimal(20,2)").alias("paid"))

    n, amount = F.count("*"), F.when(F.col("status") == "paid", F.col("amount"))
    visits = sessions.groupBy("user_id", "session_id").agg(F.lit(1).alias("one"))
    parts = [part(events, "event_time", events=n), part(clicks, "event_time", clicks=n), part(sessions, "start_time"),
             part(visits, None, sessions=n), part(versions, "order_date"), part(latest_order_versions(versions), None, orders=n, paid=amount)]
    rows = parts[0]
    for other in parts[1:]:
        rows = rows.unionByName(other)
    totals = [F.sum(c).alias(c) for c in ("events", "clicks", "sessions", "orders", "paid")]
    days = rows.groupBy("user_id", "day").agg(F.min("low").alias("low"), F.max("high").alias("high"), *totals)
    return days.groupBy("user_id").agg(
        F.min("low").alias("first_active"), F.max("high").alias("last_active"), F.count("day").alias("active_days"), *totals[:4],
        F.coalesce(F.sum("paid"), F.lit(0)).cast("decimal(20,2)").alias("paid_amount"))


# -- queries over the raw tables -------------------------------------------------------------

def event_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users who go from signup through login to purchase within seven days."""
    return funnel(read_table(spark, tables_dir, "point_events"))


def retention_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share of users active on each of the 30 days after their first, and back by then."""
    return retention_curve_of(read_table(spark, tables_dir, "point_events"))


def user_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the overview of every user as a new snapshot and read it back."""
    table = VersionedTable(spark, f"{new_work_dir(spark, 'user-activity')}/user_activity", USER_ACTIVITY)
    table.write(user_activity(*(read_table(spark, tables_dir, name) for name in ("point_events", "ad_events", "web_sessions", "order_versions"))))
    return table.read()
