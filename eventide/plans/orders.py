"""Versioned orders: type checks, newest version per order, and a status summary.

Every version of an order is kept in the feed; the current state is the version with the
latest ``order_date``. Ties are broken by status code (created 1 < paid 2 < canceled 3,
anything else 0), then amount, user id and status text, nulls lowest. The order key is the
lower-cased ``order_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from eventide.operators.conform import (
    Check, conform_types, in_domain, not_null, split_conformed, uint64, uuid_text,
)
from eventide.functions.time import utc_day
from eventide.operators.states import Latest
from eventide.session import new_work_dir
from eventide.sources.keyed import KeyedTable
from eventide.sources.schemas import ORDER_VERSIONS
from eventide.sources.tables import read_table
from eventide.sources.versioned import VersionedTable

ORDER_COLUMNS = [f.name for f in ORDER_VERSIONS.fields]
# The three order states in code order.
ORDER_STATUSES = ["created", "paid", "canceled"]
QUARANTINE_SCHEMA = StructType([*ORDER_VERSIONS.fields, StructField("reject_reason", StringType(), True)])

# One row per order: its current version and when it was first seen.
CURRENT_ORDERS = StructType([*ORDER_VERSIONS.fields, StructField("first_order_date", TimestampType(), True)])

_STATUS_CASE = "CASE status WHEN 'created' THEN 1 WHEN 'paid' THEN 2 WHEN 'canceled' THEN 3 ELSE 0 END"

# Reference SQL (DuckDB) for the newest version of each order.
LATEST_ORDER_VERSIONS_SQL = f"""
SELECT lower(order_id) AS order_id, user_id, order_date, amount, status FROM (
  SELECT *, row_number() OVER (PARTITION BY lower(order_id)
    ORDER BY order_date DESC, {_STATUS_CASE} DESC, amount DESC NULLS LAST,
             user_id DESC NULLS LAST, status DESC NULLS LAST) AS rn
  FROM order_versions) WHERE rn = 1
"""

# Reference SQL (DuckDB) for orders and amounts by current status.
ORDER_STATUS_SUMMARY_SQL = f"""
SELECT status, count(*)::BIGINT AS orders, sum(amount)::DECIMAL(20,2) AS total_amount,
       count(amount)::BIGINT AS with_amount
FROM ({LATEST_ORDER_VERSIONS_SQL}) GROUP BY status
"""

# Reference SQL (DuckDB) for each order's versions and its distinct statuses in order of
# first appearance.
ORDER_STATUS_HISTORY_SQL = """
WITH firsts AS (
  SELECT lower(order_id) AS order_key, status, count(*) AS versions,
         min(order_date) AS first_at, max(order_date) AS last_at
  FROM order_versions GROUP BY 1, 2)
SELECT order_key AS order_id, sum(versions)::BIGINT AS versions,
       min(first_at) AS first_order_date, max(last_at) AS last_order_date,
       coalesce(list(status ORDER BY first_at NULLS LAST, status) FILTER (WHERE status IS NOT NULL),
                []::VARCHAR[]) AS statuses
FROM firsts GROUP BY 1
"""

# Reference SQL (DuckDB) for the UUID, unsigned, decimal and status checks.
CONFORM_ORDER_VERSIONS_SQL = """
SELECT CASE WHEN reject_reason IS NULL THEN lower(order_id) ELSE order_id END AS order_id,
       user_id, order_date, amount, status, reject_reason
FROM (SELECT *, CASE
  WHEN NOT coalesce(regexp_full_match(order_id,
       '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'), false) THEN 'order_id_format'
  WHEN NOT coalesce(user_id BETWEEN 0 AND 18446744073709551615, false) THEN 'user_id_range'
  WHEN amount IS NULL THEN 'amount_null'
  WHEN NOT coalesce(status IN ('created', 'paid', 'canceled'), false) THEN 'status_domain'
END AS reject_reason FROM order_versions)
"""


# Reference SQL (DuckDB) for how the orders of each day stand, from valid versions only.
ORDER_OUTCOME_JOB_SQL = f"""
WITH valid AS (SELECT * FROM ({CONFORM_ORDER_VERSIONS_SQL}) WHERE reject_reason IS NULL),
orders AS (SELECT order_id, min(order_date) AS first_at,
                  arg_max({{'s': status, 'a': amount}}, (order_date, {_STATUS_CASE}, amount, user_id)) AS last
           FROM valid GROUP BY order_id)
SELECT (first_at AT TIME ZONE 'UTC')::DATE AS order_day, count(*)::BIGINT AS orders,
       count(*) FILTER (WHERE last.s = 'created')::BIGINT AS created, count(*) FILTER (WHERE last.s = 'paid')::BIGINT AS paid,
       count(*) FILTER (WHERE last.s = 'canceled')::BIGINT AS canceled,
       coalesce(sum(last.a) FILTER (WHERE last.s = 'paid'), 0)::DECIMAL(20,2) AS paid_amount
FROM orders GROUP BY 1
"""


def status_code(status: Column | str = "status") -> Column:
    """Code of an order state: created 1, paid 2, canceled 3, anything else (or null) 0."""
    s = F.col(status) if isinstance(status, str) else status
    return (F.when(s == "created", 1).when(s == "paid", 2).when(s == "canceled", 3)
            .otherwise(0))


def order_key(order_id: Column | str = "order_id") -> Column:
    c = F.col(order_id) if isinstance(order_id, str) else order_id
    return F.lower(c)


def newest_version() -> Latest:
    """The per-order state: the greatest version under the tie-break rules."""
    return Latest("latest", rank=(F.col("order_date"), status_code(), F.col("amount"),
                                  F.col("user_id"), F.col("status")),
                  values=tuple(F.col(c) for c in ORDER_COLUMNS))


def latest_order_versions(versions: DataFrame) -> DataFrame:
    """One row per order key: its newest version, with ``order_id`` lower-cased.

    ``max(struct(rank, row))`` per key is a partially aggregated group-by, so even a key
    that holds a large share of the rows (such as a repeated malformed id) is reduced in
    every task before the shuffle. Applying it to its own output changes nothing.
    """
    measure = newest_version()
    best = versions.groupBy(order_key().alias("order_key")).agg(measure.state())
    return best.select(F.col("order_key").alias("order_id"),
                       *[F.col(f"latest.row.{c}").alias(c) for c in ORDER_COLUMNS[1:]])


def order_status_history_of(versions: DataFrame) -> DataFrame:
    """Per order key: version count, first and last order date, and its distinct statuses
    ordered by when each first appeared (unknown times last, then by text); null statuses
    are counted as versions but listed nowhere.

    Versions are first reduced to one row per (order, status) with partial aggregation, so
    the per-order list holds only distinct statuses even for an order with very many
    versions.
    """
    per_status = (versions.groupBy(order_key().alias("order_key"), "status")
                  .agg(F.count(F.lit(1)).alias("versions"),
                       F.min("order_date").alias("first_at"), F.max("order_date").alias("last_at")))
    ranked = F.when(F.col("status").isNotNull(),
                    F.struct(F.col("first_at").isNull().alias("unknown_time"), "first_at", "status"))
    return (per_status.groupBy("order_key")
            .agg(F.sum("versions").alias("versions"),
                 F.min("first_at").alias("first_order_date"),
                 F.max("last_at").alias("last_order_date"),
                 F.sort_array(F.collect_list(ranked)).alias("_ranked"))
            .select(F.col("order_key").alias("order_id"), "versions", "first_order_date",
                    "last_order_date", F.col("_ranked.status").alias("statuses")))


def order_version_checks() -> list[Check]:
    """Declared UUID, unsigned 64-bit, decimal and three-state columns, in check order."""
    return [
        Check("order_id_format", uuid_text("order_id")),
        Check("user_id_range", uint64("user_id")),
        Check("amount_null", not_null("amount")),
        Check("status_domain", in_domain("status", ORDER_STATUSES)),
    ]


def conform_order_versions(versions: DataFrame) -> DataFrame:
    """Every version with ``reject_reason``; valid order ids are lower-cased."""
    return conform_types(versions, order_version_checks(),
                         normalise={"order_id": F.lower(F.col("order_id"))})


def order_status_summary_of(versions: DataFrame) -> DataFrame:
    """Orders, total amount and orders with an amount, per current status."""
    return (latest_order_versions(versions).groupBy("status")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("amount").cast("decimal(20,2)").alias("total_amount"),
                 F.count("amount").alias("with_amount")))


def merge_orders(stored: DataFrame, versions: DataFrame) -> DataFrame:
    """Current orders (``CURRENT_ORDERS``) after merging valid versions into the stored ones.

    Both sides reduce to a greatest version and a least date, so any order, split or repetition of
    the batches gives the same table.
    """
    both = stored.unionByName(versions.withColumn("first_order_date", F.col("order_date")))
    merged = both.groupBy(order_key().alias("order_key")).agg(
        newest_version().state(), F.min("first_order_date").alias("first_order_date"))
    return merged.select(F.col("order_key").alias("order_id"), *[F.col(f"latest.row.{c}").alias(c) for c in ORDER_COLUMNS[1:]],
                         "first_order_date")


def order_outcomes(current: DataFrame) -> DataFrame:
    """Per UTC day of an order's first version: orders, how many have each status now, and the
    amount of those that are paid."""
    amount = F.sum(F.when(F.col("status") == "paid", F.col("amount")))
    return current.groupBy(utc_day("first_order_date").alias("order_day")).agg(
        F.count(F.lit(1)).alias("orders"), *[F.count_if(F.col("status") == s).alias(s) for s in ORDER_STATUSES],
        F.coalesce(amount, F.lit(0)).cast("decimal(20,2)").alias("paid_amount"))


def run_order_job(spark: SparkSession, batches: list[DataFrame], root: str) -> DataFrame:
    """Merge batches of order versions into the order table below ``root``; report its outcomes.

    Valid versions update ``<root>/orders``, which holds one row per order. Rejected ones join
    ``<root>/quarantine`` with their reason, each distinct row once, so a rerun adds none.
    """
    table = KeyedTable(spark, f"{root}/orders", CURRENT_ORDERS, "lower(order_id)")
    quarantine = KeyedTable(spark, f"{root}/quarantine", QUARANTINE_SCHEMA, "order_id")
    for batch in batches:
        valid, rejected = split_conformed(conform_order_versions(batch))
        quarantine.merge(rejected.select(*QUARANTINE_SCHEMA.names), lambda stored, rows: stored.union(rows).distinct())
        table.merge(valid, merge_orders)
    return order_outcomes(table.read())


# -- queries over the raw tables -------------------------------------------------------------

def order_outcome_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Run the order job on two batches, versions up to and after the middle of the feed's time."""
    versions = read_table(spark, tables_dir, "order_versions")
    seconds = F.unix_seconds("order_date")
    middle = F.timestamp_seconds(F.lit(versions.agg(F.avg(seconds).cast("long")).first()[0] or 0))
    early = F.col("order_date") <= middle
    return run_order_job(spark, [versions.where(early), versions.where(F.coalesce(~early, F.lit(True)))],
                         root or new_work_dir(spark, "order-outcomes"))


def latest_order_versions_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest version per order, written as a new snapshot of the order table and read back."""
    table = VersionedTable(spark, f"{new_work_dir(spark, 'latest-orders')}/orders", ORDER_VERSIONS)
    table.write(latest_order_versions(read_table(spark, tables_dir, "order_versions")))
    return table.read()


def order_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order's lifecycle: versions, first and last order date, distinct statuses in
    order of first appearance."""
    return order_status_history_of(read_table(spark, tables_dir, "order_versions"))


def order_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and amounts by current status, counting each order's newest version only."""
    return order_status_summary_of(read_table(spark, tables_dir, "order_versions"))


def conform_order_versions_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check order versions; valid rows go to the typed table, rejected to the quarantine.

    Returns both, read back, with ``reject_reason``.
    """
    root = new_work_dir(spark, "conform-orders")
    valid, rejected = split_conformed(conform_order_versions(read_table(spark, tables_dir, "order_versions")))
    typed = VersionedTable(spark, f"{root}/order_versions", ORDER_VERSIONS)
    quarantine = VersionedTable(spark, f"{root}/quarantine", QUARANTINE_SCHEMA)
    typed.write(valid)
    quarantine.write(rejected)
    return (typed.read().withColumn("reject_reason", F.lit(None).cast("string"))
            .unionByName(quarantine.read()))
