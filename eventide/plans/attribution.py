"""Orders credited to ads: each paid order goes to the last ad its user clicked before it.

The clicks and orders of a user meet in time buckets as long as a click's lifetime. The last click
of a bucket is carried into the next one, which is as far as a click can reach. A user with very many
rows is so spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.time import SECONDS_PER_DAY, alive_after
from eventide.plans.orders import LATEST_ORDER_VERSIONS_SQL, latest_order_versions
from eventide.session import new_work_dir
from eventide.sources.tables import read_table

CLICK_DAYS = 30

# Reference SQL (DuckDB) for orders, buyers and revenue per credited ad.
AD_ORDER_ATTRIBUTION_SQL = f"""
WITH paid AS (SELECT * FROM ({LATEST_ORDER_VERSIONS_SQL}) WHERE status = 'paid'),
credited AS (SELECT order_id, any_value(p.user_id) AS user_id, any_value(amount) AS amount,
                    arg_max(ad_id, (event_time, ad_id)) AS ad_id
             FROM paid p LEFT JOIN ad_events a ON a.user_id = p.user_id AND event_time <= order_date
                                              AND event_time + INTERVAL {CLICK_DAYS} DAY > order_date
             GROUP BY order_id)
SELECT ad_id, count(*)::BIGINT AS orders, count(DISTINCT user_id)::BIGINT AS buyers, sum(amount)::DECIMAL(20,2) AS revenue
FROM credited GROUP BY ad_id
"""


def credit_orders(orders: DataFrame, clicks: DataFrame, days: int = CLICK_DAYS) -> DataFrame:
    """``orders`` (user_id, order_date and others) with the ``ad_id`` of the user's last click at or
    before the order and less than ``days`` old; null without one. Of simultaneous clicks the
    greatest ad_id counts."""
    def bucket(at: str):
        return F.floor(F.unix_seconds(at) / (days * SECONDS_PER_DAY))

    user = dict(orders.dtypes)["user_id"]
    # one click per user and instant; repeated clicks end here
    distinct = (clicks.select(F.col("user_id").cast(user).alias("user_id"), "event_time", "ad_id")
                .groupBy("user_id", "event_time").agg(F.max("ad_id").alias("ad_id"))
                .select("user_id", bucket("event_time").alias("bucket"), F.struct("event_time", "ad_id").alias("click")))
    carried = distinct.groupBy("user_id", "bucket").agg(F.max("click").alias("click")).withColumn("bucket", F.col("bucket") + 1)
    seen = distinct.unionByName(carried).where("user_id is not null").withColumn("at", F.col("click.event_time"))
    placed = orders.select("user_id", bucket("order_date").alias("bucket"), F.col("order_date").alias("at"),
                           F.struct(*orders.columns).alias("order"))
    # at one instant clicks (without an order) come first
    before = (Window.partitionBy("user_id", "bucket").orderBy("at", F.col("order").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    met = (placed.unionByName(seen, allowMissingColumns=True).withColumn("last", F.last("click", ignorenulls=True).over(before))
           .where("order is not null"))
    alive = alive_after(F.col("last.event_time"), days, F.col("order.order_date"))
    return met.select("order.*", F.when(alive, F.col("last.ad_id")).alias("ad_id"))


def ad_order_attribution(spark: SparkSession, tables_dir: str, days: int = CLICK_DAYS, root: str | None = None) -> DataFrame:
    """Orders, buyers and revenue per credited ad; each order's ad is written to ``<root>/credited_orders``."""
    path = f"{root or new_work_dir(spark, 'attribution')}/credited_orders"
    paid = latest_order_versions(read_table(spark, tables_dir, "order_versions")).where("status = 'paid'")
    credited = credit_orders(paid, read_table(spark, tables_dir, "ad_events"), days)
    credited.write.mode("errorifexists").parquet(path)
    return spark.read.schema(credited.schema).parquet(path).groupBy("ad_id").agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("user_id").alias("buyers"),
        F.sum("amount").cast("decimal(20,2)").alias("revenue"))
