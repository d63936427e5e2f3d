"""Table lifecycle: typed creation if absent, append and scan, and external SQL databases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import new_work_dir
from eventide.sources.schemas import DECLARED_PARTITIONS, DECLARED_TABLES, USER_ACCOUNTS
from eventide.sources.tables import append_rows, create_table, read_table, scan_table

# Reference SQL (DuckDB) for a fresh round trip: the same rows.
TABLE_ROUNDTRIP_SQL = "SELECT * FROM user_accounts"


def roundtrip(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Create the table at ``path`` unless it exists, append ``rows``, scan it back."""
    create_table(spark, path, rows.schema, if_not_exists=True)
    append_rows(rows, path)
    return scan_table(spark, path, rows.schema)


def create_declared(spark: SparkSession, root: str) -> DataFrame:
    """Create every declared table under ``root`` unless present; one row per table with
    whether it was created now and how many rows it holds."""
    created = {}
    for name, schema in DECLARED_TABLES.items():
        created[name] = create_table(spark, f"{root}/{name}", schema, DECLARED_PARTITIONS.get(name))
    frames = [scan_table(spark, f"{root}/{name}", DECLARED_TABLES[name])
              .agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), F.lit(created[name]).alias("created"), "row_count")
              for name in DECLARED_TABLES]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def jdbc_roundtrip(spark: SparkSession, df: DataFrame, url: str, table: str, key: str = "id",
                   num_partitions: int = 8, properties: dict[str, str] | None = None) -> DataFrame:
    """Replace ``table`` in an external SQL database with ``df`` and read it back in parallel.

    The read is split into ``num_partitions`` ranges of ``key`` between its least and
    greatest value, so each task fetches one range.
    """
    props = dict(properties or {})
    df.write.mode("overwrite").jdbc(url, table, properties=props)
    bounds = df.agg(F.min(key), F.max(key)).first()
    low, high = (bounds[0], bounds[1]) if bounds[0] is not None else (0, 0)
    return spark.read.jdbc(url, table, column=key, lowerBound=int(low), upperBound=int(high) + 1,
                           numPartitions=num_partitions, properties=props)


# -- queries over the raw tables -------------------------------------------------------------

def table_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the account table if absent in a fresh location, append the accounts, scan."""
    path = f"{new_work_dir(spark, 'roundtrip')}/user_accounts"
    return roundtrip(spark, read_table(spark, tables_dir, "user_accounts", USER_ACCOUNTS), path)


def create_declared_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the declared tables in a fresh location after loading the accounts table there,
    showing that an existing table and its rows are left alone."""
    root = new_work_dir(spark, "declared")
    append_rows(read_table(spark, tables_dir, "user_accounts"), f"{root}/user_accounts")
    return create_declared(spark, root)
