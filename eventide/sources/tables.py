"""Reading and writing tables stored as Parquet folders.

A table is a folder of Parquet files. Mutations never rewrite a folder that is being read:
each produces a new snapshot folder (``new_snapshot``), and readers are pointed at it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException

from eventide.sources.schemas import RAW_TABLES


def read_table(spark: SparkSession, tables_dir: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Scan one raw table (``<tables_dir>/<name>.parquet``) with its declared schema."""
    declared = schema if schema is not None else RAW_TABLES.get(name)
    reader = spark.read
    if declared is not None:
        reader = reader.schema(declared)
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def scan_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Every row of a table folder (``SELECT *``)."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


SCHEMA_MARKER = "_schema"


def _readable(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder holds a readable Parquet table (possibly still empty)."""
    return _readable(spark, path) or _readable(spark, f"{path.rstrip('/')}/{SCHEMA_MARKER}")


def create_table(spark: SparkSession, path: str, schema: StructType,
                 partition_by: list[str] | None = None, if_not_exists: bool = True) -> bool:
    """Create an empty typed table unless one exists; return whether it was created.

    With ``if_not_exists`` an existing table and its rows are left alone.
    """
    if table_exists(spark, path):
        if if_not_exists:
            return False
        raise FileExistsError(path)
    empty = spark.createDataFrame([], schema)
    if partition_by:
        # An empty partitioned write leaves no file; keep the schema in a folder that data
        # listings skip (names starting with "_").
        empty.write.mode("errorifexists").parquet(f"{path.rstrip('/')}/{SCHEMA_MARKER}")
    else:
        empty.write.mode("errorifexists").parquet(path)
    return True


def rebalanced(df: DataFrame, partition_by: list[str] | None) -> DataFrame:
    """Rows grouped by output partition before a partitioned write.

    The ``rebalance`` hint lets adaptive execution size the write tasks: small partitions
    are coalesced into one file, and a partition that holds a large share of the rows is
    split over several tasks instead of landing in one.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def append_rows(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows to a table (``INSERT`` / ``insert_many``)."""
    writer = rebalanced(df, partition_by).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions ``df`` has rows for; a rerun of the same rows is idempotent."""
    (rebalanced(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def write_clustered(df: DataFrame, path: str, keys: list[str], mode: str = "overwrite",
                    partition_by: list[str] | None = None, range_by: list[str] | None = None) -> None:
    """Lay a table out by ``keys`` for selective reads (a table sort key or index).

    Range partitioning gives each file a narrow key range and sorting gives tight Parquet
    row-group statistics, so lookups on the leading key skip most files and row groups. Files
    never share a value of ``range_by`` (default: all keys).
    """
    laid_out = df.repartitionByRange(*[F.col(k) for k in range_by or keys]).sortWithinPartitions(*keys)
    writer = laid_out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_interleaved(df: DataFrame, path: str, keys: list[str], files: int | None = None, bits: int = 6) -> None:
    """Lay a new table out so that a lookup by any one of ``keys`` (numbers or times) skips most files.

    Each key's values fall into ``2 ** bits`` ranges of about equal row counts. The bits of the range
    numbers are interleaved to one number, a Z-order curve, which orders the rows. A file then holds a
    narrow range of every key. Rows of a value that fills several ranges spread over the other keys.
    Nulls come first. Without ``files``, adaptive execution chooses their number by size.
    """
    number = {k: F.unix_micros(k) if kind == "timestamp" else F.col(k) for k, kind in df.select(*keys).dtypes}
    shares = [i / 2 ** bits for i in range(1, 2 ** bits)]
    borders = df.agg(*(F.percentile_approx(number[k], shares).alias(k) for k in keys)).first()
    curve = F.lit(0).cast("long")
    for j, key in enumerate(keys):
        below = F.size(F.filter(F.lit(borders[key] or []), lambda border: border < number[key]))
        place = F.when(F.col(key).isNull(), 0).otherwise(below)
        for i in range(bits):
            curve = curve.bitwiseOR(F.shiftleft(F.shiftright(place, i).bitwiseAND(F.lit(1)).cast("long"), i * len(keys) + j))
    order = ["_curve", *keys]
    placed = df.withColumn("_curve", curve)
    laid_out = placed.repartitionByRange(files, *order) if files else placed.repartitionByRange(*order)
    laid_out.sortWithinPartitions(*order).drop("_curve").write.mode("errorifexists").parquet(path)


def layout_stats(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Rows and key ranges per data file of a table (how well it serves key lookups)."""
    df = spark.read.parquet(path)
    aggs: list[Column] = [F.count(F.lit(1)).alias("row_count")]
    for key in keys:
        aggs += [F.min(key).alias(f"min_{key}"), F.max(key).alias(f"max_{key}")]
    return (df.select("*", F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_name").alias("file_name"))
            .groupBy("_path", "file_name").agg(*aggs).drop("_path"))


def write_json_report(df: DataFrame, path: str) -> None:
    """Write a small report as UTF-8 JSON Lines into ``path``, replacing an earlier one."""
    df.coalesce(1).write.mode("overwrite").option("encoding", "UTF-8").json(path)
