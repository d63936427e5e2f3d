"""Distributed connected components by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import new_work_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node of ``edges`` (a, b: any orderable type): node, component.

    A component is named by its least node. Each round points the neighbours of a node to the least
    of them, first the greater ones, then the rest, until every node points to its component's
    least. Rounds grow with the logarithm of the number of nodes. Each is a written table in the
    shared folder, so a lost executor never costs more than one round. Edges with a null end and
    loops join nothing, and their nodes are left out.
    """
    spark, path = edges.sparkSession, new_work_dir(edges.sparkSession, "components")
    links = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    before = None
    for turn in range(100):
        links.distinct().write.parquet(f"{path}/{turn}")
        links = spark.read.parquet(f"{path}/{turn}")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        links = (links.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(least))
    else:
        raise RuntimeError("the components of the links were not complete after 100 rounds")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
