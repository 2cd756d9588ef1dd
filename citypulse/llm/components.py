"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.session import work_dir


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Component of every node that has a link to another one.

    ``links`` has the columns a and b, of one orderable type; direction, repeats,
    nulls and self-links do not matter. Returns ``node`` and ``component``, the
    smallest node that can be reached.

    Every round hangs each node's larger neighbours, then its smaller ones, below
    the smallest neighbour, until only stars are left: a few rounds even for long
    chains. Each round is a written table, so nothing is recomputed or held in memory.
    """
    def step(edges: DataFrame, name: str) -> DataFrame:
        path = work_dir(spark, name)
        edges.distinct().write.parquet(path)
        return spark.read.parquet(path)

    def large_star(edges: DataFrame) -> DataFrame:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        return both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))

    def small_star(edges: DataFrame) -> DataFrame:
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        hung = edges.join(lowest, "a")
        return (hung.filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                .union(lowest.select("a", F.col("low").alias("b"))))

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = step(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")),
                 "links")
    before = None
    while (now := state(edges)) != before:
        before = now
        edges = step(small_star(step(large_star(edges), "large-star")), "small-star")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b"), F.col("b")).distinct())
