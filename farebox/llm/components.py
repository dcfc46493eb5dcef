"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.session import scratch_path


def stored(spark: SparkSession, df: DataFrame, name: str, **options: str) -> DataFrame:
    """``df`` written to shared storage and read back, which cuts its lineage. ``options`` are those of the writer."""
    path = scratch_path(spark, name)
    df.write.options(**options).parquet(path)
    return spark.read.parquet(path)


def _large_star(edges: DataFrame) -> DataFrame:
    """Every larger neighbour of a node moves to the node's smallest neighbour."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("m").alias("a"), "b")


def _small_star(edges: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours move to the smallest of them. Edges have a < b."""
    least = edges.groupBy("b").agg(F.min("a").alias("m"))
    moved = edges.join(least, "b")
    return (moved.where("a > m").select(F.col("m").alias("a"), F.col("a").alias("b"))
            .union(least.select(F.col("m").alias("a"), "b")).distinct())


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(node, component) of every node in ``edges`` (a, b; a < b); a component is its smallest node.

    Alternating star operations, each a grouped minimum and a join, until an
    iteration changes nothing. No node's neighbours are ever gathered."""
    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = stored(spark, edges.select("a", "b").where("a < b").distinct(), "links")
    before, now = None, state(edges)
    while before != now:
        edges = stored(spark, _small_star(_large_star(edges)), "links")
        before, now = now, state(edges)
    return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
        edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())
