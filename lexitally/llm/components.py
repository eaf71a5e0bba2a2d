"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.session import fresh_dir


def _stored(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """The edges from a written table, and a sum that changes when they do."""
    spark = edges.sparkSession
    path = fresh_dir(spark, "edges")
    edges.write.parquet(path)
    stored = spark.read.parquet(path)
    return stored, tuple(stored.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for each node of the edges (a, b); a component is named by its least node.

    Alternating stars (Kiveris et al., 2014): each node links its larger neighbours, then its
    smaller ones, to the least of them, until every edge ends in the least node.  The least
    neighbour comes from an aggregate, so that no task holds all neighbours of one node.
    """
    edges, state = _stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges, new = _stored(small.unionByName(least.select("a", F.col("least").alias("b"))).distinct())
        if new == state:
            break
        state = new
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
