"""Connected components of a graph given as an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelframe.session import fresh_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges(a, b)`` that is not itself the smallest of its component.

    Each round links the larger neighbours of every node to its smallest neighbour, then the smaller ones; it
    ends when the edges form one star around the smallest node of each component. That takes a number of
    rounds logarithmic in the component size, minima are combined before they are shuffled, and every round's
    edges are written below the shared folder, so a lost executor costs no earlier round.
    """
    spark = edges.sparkSession
    folder = fresh_dir(spark, "components")

    def written(name: str, frame: DataFrame) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def linked_to_smallest(pairs: DataFrame) -> DataFrame:
        """``(a, b, low)`` where ``low`` is the smallest of ``a`` and its neighbours."""
        lowest = pairs.groupBy("a").agg(F.min("b").alias("low"))
        return pairs.join(lowest, "a").select("a", "b", F.least("a", "low").alias("low"))

    stars = written("0", edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    seen, done = None, stars.isEmpty()
    step = 0
    while not done:
        step += 1
        both = stars.union(stars.select("b", "a"))
        larger = linked_to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        lower = linked_to_smallest(larger.where("a <> b").distinct())
        smaller = lower.select("a", F.col("low").alias("b")).union(
            lower.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))).distinct()
        stars = written(str(step), smaller)
        state = stars.agg(F.count("*"), F.expr("sum(cast(xxhash64(a, b) as decimal(38, 0)))")).first()
        done, seen = state == seen, state
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
