"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.session import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a vertex to the smallest one."""
    both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(edges.select("lo", "hi"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a vertex and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    others = edges.join(least, "hi").where("lo > m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return least.select("hi", F.col("m").alias("lo")).union(others).distinct()


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``vertex, component`` for every vertex that has a link to another one.

    ``component`` is the smallest vertex that can be reached.  Large-star and
    small-star steps alternate until the links no longer change; each pair of
    steps at least halves the depth of a tree, so few are needed.  Links with a
    null end are ignored.  Every round is written to the shared work folder.
    """
    edges = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct()
    edges, before = stored(edges, "links"), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("hi").alias("vertex"), F.col("lo").alias("component")).union(
                edges.select("lo", "lo").distinct()
            )
        edges, before = stored(_small_star(_large_star(edges)), "links"), state
