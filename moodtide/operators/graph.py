"""Weight of vertices in a network of weighted links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.session import stored

# Steps that are planned as one job before their result is stored.
STEPS = 8


def influence(links: DataFrame, source: str, target: str, weight: str, damping: float = 0.85, tolerance: float = 1e-10) -> DataFrame:
    """``vertex, score`` of a damped random walk along the links; the scores add
    up to 1.

    A walk that ends at a vertex without links goes on anywhere, like one that
    is broken off.  Such jumps only scale the solution, so they are left out and
    the scores are scaled at the end.  Each step adds walks that are longer by one
    link, until what is left to come is below ``tolerance``.

    Links are dealt out and sorted by source once, so a step only shuffles what
    arrives at the vertices.  There may be as many vertices as links, so no join
    broadcasts them.
    """
    partitions = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    out = links.groupBy(F.col(source).alias("vertex")).agg(F.sum(weight).alias("_out"))
    steps = links.select(F.col(source).alias("vertex"), F.col(target).alias("to"), F.col(weight).alias("_w")).join(out.hint("merge"), "vertex")
    steps = stored(steps.select("vertex", "to", (damping * F.col("_w") / F.col("_out")).alias("part")), "steps")
    ends = stored(steps.select("vertex").union(steps.select("to")).distinct(), "vertices")
    # A link of no weight to itself keeps a vertex that nothing else leads to.
    steps = steps.union(ends.select("vertex", F.col("vertex").alias("to"), F.lit(0.0).alias("part")))
    steps = steps.repartition(partitions, "vertex").sortWithinPartitions("vertex").persist()
    state, total = ends.withColumn("score", F.lit(1.0)), float(ends.count())
    shrinks = damping**STEPS
    while True:
        for _ in range(STEPS):
            arrives = steps.join(state.hint("merge"), "vertex").groupBy(F.col("to").alias("vertex"))
            state = arrives.agg((1 + F.sum(F.col("part") * F.col("score"))).alias("score"))
        state = stored(state, "influence")
        before, total = total, state.agg(F.sum("score")).first()[0] or 0.0
        if (total - before) * shrinks / (1 - shrinks) <= tolerance * total:
            steps.unpersist()
            return state.select("vertex", (F.col("score") / F.lit(total or 1.0)).alias("score"))
