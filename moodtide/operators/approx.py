"""Approximate aggregates with bounded error and small state per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.functions.text import hashtags


def quantiles(df: DataFrame, group: list, value: str, probs=(0.25, 0.5, 0.75), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per group; rank error at most ``n / accuracy``.

    ``percentile_approx`` keeps a bounded summary per group and merges the
    partial summaries after the shuffle, so a hot group costs no more than
    a cold one.
    """
    q = F.percentile_approx(F.col(value), list(probs), accuracy)
    return df.where(F.col(value).isNotNull()).groupBy(*group).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))


def distinct_estimate(df: DataFrame, group: list, value: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct count per group with HyperLogLog++ sketches."""
    return df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct(F.col(value), rsd).alias("est")
    )


def heavy_hitter_hashtags(posts: DataFrame, group: str, support: float = 0.01) -> DataFrame:
    """Hashtags used by at least ``support`` of the rows of their group.

    Counts are exact (map-side combined per tag, so a hot tag costs one
    partial count per task); the cut is taken halfway between ``support``
    and 90% of it, so every tag at or above ``support`` is listed and none
    below 90% of it.
    """
    rows = posts.where(F.col("text").isNotNull()).select(group, hashtags(F.col("text")).alias("_tags"))
    totals = rows.groupBy(group).agg(F.count(F.lit(1)).alias("n_rows"))
    tags = rows.select(group, F.explode_outer("_tags").alias("tag")).where(F.col("tag").isNotNull())
    counts = tags.groupBy(group, "tag").agg(
        F.count(F.lit(1)).alias("est_count")
    )
    cut = 0.95 * support
    return counts.join(totals, group).where(F.col("est_count") >= F.col("n_rows") * F.lit(cut))
