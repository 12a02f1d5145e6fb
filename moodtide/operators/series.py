"""Time-series views of window means: rollups, gaps, shifts and smoothing.

These work on the aggregated series (one row per minute, hour or day), not
on the rows themselves: its length is bounded by the time span covered, one
row per minute at most, whatever the data volume.  Operators that need the
series in order (previous value, next value, smoothing) run an ordered
window over that bounded series.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodtide.operators.windows import duration_us, exact_sum, floor_time, window_stats


def rollup_means(scores: DataFrame, time: str = "timestamp", value: str = "score") -> DataFrame:
    """Hourly, daily and overall mean in one aggregate.

    ``rollup(day, hour)`` groups each score under its hour, its day and the
    whole, so every level is a mean of scores (never a mean of means), and
    the ``n`` of all days add up to the overall ``n``.
    """
    df = scores.where(F.col(value).isNotNull()).select(
        F.date_trunc("day", F.col(time)).alias("day"),
        F.date_trunc("hour", F.col(time)).alias("hour"),
        F.col(value).alias("v"),
    )
    agg = df.rollup("day", "hour").agg(
        F.count(F.lit(1)).alias("n"), exact_sum(F.col("v")).alias("s"), F.grouping_id().alias("g")
    )
    level = F.when(F.col("g") == 0, F.lit("hour")).when(F.col("g") == 1, F.lit("day")).otherwise(F.lit("all"))
    period = F.when(F.col("g") == 0, F.col("hour")).when(F.col("g") == 1, F.col("day"))
    return agg.select(
        level.alias("level"), period.alias("period_start"), "n", (F.col("s") / F.col("n")).alias("mean")
    )


def empty_gaps(scores: DataFrame, time: str = "timestamp", value: str = "score", size: str = "1 minute") -> DataFrame:
    """Maximal runs of empty buckets between the first and the last bucket
    holding a value: ``gap_start, gap_end, minutes``."""
    step_us = F.lit(duration_us(size))
    buckets = scores.where(F.col(value).isNotNull()).select(floor_time(F.col(time), size).alias("b")).distinct()
    nxt = F.lead("b").over(Window.orderBy("b"))
    b = buckets.withColumn("next", nxt).where(F.col("next").isNotNull())
    gap_us = F.unix_micros("next") - F.unix_micros("b") - step_us
    return b.where(gap_us > 0).select(
        F.timestamp_micros(F.unix_micros("b") + step_us).alias("gap_start"),
        F.col("next").alias("gap_end"),
        (gap_us / step_us).cast("bigint").alias("minutes"),
    )


def shift_alerts(
    scores: DataFrame, time: str = "timestamp", value: str = "score", threshold: float = 0.02, size: str = "1 hour"
) -> DataFrame:
    """Buckets whose mean moves by at least ``threshold`` from the previous
    bucket with data."""
    means = window_stats(scores, time, value, size).select("window_start", "n", "mean")
    prev = F.lag("mean").over(Window.orderBy("window_start"))
    m = means.withColumn("prev_mean", prev).where(F.col("prev_mean").isNotNull())
    return m.withColumn("change", F.col("mean") - F.col("prev_mean")).where(
        F.abs(F.col("change")) >= F.lit(threshold)
    ).select("window_start", "n", "mean", "prev_mean", "change")


# A block of the smoothed series ends before its weights leave double range.
LOG_RANGE = 400.0
LONGEST_BLOCK = 65_536


def ewma(means: DataFrame, alpha: float = 0.2, order: str = "window_start", value: str = "mean") -> DataFrame:
    """Exponentially weighted mean of a series: ``e_1 = m_1``,
    ``e_i = alpha * m_i + (1 - alpha) * e_(i-1)``, over the full history.

    The series is cut into blocks.  Within a block a running sum of values that
    are weighted up by their age gives each smoothed value but for what came
    before; the last values of the blocks, one row each, are then chained.
    """
    if not 0 < alpha <= 1:
        raise ValueError("alpha must be over 0 and at most 1")
    if alpha == 1:
        return means.withColumn("ewma", F.col(value).cast("double"))
    keep = 1.0 - alpha
    length = max(1, min(LONGEST_BLOCK, int(LOG_RANGE / -math.log(keep))))
    at = F.row_number().over(Window.orderBy(order)) - 1
    rows = means.withColumn("_at", at).withColumn("_block", F.floor(F.col("_at") / length)).withColumn("_place", F.col("_at") % length)
    # The first value stands for all that came before it.
    weight = F.when(F.col("_at") == 0, F.lit(1.0)).otherwise(F.lit(alpha))
    upto = Window.partitionBy("_block").orderBy("_place")
    own = F.sum(weight * F.col(value) * F.pow(F.lit(keep), -F.col("_place"))).over(upto) * F.pow(F.lit(keep), F.col("_place"))
    rows = rows.withColumn("_own", own)
    ends = rows.where(F.col("_place") == length - 1).select((F.col("_block") + 1).alias("_block"), F.col("_own").alias("_end"))
    before = F.collect_list("_end").over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, 0))
    chained = F.aggregate(before, F.lit(0.0), lambda e, end: e * keep**length + end)
    carried = ends.select("_block", chained.alias("_carried"))
    rows = rows.join(carried, "_block", "left")
    smooth = F.col("_own") + F.coalesce("_carried", F.lit(0.0)) * F.pow(F.lit(keep), F.col("_place") + 1)
    return rows.withColumn("ewma", smooth).drop("_at", "_block", "_place", "_own", "_carried")


def chart_columns(points: DataFrame, columns: int = 900, step: str = "2 seconds") -> DataFrame:
    """A time series reduced to what a chart of ``columns`` pixels can draw.

    ``points`` has ``ts`` and ``sentiment``, at most one for each ``step``.  A column
    keeps its first and last point and its lowest and highest value, so no peak or
    dip is lost however long the series is.  Columns without points give no row.
    """
    micros = F.unix_micros("ts")
    end = F.unix_micros(F.max("ts") + F.expr(f"INTERVAL {step}"))
    start, length = points.agg(F.min(micros), end - F.min(micros)).first()
    column = F.call_function("div", (micros - F.lit(start)) * columns, F.lit(length)).cast("int")
    placed = points.where(F.col("ts").isNotNull()).select(column.alias("column_no"), "ts", "sentiment")
    return placed.groupBy("column_no").agg(
        F.count(F.lit(1)).alias("n_points"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.min_by("sentiment", "ts").alias("first"), F.max_by("sentiment", "ts").alias("last"),
        F.min("sentiment").alias("lowest"), F.max("sentiment").alias("highest"),
    )
