"""Event-time windows over scores.

Windows are ``[start, end)`` and aligned to the UTC epoch.  A window with no
rows yields no row: not 0, null or the previous value.  Sums are exact: the
scores are added as decimals and only the result is turned into a double,
so a mean does not depend on the order in which rows reach an aggregate.

All of these are a single ``groupBy`` on the window: Spark adds a partial
aggregate before the shuffle, so only one (count, sum) pair per window and
map task crosses the network, however skewed the windows are.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UNITS_US = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
    "week": 7 * 86_400_000_000,
}

# Exact sums: decimal with 18 places holds every score of the feed exactly.
EXACT = "decimal(38,18)"


def duration_us(duration: str) -> int:
    """Microseconds of a duration such as ``'2 seconds'`` or ``'1 hour'``."""
    total = 0
    for amount, unit in re.findall(r"(\d+)\s*([a-z]+)", duration.lower()):
        unit = unit.rstrip("s") if unit not in ("s",) else "second"
        if unit not in _UNITS_US:
            raise ValueError(f"unknown duration unit in {duration!r}")
        total += int(amount) * _UNITS_US[unit]
    if total <= 0:
        raise ValueError(f"not a positive duration: {duration!r}")
    return total


def exact_sum(col: Column) -> Column:
    return F.sum(col.cast(EXACT)).cast("double")


def mean_of(sum_col: Column, n_col: Column) -> Column:
    return sum_col / n_col


def floor_time(ts: Column, size: str) -> Column:
    """Start of the epoch-aligned bucket of ``size`` holding ``ts``."""
    us = duration_us(size)
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(us)))


def assign_windows(df: DataFrame, time: str, window: str, slide: str | None = None) -> DataFrame:
    """Add ``window_start`` and ``window_end`` for every window holding the row.

    * ``slide`` equal to ``window`` (or None): tumbling, one window per row;
    * ``slide`` shorter: overlapping windows, ``window / slide`` per row;
    * ``slide`` longer: a ``window``-long sample at the start of every slide
      period; rows in the rest of the period belong to no window.
    """
    w_us = duration_us(window)
    s_us = duration_us(slide) if slide else w_us
    if s_us < w_us:
        win = F.window(F.col(time), window, slide)
        return df.withColumn("_w", win).withColumn("window_start", F.col("_w.start")).withColumn(
            "window_end", F.col("_w.end")
        ).drop("_w")
    micros = F.unix_micros(F.col(time))
    phase = F.pmod(micros, F.lit(s_us))
    out = df
    if s_us > w_us:
        out = out.where(phase < F.lit(w_us))
    start = F.timestamp_micros(micros - phase)
    return out.withColumn("window_start", start).withColumn(
        "window_end", F.timestamp_micros(micros - phase + F.lit(w_us))
    )


def window_stats(df: DataFrame, time: str, value: str, window: str, slide: str | None = None) -> DataFrame:
    """``window_start, window_end, n, score_sum, mean`` per non-empty window."""
    # Null values are skipped by count and sum instead of a filter on the
    # value: a filter on a computed score would be pushed below the scoring
    # projection and evaluate the scoring expressions twice.
    n, total = F.count(F.col(value)), F.sum(F.col(value).cast(EXACT))
    if slide and duration_us(slide) < duration_us(window) and duration_us(window) % duration_us(slide) == 0:
        # Each row counts in one slide period, and only these sums go to all
        # windows that hold the period.
        df = df.groupBy(floor_time(F.col(time), slide).alias(time)).agg(n.alias("_n"), total.alias("_sum"))
        n, total = F.sum("_n"), F.sum("_sum")
    return (
        assign_windows(df, time, window, slide)
        .groupBy("window_start", "window_end")
        .agg(n.alias("n"), total.cast("double").alias("score_sum"))
        .where(F.col("n") > 0)
        .withColumn("mean", mean_of(F.col("score_sum"), F.col("n")))
    )


def window_sum(df: DataFrame, time: str, value: str, window: str, slide: str | None = None) -> DataFrame:
    """Sum of values per window, the windowed reduce of the original job."""
    return window_stats(df, time, value, window, slide).select("window_start", "window_end", "score_sum")


def window_count(df: DataFrame, time: str, value: str, window: str, slide: str | None = None) -> DataFrame:
    """Number of values per window, duplicates included."""
    return window_stats(df, time, value, window, slide).select("window_start", "window_end", "n")


def tumbling_mean(df: DataFrame, time: str, value: str, window: str = "2 seconds") -> DataFrame:
    """Mean per tumbling window, each value weighted equally."""
    return window_stats(df, time, value, window)


def sliding_mean(df: DataFrame, time: str, value: str, window: str, slide: str) -> DataFrame:
    """Mean per sliding window: overlapping when ``slide < window``,
    sampled when ``slide > window``."""
    return window_stats(df, time, value, window, slide)


def sentiment_timeline(means: DataFrame) -> DataFrame:
    """The (time, sentiment) series for charting: each window's mean stamped
    with its end time."""
    return means.select(F.col("window_end").alias("ts"), F.col("mean").alias("sentiment"))
