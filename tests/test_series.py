"""Smoothing and charting against plain versions."""

import random
from datetime import datetime, timedelta

import pytest

from moodtide.operators.series import chart_columns, ewma


@pytest.mark.parametrize("alpha", [0.001, 0.2, 0.97, 1.0])
def test_smoothing_has_no_horizon(spark, alpha):
    rng = random.Random(1)
    values = [rng.random() for _ in range(3000)]
    smooth, want = None, []
    for v in values:
        smooth = v if smooth is None else alpha * v + (1 - alpha) * smooth
        want.append(smooth)
    df = spark.createDataFrame(list(enumerate(values)), "window_start int, mean double")
    got = [r.ewma for r in ewma(df, alpha).orderBy("window_start").collect()]
    assert got == pytest.approx(want, rel=1e-12)


def test_constant_series_stays_constant(spark):
    df = spark.range(12_000).selectExpr("id AS window_start", "1.0D AS mean")
    assert ewma(df, 0.001).where("abs(ewma - 1) > 1e-12").count() == 0


@pytest.mark.parametrize("n, columns", [(1, 900), (7, 3), (400, 90), (400, 900)])
def test_a_chart_keeps_every_peak(spark, n, columns):
    rng, t0 = random.Random(n), datetime(2025, 6, 2)
    seconds = sorted(rng.sample(range(0, 6 * n, 2), n))
    points = [(s, rng.random()) for s in seconds]
    df = spark.createDataFrame([(t0 + timedelta(seconds=s), v) for s, v in points], "ts timestamp, sentiment double")
    want = {}
    for s, v in points:
        want.setdefault(columns * (s - seconds[0]) // (seconds[-1] - seconds[0] + 2), []).append((s, v))
    got = chart_columns(df.repartition(3), columns).collect()
    assert {r.column_no for r in got} == set(want) and max(want) < columns
    for r in got:
        own = want[r.column_no]
        values = [v for _, v in own]
        assert [(r.first_ts - t0).total_seconds(), (r.last_ts - t0).total_seconds()] == [own[0][0], own[-1][0]]
        assert (r.n_points, r["first"], r["last"], r.lowest, r.highest) == (len(own), values[0], values[-1], min(values), max(values))
    assert chart_columns(df.limit(0), columns).collect() == []
