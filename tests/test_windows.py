from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from moodtide.operators import series, windows

EPOCH = datetime(2024, 1, 1)
ROWS = [(0, 0.25), (1.999, 0.75), (2, 1.0), (6.5, 0.0), (7, 0.5), (7.5, 0.25)]


def scores(spark, rows=ROWS):
    data = [(EPOCH + timedelta(seconds=s), v) for s, v in rows]
    return spark.createDataFrame(data, "timestamp timestamp, score double")


def as_table(df):
    out = {}
    for r in df.collect():
        out[(r["window_start"] - EPOCH).total_seconds()] = (r["n"], r["mean"])
    return out


def test_tumbling_two_seconds(spark):
    got = as_table(windows.tumbling_mean(scores(spark), "timestamp", "score", "2 seconds"))
    assert got == {0: (2, 0.5), 2: (1, 1.0), 6: (3, 0.25)}


def test_overlapping_windows(spark):
    got = as_table(windows.sliding_mean(scores(spark), "timestamp", "score", "4 seconds", "2 seconds"))
    assert set(got) == {-2, 0, 2, 4, 6}
    assert got[0][0] == 3 and got[0][1] == pytest.approx(2 / 3)
    assert got[-2] == (2, 0.5) and got[2] == (1, 1.0) and got[4] == (3, 0.25) and got[6] == (3, 0.25)


def test_sampled_windows(spark):
    got = as_table(windows.sliding_mean(scores(spark), "timestamp", "score", "2 seconds", "4 seconds"))
    assert got == {0: (2, 0.5), 4: (0, None)} or got == {0: (2, 0.5)}


def test_counts_add_up_and_do_not_depend_on_partitioning(spark):
    df = scores(spark, [(i * 0.37, (i % 7) / 7) for i in range(500)])
    a = windows.tumbling_mean(df, "timestamp", "score", "2 seconds")
    b = windows.tumbling_mean(df.repartition(7), "timestamp", "score", "2 seconds")
    assert a.agg(F.sum("n")).first()[0] == 500
    assert sorted(a.collect()) == sorted(b.collect())


def test_rollup_levels_are_consistent(spark):
    df = scores(spark, [(i * 3600 * 5.3, 0.5 + (i % 3) / 10) for i in range(40)])
    r = series.rollup_means(df).collect()
    total = [x for x in r if x["level"] == "all"][0]["n"]
    assert sum(x["n"] for x in r if x["level"] == "day") == total == 40
    assert sum(x["n"] for x in r if x["level"] == "hour") == 40


def test_ewma_matches_recurrence(spark):
    means = [0.1 * (i % 9) for i in range(300)]
    data = [(EPOCH + timedelta(minutes=2 * i), m) for i, m in enumerate(means)]
    df = spark.createDataFrame(data, "window_start timestamp, mean double")
    got = [r["ewma"] for r in series.ewma(df, 0.2).orderBy("window_start").collect()]
    e = None
    for i, m in enumerate(means):
        e = m if e is None else 0.2 * m + 0.8 * e
        assert got[i] == pytest.approx(e, abs=1e-12)


def test_gaps_between_minutes(spark):
    df = scores(spark, [(0, 0.5), (30, 0.5), (60, 0.5), (240, 0.5), (300, 0.5)])
    g = [(r["gap_start"], r["gap_end"], r["minutes"]) for r in series.empty_gaps(df).collect()]
    assert g == [(EPOCH + timedelta(minutes=2), EPOCH + timedelta(minutes=4), 2)]
