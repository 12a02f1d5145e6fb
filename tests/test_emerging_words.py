"""Rising words against a plain version that counts posts anew for every hour."""

import math
from collections import Counter
from datetime import timedelta

import pytest
import regex

from moodtide.plans import insights
from moodtide.plans.common import tables
from tests.conftest import data_dir

TOKEN = regex.compile(r"[#@]?[\p{L}\p{N}_]+")


def test_rising_words_equal_a_plain_version(spark):
    d, first = data_dir("sf0.001"), {}
    for r in tables(spark, d, "posts").orderBy("arrived_at").collect():
        first.setdefault(r.post_id, r)
    posts = [(r.ts.replace(minute=0, second=0, microsecond=0), set(TOKEN.findall(r.text.lower()))) for r in first.values() if r.lang == "en" and r.text is not None]
    want = {}
    for hour in {h for h, _ in posts}:
        now = [t for h, t in posts if h == hour]
        past = [t for h, t in posts if hour - timedelta(hours=24) <= h < hour]
        if not past:
            continue
        n, before, b, size = (Counter(w for t in now for w in t), Counter(w for t in past for w in t), len(now), len(past))
        rising = []
        for w in n:
            if n[w] * size > before[w] * b:
                q = (n[w] + before[w]) / (b + size)
                old = before[w] * math.log(before[w] / (size * q)) if before[w] else 0
                rising.append((-round(2 * (n[w] * math.log(n[w] / (b * q)) + old), 9), w.encode(), n[w], before[w]))
        for rank, (s, w, x, y) in enumerate(sorted(rising)[:10], 1):
            want[hour, rank] = (w.decode(), x, y, pytest.approx(-s, abs=1e-8))
    got = {(r.window_start, r["rank"]): (r.token, r.n, r.n_before, r.strength) for r in insights.emerging_words(spark, d).collect()}
    assert len(want) > 100 and got == want
