"""Per-group rankings against brute-force Python versions."""

import collections

import regex

from moodtide.plans import batch
from moodtide.plans.common import tables
from tests.conftest import data_dir

TOKEN = regex.compile(r"[#@]?[\p{L}\p{N}_]+")


def test_top_hashtags_per_hour(spark):
    d = data_dir("sf0.01")
    seen, counts = set(), collections.Counter()
    for p in tables(spark, d, "posts").collect():
        if p["lang"] != "en" or p["text"] is None or p["post_id"] in seen:
            continue
        seen.add(p["post_id"])
        hour = p["ts"].replace(minute=0, second=0, microsecond=0)
        for tag in {t for t in TOKEN.findall(p["text"].lower()) if t.startswith("#")}:
            counts[(hour, tag)] += 1
    by_hour = collections.defaultdict(list)
    for (hour, tag), n in counts.items():
        by_hour[hour].append((-n, tag.encode("utf-8"), tag, n))
    want = {}
    for hour, items in by_hour.items():
        for rank, (_, _, tag, n) in enumerate(sorted(items)[:10], start=1):
            want[(hour, rank)] = (tag, n)
    got = {(r["window_start"], r["rank"]): (r["tag"], r["n"]) for r in batch.top_hashtags(spark, d).collect()}
    assert got == want


def test_most_negative_posts_are_lowest_per_day(spark):
    d = data_dir("sf0.01")
    got = batch.most_negative_posts(spark, d).collect()
    scores = {r["post_id"]: r["compound"] for r in batch.polarity_scores(spark, d).collect()}
    posts = {p["post_id"]: p for p in tables(spark, d, "posts").collect() if p["lang"] == "en" and p["text"] is not None}
    per_day = collections.defaultdict(list)
    for pid, p in posts.items():
        per_day[p["ts"].date()].append((scores[pid], pid))
    want = {(day, i + 1): pid for day, items in per_day.items() for i, (_, pid) in enumerate(sorted(items)[:10])}
    assert {(r["day"], r["rank"]): r["post_id"] for r in got} == want
