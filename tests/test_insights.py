"""Explaining reports against plain Python over the stored tables."""

import json
import re
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest

from moodtide.plans import batch, insights
from moodtide.plans.common import model, tables
from moodtide.session import new_run_dir
from tests.conftest import data_dir
from tests.plain_scorer import polarity, tokens

FOLDER = data_dir("sf0.001")
TOKEN = re.compile(r"[#@]?\w+")


@pytest.fixture(scope="module")
def rules(spark):
    m = model(spark, FOLDER)
    return m.lexicon.valences, m.modifiers.degree, m.modifiers.negators, set(m.modifiers.contrast)


@pytest.fixture(scope="module")
def first_posts(spark):
    first = {}
    for r in sorted(tables(spark, FOLDER, "posts").collect(), key=lambda r: r.arrived_at):
        first.setdefault(r.post_id, r)
    return [r for r in first.values() if r.lang == "en" and r.text is not None]


def about_happy(text):
    return {"happy", "#happy", "@happy"} & set(TOKEN.findall(text.lower()))


def test_candidates(spark, rules, first_posts):
    known = set(rules[0]) | set(rules[1]) | set(rules[2]) | rules[3]
    posts, authors, sums = Counter(), defaultdict(set), Counter()
    for r in first_posts:
        compound = polarity(r.text, *rules)["compound"]
        for t in {t.lower() for t in tokens(r.text, rules[0])}:
            if t.isalpha() and t not in known:
                posts[t] += 1
                authors[t] |= {r.author_id} - {None}
                sums[t] += compound
    got = {r.token: r for r in insights.lexicon_candidates(spark, FOLDER).collect()}
    assert {t: (r.n_posts, r.n_authors) for t, r in got.items()} == {t: (n, len(authors[t])) for t, n in posts.items()}
    assert all(r.mean_compound == pytest.approx(sums[t] / posts[t], abs=1e-9) for t, r in got.items())


def test_word_shifts_add_up(spark, rules):
    hours = defaultdict(Counter)
    for r in tables(spark, FOLDER, "posts").where("lang = 'en' AND text IS NOT NULL").collect():
        hours[r.ts.replace(minute=0, second=0, microsecond=0)].update(t for t in map(str.lower, tokens(r.text, rules[0])) if t in rules[0])
    hours = {h: c for h, c in sorted(hours.items()) if c}
    level = [sum(rules[0][t] * n for t, n in c.items()) / c.total() for c in hours.values()]
    pushed, words = Counter(), Counter()
    for r in insights.sentiment_word_shift(spark, FOLDER).collect():
        pushed[r.window_start] += r.contribution
        words[r.window_start] += 1
    counts = list(hours.values())
    assert [words[h] for h in hours] == [0] + [len(a | b) for a, b in zip(counts, counts[1:])]
    assert [pushed[h] for h in hours] == pytest.approx([0, *np.diff(level)], abs=1e-9)


def test_each_wording_counts_once(spark, rules, first_posts):
    hours = defaultdict(lambda: defaultdict(list))
    for r in filter(lambda r: about_happy(r.text), first_posts):
        left = TOKEN.findall(re.sub(r"(?i)https?://\S*", " ", r.text).lower())
        wording = tuple(t for t in left if t != "rt" and not t.startswith("@"))
        hours[r.ts.replace(minute=0, second=0, microsecond=0)][wording].append((polarity(r.text, *rules)["compound"] + 1) / 2)
    got = {r.window_start: r for r in insights.sentiment_without_copies(spark, FOLDER).collect()}
    assert got.keys() == hours.keys()
    for h, wordings in hours.items():
        every = [s for w in wordings.values() for s in w]
        assert (got[h].n_posts, got[h].n_wordings) == (len(every), len(wordings))
        assert got[h].mean_posts == pytest.approx(np.mean(every))
        assert got[h].mean_wordings == pytest.approx(np.mean([np.mean(w) for w in wordings.values()]))


def test_rebuilt_means(spark, rules):
    statuses = batch.merge_statuses_with_deletes(spark, FOLDER).where("lang = 'en'").collect()
    scores = defaultdict(list)
    for r in statuses:
        if about_happy(r.text):
            scores[r.ts.replace(second=r.ts.second // 2 * 2, microsecond=0)].append((polarity(r.text, *rules)["compound"] + 1) / 2)
    got = insights.rebuild_timeline_from_feed(spark, FOLDER).collect()
    assert {r.window_start: r.n for r in got if r.n} == {w: len(s) for w, s in scores.items()}
    assert all(r.mean == pytest.approx(np.mean(scores[r.window_start])) if r.n else r.mean is None for r in got)
    assert all(r.n_all >= max(r.n, 1) and r.mean_all is not None for r in got)


def test_influence_solves_its_equation(spark):
    from moodtide.operators.graph import influence

    links = [("a", "b", 3), ("b", "a", 1), ("b", "c", 1), ("d", "c", 2), ("e", "a", 1), ("c", "f", 1)]
    got = {r.vertex: r.score for r in influence(spark.createDataFrame(links, "a string, b string, w long"), "a", "b", "w").collect()}
    names = sorted(got)
    step = np.zeros((6, 6))
    for a, b, w in links:
        step[names.index(b), names.index(a)] = w
    out = step.sum(0)
    step = np.where(out > 0, step / np.where(out > 0, out, 1), 1 / 6)  # idle vertices give to all
    want = np.linalg.solve(np.eye(6) - 0.85 * step, np.full(6, 0.15 / 6))
    assert [got[n] for n in names] == pytest.approx(want.tolist(), abs=1e-8)
    assert influence(spark.createDataFrame([], "a string, b string, w long"), "a", "b", "w").collect() == []


def test_mentions_count_current_statuses(spark):
    # Made up for the test: who says what; the last status is deleted again.
    said = [("Ann", "@bob @BOB hi @cy"), ("ann", "@bob"), ("bob", "@Ann @bob"), ("cy", "nobody"), (None, "@cy"), ("dee", "@ann")]
    lines = [json.dumps({"id": i, "text": t, "created_at": "2025-06-02T10:00:00Z", "user": {"handle": h}}) for i, (h, t) in enumerate(said)]
    lines += [lines[0], json.dumps({"delete": {"id": 5}})]
    folder = new_run_dir(spark, "mentions_test")
    rows = [("f", i, datetime(2025, 6, 2), line) for i, line in enumerate(lines)]
    schema = "source_file string, line_no long, received_at timestamp, payload string"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/status_lines.parquet")
    accounts = insights.account_influence(spark, folder).collect()
    assert sorted((r.handle, r.n_mentions, r.n_mentioners) for r in accounts) == [("ann", 1, 1), ("bob", 2, 1), ("cy", 1, 1)]
    assert sum(r.score for r in accounts) == pytest.approx(1)


def test_accounts_are_never_broadcast(spark, monkeypatch):
    from moodtide.operators import graph

    plans, store = [], graph.stored

    def recorded(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return store(df, name)

    monkeypatch.setattr(graph, "stored", recorded)
    accounts = insights.account_influence(spark, FOLDER)
    plans.append(accounts._jdf.queryExecution().executedPlan().toString())
    assert sum("Join" in p for p in plans) > 2
    assert not any("Broadcast" in p for p in plans)
