"""Watch-list jobs against a brute-force plain-Python statement of the rules."""

import collections

import regex

from moodtide.operators.terms import match_terms, normalize_terms
from moodtide.plans import batch
from moodtide.plans.common import tables
from tests.conftest import data_dir

TOKEN = regex.compile(r"[#@]?[\p{L}\p{N}_]+")


def clean(term):
    return " ".join(term.split()).lower() if term else ""


def watch_list(rows):
    merged = {}
    for r in rows:
        t = clean(r["term"])
        if not t:
            continue
        langs = None if r["languages"] is None else set(r["languages"])
        if t in merged:
            prev = merged[t]
            merged[t] = None if prev is None or langs is None else prev | langs
        else:
            merged[t] = langs
    return merged


def matches(text, lang, term, langs):
    if text is None:
        return False
    if langs is not None and lang not in langs:
        return False
    toks = set(TOKEN.findall(text.lower()))
    for w in term.split(" "):
        ok = w in toks if w[0] in "#@" else bool({w, "#" + w, "@" + w} & toks)
        if not ok:
            return False
    return True


def test_mentions_and_cooccurrence(spark):
    d = data_dir("sf0.01")
    wl = watch_list(tables(spark, d, "tracked_terms").collect())
    posts = tables(spark, d, "posts").collect()
    counts = collections.Counter()
    per_post = {}
    for p in posts:
        day = p["ts"].date()
        hit = sorted(t for t, langs in wl.items() if matches(p["text"], p["lang"], t, langs))
        for t in hit:
            counts[(day, t)] += 1
        per_post[p["post_id"]] = (day, hit)
    got = {(r["day"], r["term"]): r["n_rows"] for r in batch.term_mention_counts(spark, d).collect()}
    assert got == dict(counts)
    pairs = collections.Counter()
    for day, hit in per_post.values():
        for i in range(len(hit)):
            for j in range(i + 1, len(hit)):
                pairs[(day, hit[i], hit[j])] += 1
    got = {(r["day"], r["term_a"], r["term_b"]): r["n"] for r in batch.term_cooccurrence(spark, d).collect()}
    assert got == dict(pairs)


def test_a_long_list_matches_as_a_short_one(spark):
    posts = spark.createDataFrame([(1, "en", "so #Happy today"), (2, "en", "the w7 and w8 x"), (3, "es", None), (4, None, "w9 w9")], "id long, lang string, text string")
    filler = spark.range(30_000).selectExpr("id AS term_id", "concat('w', id) AS term", "CAST(NULL AS array<string>) AS languages")
    own = spark.createDataFrame([(-1, " Happy", ["en"]), (-2, "w8  the", None), (-3, "#w9", None)], filler.schema)
    got = match_terms(posts, normalize_terms(filler.union(own)))
    assert sorted((r.id, r.term) for r in got.collect()) == [(1, "happy"), (2, "w7"), (2, "w8"), (2, "w8 the"), (4, "w9")]
