"""Scoring with a lexicon that stays a table, and words learned from posts."""

from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from moodtide.functions.bitmap import word_filter
from moodtide.functions.inline import MAX_INLINE_ROWS
from moodtide.functions.polarity import PolarityModel, StoredLexiconModel
from moodtide.functions.polarity_batches import BatchPolarityModel, count_words
from moodtide.operators import scoring
from moodtide.plans import insights
from moodtide.plans.common import tables
from tests import plain_scorer as ref
from tests.conftest import data_dir


def rules(spark, d):
    lexicon = {r.token: r.valence or 0.0 for r in tables(spark, d, "lexicon").collect()}
    mods = tables(spark, d, "modifiers").collect()
    degree = {r.word: r.amount for r in mods if r.kind in ("booster", "dampener")}
    return lexicon, degree, {r.word: r.amount for r in mods if r.kind == "negator"}, {r.word for r in mods if r.kind == "contrast"}


def test_every_word_of_the_set_passes_and_few_others(spark):
    words = spark.range(20_000).select(F.concat(F.lit("w"), "id").alias("w"))
    may_hold = word_filter(words.where("id % 2 = 0"), "w", bits=1 << 18)
    got = {r.even: r.n for r in words.where(may_hold(F.col("w"))).groupBy((F.substring("w", -1, 1).cast("int") % 2 == 0).alias("even")).agg(F.count("w").alias("n")).collect()}
    assert got[True] == 10_000 and got[False] < 1000
    assert words.where(word_filter(words.limit(0), "w")(F.col("w"))).count() == 0


def test_a_lexicon_too_large_for_the_plan_scores_as_the_plain_scorer(spark):
    d = data_dir("sf0.001")
    lexicon, degree, negators, contrast = rules(spark, d)
    table, modifiers = tables(spark, d, "lexicon", "modifiers")
    posts = tables(spark, d, "posts").select("post_id", "text").union(spark.createDataFrame([(1, None), (2, ""), (3, "  "), (4, "!!! ???"), (5, "(((w12))) W12, :) :)!")], "post_id long, text string"))
    # Common words of the posts get a valence too, so that all rules meet them.
    common = [r.w for r in posts.select(F.explode(F.split(F.lower("text"), r"\W+")).alias("w")).groupBy("w").count().orderBy(F.desc("count"), "w").limit(200).collect() if len(r.w) > 1]
    more = {w: (i % 9 - 4) / 2 for i, w in enumerate(common) if w not in lexicon} | {f"w{i}": 1.5 for i in range(MAX_INLINE_ROWS + 1000)}
    filler = spark.range(MAX_INLINE_ROWS + 1000).select(F.concat(F.lit("w"), "id").alias("token"), F.lit(1.5).alias("valence"))
    few = spark.createDataFrame([(w, v) for w, v in more.items() if w in common], "token string, valence double")
    larger = table.select("token", "valence").union(few).union(filler)
    with pytest.raises(ValueError):
        PolarityModel.from_tables(larger, modifiers)
    model = StoredLexiconModel.from_tables(larger, modifiers)
    got = scoring.polarity_scores(posts, model, shares=True).collect()
    assert len(got) == posts.count() and set(got[0].asDict()) == {"post_id", "text", "compound", "neg", "neu", "pos"}
    for r in got:
        want = ref.polarity(r.text, lexicon | more, degree, negators, contrast) if r.text is not None else dict.fromkeys(("compound", "neg", "neu", "pos"))
        assert {k: r[k] for k in want} == pytest.approx(want, abs=1e-9), r.text


def test_rescoring_equals_a_plain_version(spark):
    d = data_dir("sf0.001")
    lexicon, degree, negators, contrast = rules(spark, d)
    first = {}
    for r in tables(spark, d, "posts").orderBy("arrived_at").collect():
        first.setdefault(r.post_id, r.text)
    texts = {i: t for i, t in first.items() if t is not None}
    given = {i: ref.polarity(t, lexicon, degree, negators, contrast)["compound"] for i, t in texts.items()}
    tokens = {i: [t.lower() for t in ref.tokens(text, lexicon)] for i, text in texts.items()}
    around = defaultdict(list)
    for i, words in tokens.items():
        for w in set(words) - lexicon.keys() - degree.keys() - negators.keys() - contrast:
            around[w].append(Fraction(str(given[i])))
    overall = float(sum(Fraction(str(c)) for c in given.values())) / len(given)
    new = {w: 2 * (float(sum(c)) / len(c) - overall) for w, c in around.items() if len(c) >= 10}
    assert len(new) > 20
    got = insights.rescore_with_learned_words(spark, d).collect()
    assert len(got) == len(texts)
    for r in got:
        assert r.n_new == sum(w in new for w in tokens[r.post_id])
        assert r["compound"] == pytest.approx(given[r.post_id], abs=1e-9)
        assert r.new_compound == pytest.approx(ref.polarity(texts[r.post_id], lexicon | new, degree, negators, contrast)["compound"], abs=1.01e-4)


# Texts made up for the test: signs, marks and capitals where the rules are easily missed.
ODD_TEXTS = [
    None, "", " \t ", "a", "!!! ???", ":) :( :)!", "(((happy)))", "HAPPY", "HAPPY dog", "so very happy!!!!!", "not happy???", "never so HAPPY but sad???? !",
    "but happy but sad", "happy\x1csad\u2003\u3000great", "İHAPPY happyİ ΣΑΣ σας", "x\u0301happy\u0301 ²happy² _happy_", "happy sad happy sad", "嬉しい happy ☀️", "sad " * 300 + "but happy",
]


def test_batches_score_as_the_expressions_do(spark):
    table, modifiers = tables(spark, data_dir("sf0.001"), "lexicon", "modifiers")
    odd = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "post_id long, text string")
    posts = tables(spark, data_dir("sf0.001"), "posts").select("post_id", "text").union(odd)
    got, want = (
        scoring.polarity_scores(posts, kind.from_tables(table, modifiers), words=True).select("post_id", "text", "compound", "words").collect()
        for kind in (BatchPolarityModel, PolarityModel)
    )
    assert len(got) == posts.count() and sorted(map(repr, got)) == sorted(map(repr, want))


def test_words_are_counted_with_repeats(spark):
    lists = spark.createDataFrame([(1, ["a", "b", "a"]), (2, []), (3, None), (4, ["c", None, "b"])], "id int, words array<string>").coalesce(1)
    assert {r.id: r.n for r in lists.select("id", count_words(F.col("words"), ["a", "b"]).alias("n")).collect()} == {1: 3, 2: 0, 3: 0, 4: 1}


def test_posts_stay_in_place_when_rescored_unless_the_lexicon_is_too_large(spark, capsys, monkeypatch):
    def run():
        rescored = insights.rescore_with_learned_words(spark, data_dir("sf0.001"))
        rescored.explain()
        return "Exchange" in capsys.readouterr().out, sorted(map(tuple, rescored.collect()))

    shuffled, got = run()
    assert not shuffled and got
    monkeypatch.setattr(insights, "MAX_INLINE_ROWS", 0)
    assert run() == (True, got)
