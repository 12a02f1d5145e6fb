import pytest
from pyspark.sql import functions as F

from moodtide.functions.inline import Lexicon, Modifiers
from moodtide.functions.polarity import PolarityModel
from moodtide.operators import scoring
from moodtide.plans import batch
from moodtide.plans.common import tables
from tests import plain_scorer as ref
from tests.conftest import data_dir

# A small lexicon with invented valences for hand-computed cases.
LEX = Lexicon({"good": 2.0, "bad": -2.5, ":)": 1.5, "super": 1.0})
MODS = Modifiers({"very": 0.293, "slightly": -0.293, "super": 0.293}, {"not": -0.74}, ("but",))

CASES = [
    ("good", 0.4588, 0.7294),
    (":)", 0.3612, 0.6806),
    ("GOOD day", 0.5766, 0.7883),
    ("GOOD", 0.4588, 0.7294),
    ("very good", 0.5095, 0.75475),
    ("very bad", -0.5849, 0.20755),
    ("not good", -0.357, 0.3215),
    ("not very good", -0.4013, 0.29935),
    ("good but bad", -0.5789, 0.21055),
    ("good!!", 0.555, 0.7775),
    ("good??", 0.5204, 0.7602),
    ("the table!", 0.0, 0.5),
    ("", 0.0, 0.5),
]


def test_hand_computed_cases(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in CASES] + [(None,)], "text string")
    out = scoring.sentiment_score(df, PolarityModel(LEX, MODS)).collect()
    got = {r["text"]: (r["compound"], r["score"]) for r in out}
    for text, compound, score in CASES:
        assert got[text][0] == pytest.approx(compound, abs=1e-9), text
        assert got[text][1] == pytest.approx(score, abs=1e-9), text
    assert got[None] == (None, None)


def test_tokens_strip_punctuation_but_keep_emoticons_and_modifier_words(spark):
    # 'super' is both a lexicon word and a booster: as a modifier it scores 0
    df = spark.createDataFrame([("  ::good!!  :) super\tbad,x  ",)], "text string")
    m = PolarityModel(LEX, MODS)
    tv = scoring.token_valences(df.withColumn("post_id", F.lit(1)), m).orderBy("position").collect()
    assert [r["token"] for r in tv] == ["good", ":)", "super", "bad,x"]
    assert [r["base"] for r in tv] == [2.0, 1.5, 0.0, 0.0]


def test_negation_and_dampener_look_back(spark):
    df = spark.createDataFrame([("slightly good",), ("not so very slightly good",), ("good not",)], "text string")
    m = PolarityModel(LEX, MODS)
    got = {r["text"]: r["compound"] for r in scoring.polarity_scores(df, m).collect()}
    lex, deg, neg, con = LEX.valences, MODS.degree, MODS.negators, set(MODS.contrast)
    for text, c in got.items():
        assert c == pytest.approx(ref.polarity(text, lex, deg, neg, con)["compound"], abs=1e-9), text


def test_shares_add_up_and_neutral_text(spark):
    df = spark.createDataFrame([("good but bad!",), ("nothing here",), ("",)], "text string")
    rows = scoring.polarity_scores(df, PolarityModel(LEX, MODS), shares=True).collect()
    for r in rows:
        if r["text"] == "":
            assert (r["neg"], r["neu"], r["pos"]) == (0.0, 0.0, 0.0)
        else:
            assert r["neg"] + r["neu"] + r["pos"] == pytest.approx(1.0, abs=2e-3)
    assert [r for r in rows if r["text"] == "nothing here"][0]["neu"] == 1.0


def _rule_tables(spark, d):
    lex = {r["token"]: r["valence"] for r in tables(spark, d, "lexicon").collect()}
    mods = tables(spark, d, "modifiers").collect()
    degree = {r["word"]: r["amount"] for r in mods if r["kind"] in ("booster", "dampener")}
    negators = {r["word"]: r["amount"] for r in mods if r["kind"] == "negator"}
    contrast = {r["word"] for r in mods if r["kind"] == "contrast"}
    return lex, degree, negators, contrast


def test_scores_match_independent_scorer_on_real_posts(spark):
    d = data_dir("sf0.01")
    lex, degree, negators, contrast = _rule_tables(spark, d)
    got = batch.polarity_shares(spark, d).join(batch.polarity_scores(spark, d).dropDuplicates(["post_id"]), "post_id")
    texts = {r["post_id"]: r["text"] for r in tables(spark, d, "posts").where("text is not null").collect()}
    bad = []
    for r in got.dropDuplicates(["post_id"]).collect():
        want = ref.polarity(texts[r["post_id"]], lex, degree, negators, contrast)
        for k in ("compound", "neg", "neu", "pos"):
            if abs(r[k] - want[k]) > 1e-9:
                bad.append((r["post_id"], k, r[k], want[k]))
    assert not bad, bad[:5]


def test_token_valences_sum_to_raw_sum(spark):
    d = data_dir("sf0.001")
    lex, degree, negators, contrast = _rule_tables(spark, d)
    tv = batch.token_valences(spark, d)
    sums = {r["post_id"]: r["s"] for r in tv.groupBy("post_id").agg(F.sum("final").alias("s")).collect()}
    posts = tables(spark, d, "posts").where("text is not null").dropDuplicates(["post_id"]).collect()
    for p in posts:
        _, _, final = ref.valences(p["text"], lex, degree, negators, contrast)
        assert sums.get(p["post_id"], 0.0) == pytest.approx(sum(final), abs=1e-9)


def test_scoring_plan_has_no_python_and_no_shuffle(spark):
    d = data_dir("sf0.001")
    plan = batch.sentiment_score(spark, d)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Exchange hashpartitioning" not in plan


def test_round_half_even_matches_python_round(spark):
    import random

    from moodtide.functions.polarity import round_half_even

    rnd = random.Random(7)
    xs = [0.2625, 0.3125, 2.675, 0.0625, -0.0752, 0.1235, -0.4375, 0.0, 1.0]
    xs += [rnd.randint(0, 2000) / 2000 * rnd.choice((1, -1)) for _ in range(300)]
    xs += [rnd.randint(1, 999) / rnd.randint(1, 999) for _ in range(300)]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = df.select("x", round_half_even(F.col("x"), 3).alias("r3"), round_half_even(F.col("x"), 4).alias("r4")).collect()
    for r in got:
        assert r["r3"] == round(r["x"], 3), r["x"]
        assert r["r4"] == round(r["x"], 4), r["x"]
