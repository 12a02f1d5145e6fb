from pyspark.sql import functions as F

from moodtide.operators.filters import filter_language, track_terms
from moodtide.operators.terms import match_terms, normalize_terms

ROWS = [
    (1, "en", "So Happy!"),
    (2, "en", "friday #happy"),
    (3, "en", "hello @happy"),
    (4, "en", "happy happy"),
    (5, "en", "unhappy"),
    (6, "en", "#happyhour"),
    (7, "fr", "#happy"),
    (8, None, "happy"),
    (9, "en", None),
    (10, "en", "happy-go-lucky"),
    (11, "en", "happyyy"),
    (12, "EN", "happy"),
    (13, "en-gb", "happy"),
]


def posts(spark):
    return spark.createDataFrame(ROWS, "post_id bigint, lang string, text string")


def test_language_tag_is_matched_exactly(spark):
    kept = {r["post_id"] for r in filter_language(posts(spark)).collect()}
    assert kept == {1, 2, 3, 4, 5, 6, 9, 10, 11}


def test_bare_term_matches_word_hashtag_and_mention(spark):
    kept = {r["post_id"] for r in track_terms(filter_language(posts(spark)), ["happy"]).collect()}
    assert kept == {1, 2, 3, 4, 10}


def test_hashtag_term_matches_only_the_hashtag(spark):
    kept = {r["post_id"] for r in track_terms(filter_language(posts(spark)), ["#happy"]).collect()}
    assert kept == {2}


def test_multi_word_terms_are_anded_in_any_order_and_terms_ored(spark):
    df = spark.createDataFrame(
        [(1, "mood on a Monday"), (2, "monday"), (3, "#Monday MOOD"), (4, "rain")], "post_id bigint, text string"
    )
    kept = {r["post_id"] for r in track_terms(df, ["monday mood", " RAIN ", ""]).collect()}
    assert kept == {1, 3, 4}


def test_normalize_and_match_watch_list(spark):
    tt = spark.createDataFrame(
        [(1, "Coffee", None), (2, " coffee ", ["en", "es"]), (3, "happy", ["en"]), (4, "HAPPY", ["fr"]), (5, "  ", None)],
        "term_id bigint, term string, languages array<string>",
    )
    rows = {r["term"]: r for r in normalize_terms(tt).collect()}
    assert set(rows) == {"coffee", "happy"}
    assert rows["coffee"]["term_ids"] == [1, 2] and rows["coffee"]["languages"] is None
    assert rows["happy"]["languages"] == ["en", "fr"]
    df = spark.createDataFrame([(1, "en", "coffee and happy"), (2, "de", "Happy coffee"), (3, None, "happy"), (4, "en", None)], "id int, lang string, text string")
    got = sorted((r["id"], r["term"]) for r in match_terms(df, normalize_terms(tt)).collect())
    assert got == [(1, "coffee"), (1, "happy"), (2, "coffee")]
