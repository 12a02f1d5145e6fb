"""Reports that explain the sentiment series: missing words, the words behind
a change, copied texts, deleted statuses and the accounts people talk about.

Like the other jobs, each function takes ``(spark, data_dir)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodtide.config import MAX_INLINE_ROWS
from moodtide.functions import polarity as P
from moodtide.functions.bitmap import word_filter
from moodtide.functions.polarity_batches import BatchPolarityModel, count_words
from moodtide.functions.text import mention_tokens
from moodtide.operators import graph, scoring, windows
from moodtide.operators.filters import filter_language, select_posts
from moodtide.plans.batch import sorted_lines
from moodtide.plans.common import first_delivery, model, spread, tables
from moodtide.session import stored
from moodtide.sources.status_lines import per_status

LINK = r"(?i)https?://[^\p{IsWhite_Space}]*"


def lexicon_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of English posts that the lexicon lacks, with their reach and the
    mean compound of the posts around them.

    Counting per word and author first gives distinct authors without moving
    every post of a common word to one task.
    """
    m = model(spark, data_dir)
    posts = first_delivery(tables(spark, data_dir, "posts"), "lang", "author_id", "text")
    posts = filter_language(posts).where(F.col("text").isNotNull())
    scored = scoring.polarity_scores(spread(posts), m).withColumn("_tokens", F.transform(m.tokens(F.col("text")), F.lower))
    words = scored.select("author_id", "compound", F.explode_outer(F.array_distinct("_tokens")).alias("token"))
    per_author = words.groupBy("token", "author_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("compound").cast(windows.EXACT)).alias("s")
    )
    known = m.lexicon.tokens + m.modifiers.words
    counts = per_author.groupBy("token").agg(
        F.sum("n").alias("n_posts"), F.count("author_id").alias("n_authors"), F.sum("s").cast("double").alias("s")
    )
    return counts.where(F.col("token").rlike(r"^\p{L}+\z") & ~F.col("token").isin(known)).select(
        "token", "n_posts", "n_authors", (F.col("s") / F.col("n_posts")).alias("mean_compound")
    )


def sentiment_word_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much every lexicon word pushed an hour's mood up or down, compared
    with the hour before it that has lexicon words.

    The contributions of an hour add up to the change of its level, the mean
    valence of its lexicon words.
    """
    posts = filter_language(tables(spark, data_dir, "posts")).select("ts", "text")
    hour = windows.floor_time(F.col("ts"), "1 hour").alias("hour")
    hits = scoring.lexicon_hits(spread(posts), model(spark, data_dir), keep=(hour,)).where("known")
    lexicon = tables(spark, data_dir, "lexicon").select("token", F.coalesce("valence", F.lit(0.0)).alias("valence"))
    counts = stored(hits.groupBy("hour", "token").agg(F.count(F.lit(1)).alias("n")).join(lexicon, "token"), "hourly_words")

    in_order = Window.orderBy("hour")  # one row per hour
    hours = counts.groupBy("hour").agg(F.sum("n").alias("total"), (F.sum(F.col("n") * F.col("valence")) / F.sum("n")).alias("level"))
    hours = hours.withColumn("next", F.lead("hour").over(in_order)).withColumn("prev_level", F.lag("level").over(in_order))
    shares = counts.join(hours, "hour").withColumn("share", F.col("n") / F.col("total"))
    now = shares.select("hour", "token", "valence", "share", F.lit(0.0).alias("prev_share"))
    before = shares.select(F.col("next").alias("hour"), "token", "valence", F.lit(0.0).alias("share"), F.col("share").alias("prev_share"))
    both = now.union(before).groupBy("hour", "token", "valence").agg(F.sum("share").alias("share"), F.sum("prev_share").alias("prev_share"))
    compared = both.join(hours.where("prev_level IS NOT NULL").select("hour", "prev_level"), "hour")
    pushed = (F.col("valence") - F.col("prev_level")) * (F.col("share") - F.col("prev_share"))
    return compared.select(F.col("hour").alias("window_start"), "token", "share", "prev_share", pushed.alias("contribution"))


def wording(text: Column) -> Column:
    """Digest of the tokens of a text without links, mentions and ``rt``; equal
    for copies and retweets of the same text."""
    tokens = mention_tokens(F.regexp_replace(text, LINK, " "))
    return F.sha2(F.array_join(F.filter(tokens, lambda t: ~t.startswith("@") & (t != "rt")), " "), 256)


def sentiment_without_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly mean of the tracked posts, and the mean with each wording counted
    once, which undoes bots, retweets and copied texts."""
    posts = select_posts(first_delivery(tables(spark, data_dir, "posts"), "ts", "lang", "text"))
    scored = scoring.sentiment_score(spread(posts), model(spark, data_dir))
    hour = windows.floor_time(F.col("ts"), "1 hour").alias("window_start")
    wordings = scored.groupBy(hour, wording(F.col("text")).alias("wording")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("score").cast(windows.EXACT)).alias("s")
    )
    return wordings.groupBy("window_start").agg(
        F.sum("n").alias("n_posts"),
        (F.sum("s").cast("double") / F.sum("n")).alias("mean_posts"),
        F.count(F.lit(1)).alias("n_wordings"),
        F.avg(F.col("s").cast("double") / F.col("n")).alias("mean_wordings"),
    )


def rebuild_timeline_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sentiment means rebuilt from raw feed lines, with and without the
    statuses deleted since.  The means without them are also stored as a timeline,
    and unusable lines go to a quarantine."""
    statuses = per_status(sorted_lines(spark, data_dir), "ts", "lang", "text").where("line IS NOT NULL")
    kept = select_posts(statuses.select("line.*", "deleted"))
    scored = windows.assign_windows(scoring.sentiment_score(spread(kept), model(spark, data_dir)), "ts", "2 seconds")
    stays = F.when(~F.col("deleted"), F.col("score"))
    means = scored.groupBy("window_start", "window_end").agg(
        F.count("score").alias("n_all"),
        (windows.exact_sum(F.col("score")) / F.count("score")).alias("mean_all"),
        F.count(stays).alias("n"),
        F.try_divide(windows.exact_sum(stays), F.count(stays)).alias("mean"),
    )
    means = stored(means, "rebuilt_means")
    stored(windows.sentiment_timeline(means.where("n > 0")), "timeline")
    return means


def account_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts ranked by their weight in the network of mentions, over the
    current statuses of the feed."""
    statuses = per_status(sorted_lines(spark, data_dir), "handle", "text").where("line IS NOT NULL AND NOT deleted")
    mentioned = F.array_distinct(F.filter(mention_tokens(F.col("line.text")), lambda t: t.startswith("@")))
    pairs = statuses.select(F.lower("line.handle").alias("a"), F.explode(mentioned).alias("_at")).select("a", F.substring("_at", 2, 1 << 30).alias("b"))
    links = stored(pairs.where("a IS NOT NULL AND a != b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("w")), "mentions")
    received = links.groupBy(F.col("b").alias("vertex")).agg(F.sum("w").alias("n_mentions"), F.count(F.lit(1)).alias("n_mentioners"))
    return graph.influence(links, "a", "b", "w").join(received.hint("merge"), "vertex", "left").select(
        F.col("vertex").alias("handle"),
        F.coalesce("n_mentions", F.lit(0)).alias("n_mentions"),
        F.coalesce("n_mentioners", F.lit(0)).alias("n_mentioners"),
        "score",
    )


def rescore_with_learned_words(spark: SparkSession, data_dir: str, min_posts: int = 10) -> DataFrame:
    """Every post's compound with the given lexicon, and with one enlarged by
    words that posts taught it.

    A word that ``min_posts`` posts hold and the lexicon lacks is rated by how far
    the mean compound of these posts lies from that of all posts.  The enlarged
    lexicon is stored as a table (folder ``learned_lexicon`` in the shared work
    folder) that any scoring job can use.
    """
    lexicon, modifiers = tables(spark, data_dir, "lexicon", "modifiers")
    m = BatchPolarityModel.from_tables(lexicon, modifiers)
    posts = first_delivery(tables(spark, data_dir, "posts"), "text").where(F.col("text").isNotNull())
    scored = stored(scoring.polarity_scores(spread(posts), m, words=True), "scored_posts")
    # A compound has 4 decimal places, so whole ten-thousandths add up exactly.
    exact_sum = F.sum(F.rint(F.col("compound") * 10_000).cast("long")) / 10_000
    total = scored.agg(exact_sum.alias("s"), F.count(F.lit(1)).alias("n")).first()
    overall = total["s"] / total["n"] if total["n"] else 0.0
    counts = scored.select("compound", F.explode(F.array_distinct("words")).alias("token")).groupBy("token")
    counts = counts.agg(F.count(F.lit(1)).alias("n"), exact_sum.alias("s")).where(F.col("n") >= min_posts)
    new = counts.where(~F.col("token").isin(m.lexicon.tokens + m.modifiers.words))
    new = stored(new.select("token", (2 * (F.col("s") / F.col("n") - overall)).alias("valence")), "learned_words")
    larger = stored(lexicon.select("token", "valence").union(new), "learned_lexicon")

    texts = scored.select("post_id", "text", "words", F.col("compound").alias("given"))
    if larger.count() <= MAX_INLINE_ROWS:
        learned = BatchPolarityModel.from_tables(larger, modifiers)
        n_new = count_words(F.col("words"), [r["token"] for r in new.select("token").collect()])
        rescored = scoring.polarity_scores(texts.withColumn("n_new", n_new), learned)
    else:
        rescored = scoring.polarity_scores(texts, P.StoredLexiconModel.from_tables(larger, modifiers))
        may_be_new = word_filter(new, "token")
        held = texts.select("post_id", F.explode(F.filter("words", may_be_new)).alias("token")).join(new, "token")
        rescored = rescored.join(held.groupBy("post_id").agg(F.count(F.lit(1)).alias("n_new")), "post_id", "left")
    return rescored.select(
        "post_id", F.coalesce("n_new", F.lit(0)).alias("n_new"), F.col("given").alias("compound"), F.col("compound").alias("new_compound")
    )


def emerging_words(spark: SparkSession, data_dir: str, hours: int = 24, top: int = 10) -> DataFrame:
    """The words of English posts whose use rose most clearly in each hour over the
    ``hours`` before it.

    ``strength`` is the log-likelihood ratio between one common rate of use and two
    different ones, so neither rare words nor words that are always common win by
    chance.  Counts per hour are handed on to the hours that look back on them, so
    no hour reads earlier posts again.
    """
    posts = first_delivery(tables(spark, data_dir, "posts"), "ts", "lang", "text")
    posts = filter_language(posts).where(F.col("text").isNotNull()).withColumn("window_start", windows.floor_time(F.col("ts"), "1 hour"))

    def with_before(counts: DataFrame, now: str, before: str, *key: str) -> DataFrame:
        ahead = F.explode(F.sequence(F.col("window_start") + F.expr("INTERVAL 1 HOUR"), F.col("window_start") + F.expr(f"INTERVAL {hours} HOURS"), F.expr("INTERVAL 1 HOUR")))
        past = counts.select(ahead.alias("window_start"), *key, F.lit(0).cast("long").alias(now), F.col("count").alias(before))
        both = counts.select("window_start", *key, F.col("count").alias(now), F.lit(0).cast("long").alias(before)).union(past)
        return both.groupBy("window_start", *key).agg(F.sum(now).alias(now), F.sum(before).alias(before)).where(F.col(now) > 0)

    words = posts.select("window_start", F.explode_outer(F.array_distinct(mention_tokens(F.col("text")))).alias("token"))
    words = stored(words.where(F.col("token").isNotNull()).groupBy("window_start", "token").count(), "hourly_words")
    totals = with_before(stored(posts.groupBy("window_start").count(), "hourly_posts"), "b", "d").where("d > 0")
    found = with_before(words, "n", "n_before", "token").join(totals, "window_start").where("n * d > n_before * b")
    common = (F.col("n") + F.col("n_before")) / (F.col("b") + F.col("d"))
    part = lambda n, size: F.when(F.col(n) > 0, F.col(n) * F.log(F.col(n) / (F.col(size) * common))).otherwise(0.0)
    found = found.withColumn("strength", 2 * (part("n", "b") + part("n_before", "d")))
    rank = F.row_number().over(Window.partitionBy("window_start").orderBy(F.desc("strength"), "token"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select("window_start", "rank", "token", "n", "n_before", "strength")
