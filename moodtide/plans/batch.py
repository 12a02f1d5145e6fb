"""Batch jobs over the stored tables of the service.

Each function takes ``(spark, data_dir)`` plus keyword settings whose
defaults are the service's own, reads the tables it needs from
``data_dir`` and returns its result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodtide.config import DEFAULT_LANGUAGES, DEFAULT_TERMS, SLIDE, WINDOW
from moodtide.functions import polarity as P
from moodtide.functions.polarity import rescale
from moodtide.functions.text import hashtags
from moodtide.operators import approx, records, scoring, series, terms as T, windows
from moodtide.operators.filters import filter_language, project_text, select_posts, track_terms
from moodtide.plans.common import first_delivery, model, spread, tables, utc_day
from moodtide.plans.loads import merge_status_lines
from moodtide.session import new_run_dir, stored
from moodtide.sources import status_lines as S
from moodtide.sources.topics import read_topic, to_records, write_records

MEANS = ("window_start", "window_end", "n", "score_sum", "mean")


# -- selection and scoring ---------------------------------------------------


def scored_selection(
    spark: SparkSession,
    data_dir: str,
    languages=DEFAULT_LANGUAGES,
    terms=DEFAULT_TERMS,
    keep=("ts",),
    join_lexicon: bool = False,
) -> DataFrame:
    """Posts in the listed languages mentioning a tracked term, scored."""
    posts = tables(spark, data_dir, "posts")
    kept = project_text(select_posts(posts, languages, terms), keep=keep)
    return scoring.sentiment_score(spread(kept), model(spark, data_dir, join_lexicon))


def sentiment_pipeline(
    spark: SparkSession,
    data_dir: str,
    languages=DEFAULT_LANGUAGES,
    terms=DEFAULT_TERMS,
    window: str = WINDOW,
    slide: str = SLIDE,
    join_lexicon: bool = False,
) -> DataFrame:
    """Mean sentiment per window of stored posts in the listed languages
    that mention a tracked term: the whole service as one batch job.

    Language and term filters run first (the language equality is pushed
    into the Parquet scan), then scoring, then one windowed aggregate.
    """
    scored = scored_selection(spark, data_dir, languages, terms, join_lexicon=join_lexicon)
    return windows.window_stats(scored, "ts", "score", window, slide).select(*MEANS)


def sentiment_pipeline_terms(spark: SparkSession, data_dir: str, window: str = WINDOW) -> DataFrame:
    """Mean sentiment per window and tracked term, for the whole watch list."""
    rows = _term_rows(spark, data_dir, ["ts", "lang", "text"])
    s = scoring.sentiment_score(spread(rows), model(spark, data_dir))
    s = windows.assign_windows(s, "ts", window)
    return s.groupBy("window_start", "window_end", "term").agg(
        F.count("score").alias("n"), windows.exact_sum(F.col("score")).alias("score_sum")
    ).withColumn("mean", F.col("score_sum") / F.col("n"))


def polarity_scores(spark: SparkSession, data_dir: str, join_lexicon: bool = False) -> DataFrame:
    """Compound polarity of every post text (repeats included)."""
    posts = tables(spark, data_dir, "posts").select("post_id", "text").where(F.col("text").isNotNull())
    return scoring.polarity_scores(spread(posts), model(spark, data_dir, join_lexicon)).select("post_id", "compound")


def polarity_shares(spark: SparkSession, data_dir: str, join_lexicon: bool = False) -> DataFrame:
    """Negative, neutral and positive shares of every post text."""
    posts = tables(spark, data_dir, "posts").select("post_id", "text").where(F.col("text").isNotNull())
    return scoring.polarity_scores(spread(posts), model(spark, data_dir, join_lexicon), shares=True).select(
        "post_id", "neg", "neu", "pos"
    )


def sentiment_score(spark: SparkSession, data_dir: str, join_lexicon: bool = False) -> DataFrame:
    """Compound and rescaled score of every post text."""
    posts = tables(spark, data_dir, "posts").select("post_id", "text").where(F.col("text").isNotNull())
    return scoring.sentiment_score(spread(posts), model(spark, data_dir, join_lexicon)).select("post_id", "compound", "score")


def token_valences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post and token: lexicon valence and valence after the rules."""
    posts = tables(spark, data_dir, "posts").where(F.col("text").isNotNull())
    once = first_delivery(posts, "text")
    return scoring.token_valences(once, model(spark, data_dir))


# -- selection operators --------------------------------------------------


def track_terms_job(spark: SparkSession, data_dir: str, terms=DEFAULT_TERMS) -> DataFrame:
    """Posts whose text mentions a tracked term, unchanged."""
    posts = tables(spark, data_dir, "posts")
    return track_terms(posts, terms).select("post_id", "ts", "lang", "text")


def filter_language_job(spark: SparkSession, data_dir: str, languages=DEFAULT_LANGUAGES) -> DataFrame:
    """Posts whose language tag is listed, unchanged."""
    return filter_language(tables(spark, data_dir, "posts"), languages)


def project_text_job(spark: SparkSession, data_dir: str, keep=("post_id", "ts")) -> DataFrame:
    """Each status reduced to its text, with id and time."""
    return project_text(tables(spark, data_dir, "posts"), keep)


def tracked_terms_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user-entered tracking list, cleaned and merged."""
    return T.normalize_terms(tables(spark, data_dir, "tracked_terms"))


# -- the lexicon -----------------------------------------------------------


def lexicon_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon entries that disagree with their own ratings, one row per
    failed check."""
    lex = tables(spark, data_dir, "lexicon")
    n = F.size("ratings")
    mean = F.when(n > 0, F.aggregate("ratings", F.lit(0.0), lambda a, r: a + r) / n)
    lex = lex.withColumn("_n", n).withColumn("_mean", mean)
    std = F.when(
        F.col("_n") > 0,
        F.sqrt(F.aggregate("ratings", F.lit(0.0), lambda a, r: a + (r - F.col("_mean")) * (r - F.col("_mean"))) / F.col("_n")),
    )
    lex = lex.withColumn("_std", std)
    checks = F.array(
        F.when(F.col("_n") != 10, F.struct(F.lit("rating_count").alias("check"), F.col("_n").cast("double").alias("detail"))),
        F.when(
            F.exists("ratings", lambda r: (r < -4) | (r > 4)),
            F.struct(F.lit("rating_range").alias("check"), F.lit(None).cast("double").alias("detail")),
        ),
        F.when(
            (F.col("valence") < -4) | (F.col("valence") > 4),
            F.struct(F.lit("valence_range").alias("check"), F.lit(None).cast("double").alias("detail")),
        ),
        F.when(
            F.abs(F.col("valence") - F.col("_mean")) > 0.05,
            F.struct(F.lit("valence_mismatch").alias("check"), F.col("_mean").alias("detail")),
        ),
        F.when(
            F.col("spread").isNull(),
            F.struct(F.lit("spread_missing").alias("check"), F.lit(None).cast("double").alias("detail")),
        ),
        F.when(
            F.abs(F.col("spread") - F.col("_std")) > 0.0001,
            F.struct(F.lit("spread_mismatch").alias("check"), F.col("_std").alias("detail")),
        ),
    )
    return lex.select("token", F.explode(F.filter(checks, lambda c: c.isNotNull())).alias("c")).select(
        "token", F.col("c.check").alias("check"), F.col("c.detail").alias("detail")
    )


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language tag: tokens, tokens the lexicon knows, and their share."""
    posts = tables(spark, data_dir, "posts").select("lang", "text").where(F.col("text").isNotNull())
    m = model(spark, data_dir)
    keys = m.lexicon.tokens
    toks = spread(posts).withColumn(P.TOKENS, m.tokens(F.col("text")))
    per_post = toks.select(
        "lang",
        F.size(P.TOKENS).alias("nt"),
        F.size(F.filter(P.TOKENS, lambda t: F.lower(t).isin(keys))).alias("nk"),
    )
    return (
        per_post.groupBy("lang")
        .agg(
            F.count(F.lit(1)).alias("n_posts"),
            F.sum("nt").cast("bigint").alias("n_tokens"),
            F.sum("nk").cast("bigint").alias("n_known"),
            F.count_if(F.col("nk") == 0).alias("posts_without_known"),
        )
        .withColumn("share", F.when(F.col("n_tokens") > 0, F.col("n_known") / F.col("n_tokens")))
        .select("lang", "n_posts", "n_tokens", "n_known", "share", "posts_without_known")
    )


# -- reports over scored English posts ------------------------------------------


def _english_scored(spark, data_dir, keep=("post_id", "ts")) -> DataFrame:
    posts = filter_language(tables(spark, data_dir, "posts")).where(F.col("text").isNotNull())
    posts = posts.select(*keep, "text")
    return scoring.sentiment_score(spread(posts), model(spark, data_dir))


def sentiment_classes(spark: SparkSession, data_dir: str, cutoff: float = 0.05) -> DataFrame:
    """Hourly counts of positive, neutral and negative English posts."""
    s = _english_scored(spark, data_dir, keep=("ts",))
    return (
        s.groupBy(windows.floor_time(F.col("ts"), "1 hour").alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("compound") >= cutoff).alias("n_pos"),
            F.count_if((F.col("compound") > -cutoff) & (F.col("compound") < cutoff)).alias("n_neu"),
            F.count_if(F.col("compound") <= -cutoff).alias("n_neg"),
        )
    )


def _top_per_group(df: DataFrame, group: str, order: list, k: int) -> DataFrame:
    """``row_number() <= k`` per group; Spark limits each group on the map
    side before the shuffle, so only ``k`` rows per group and task move."""
    rank = F.row_number().over(Window.partitionBy(group).orderBy(*order))
    return df.withColumn("rank", rank).where(F.col("rank") <= k).withColumn("rank", F.col("rank").cast("int"))


def top_sentiment_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per day, the ``k`` lexicon words used most in English posts."""
    posts = filter_language(tables(spark, data_dir, "posts")).where(F.col("text").isNotNull()).select("ts", "text")
    m = model(spark, data_dir)
    hits = scoring.lexicon_hits(spread(posts), m, keep=(utc_day(F.col("ts")).alias("day"),)).where("known")
    counts = hits.groupBy("day", "token").agg(F.count(F.lit(1)).alias("n"))
    top = _top_per_group(counts, "day", [F.col("n").desc(), F.col("token")], k)
    lex = tables(spark, data_dir, "lexicon").select("token", "valence")
    return top.join(F.broadcast(lex), "token").select("day", "rank", "token", "n", "valence")


def most_negative_posts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per day, the ``k`` English posts with the lowest compound."""
    s = first_delivery(_english_scored(spark, data_dir, keep=("post_id", "ts", "arrived_at")), "ts", "compound", "text")
    s = s.withColumn("day", utc_day(F.col("ts")))
    top = _top_per_group(s, "day", [F.col("compound"), F.col("post_id")], k)
    return top.select("day", "rank", "post_id", "compound", "text")


def author_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score per author of English posts, each status once.

    Posts are scored before repeats are removed, so no text is shuffled, and the
    counts per author are stored, so the total does not scan the posts again.
    """
    s = _english_scored(spark, data_dir, keep=("post_id", "author_id", "arrived_at")).where(F.col("author_id").isNotNull())
    s = first_delivery(s, "author_id", "score")
    per_author = s.groupBy("author_id").agg(
        F.count(F.lit(1)).alias("n_posts"), windows.exact_sum(F.col("score")).alias("_sum")
    )
    per_author = stored(per_author, "author_scores")
    total = per_author.select(F.sum("n_posts")).scalar()
    return per_author.select(
        "author_id",
        "n_posts",
        (F.col("_sum") / F.col("n_posts")).alias("mean_score"),
        (F.col("n_posts") / total).alias("share_of_posts"),
    )


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume and mean score of English posts by UTC hour of day."""
    s = _english_scored(spark, data_dir, keep=("ts",))
    return s.groupBy(F.hour("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"),
        (windows.exact_sum(F.col("score")) / F.count(F.lit(1))).alias("mean_score"),
        F.count_distinct(utc_day(F.col("ts"))).alias("days"),
    )


def language_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean score and neutral share per language tag, as stored."""
    posts = tables(spark, data_dir, "posts").where(F.col("text").isNotNull()).select("ts", "lang", "text")
    s = scoring.sentiment_score(spread(posts), model(spark, data_dir))
    return s.groupBy(utc_day(F.col("ts")).alias("day"), "lang").agg(
        F.count(F.lit(1)).alias("n"),
        (windows.exact_sum(F.col("score")) / F.count(F.lit(1))).alias("mean_score"),
        (F.count_if(F.col("score") == 0.5) / F.count(F.lit(1))).alias("neutral_share"),
    )


def retweet_split_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean score of English originals and retweets, separately."""
    s = _english_scored(spark, data_dir, keep=("ts",))
    return s.groupBy(utc_day(F.col("ts")).alias("day"), F.col("text").startswith("RT @").alias("is_retweet")).agg(
        F.count(F.lit(1)).alias("n"), (windows.exact_sum(F.col("score")) / F.count(F.lit(1))).alias("mean_score")
    )


def arrival_vs_event_means(spark: SparkSession, data_dir: str, size: str = "1 minute") -> DataFrame:
    """Minute means of kept posts by event time and by arrival time.

    Each kept row is emitted under its event minute and its arrival minute
    and one aggregate computes both sides, so there is a single shuffle and
    no join.
    """
    s = scored_selection(spark, data_dir, keep=("ts", "arrived_at"))
    both = s.select(
        F.explode(
            F.array(
                F.struct(windows.floor_time(F.col("ts"), size).alias("m"), F.lit(True).alias("ev")),
                F.struct(windows.floor_time(F.col("arrived_at"), size).alias("m"), F.lit(False).alias("ev")),
            )
        ).alias("k"),
        "score",
    )
    agg = both.groupBy(F.col("k.m").alias("window_start")).agg(
        F.count_if(F.col("k.ev")).alias("n_event"),
        F.sum(F.when(F.col("k.ev"), F.col("score").cast(windows.EXACT))).cast("double").alias("_se"),
        F.count_if(~F.col("k.ev")).alias("n_arrival"),
        F.sum(F.when(~F.col("k.ev"), F.col("score").cast(windows.EXACT))).cast("double").alias("_sa"),
    )
    return agg.select(
        "window_start",
        "n_event",
        (F.col("_se") / F.col("n_event")).alias("mean_event"),
        "n_arrival",
        (F.col("_sa") / F.col("n_arrival")).alias("mean_arrival"),
        ((F.col("_sa") / F.col("n_arrival")) - (F.col("_se") / F.col("n_event"))).alias("diff"),
    )


def peak_post_rate(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest arrival seconds of kept posts."""
    posts = select_posts(tables(spark, data_dir, "posts").select("arrived_at", "lang", "text"))
    per_second = posts.groupBy(windows.floor_time(F.col("arrived_at"), "1 second").alias("second_start")).agg(
        F.count(F.lit(1)).alias("n")
    )
    top = per_second.orderBy(F.col("n").desc(), F.col("second_start")).limit(k)
    return top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("second_start"))).cast("int")
    ).select("rank", "second_start", "n")


# -- posts without scoring -----------------------------------------------------


def language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly count and share of posts per language tag, as stored."""
    posts = tables(spark, data_dir, "posts").select("ts", "lang")
    counts = posts.groupBy(windows.floor_time(F.col("ts"), "1 hour").alias("window_start"), "lang").agg(
        F.count(F.lit(1)).alias("n")
    )
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("window_start")))


def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly profile of arrival lag, to choose a watermark."""
    posts = tables(spark, data_dir, "posts").select("ts", "arrived_at")
    lag = (F.unix_micros("arrived_at") - F.unix_micros("ts")) / F.lit(1_000_000.0)
    return (
        posts.withColumn("lag", lag)
        .groupBy(windows.floor_time(F.col("ts"), "1 hour").alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("lag") < 0).alias("n_early"),
            F.count_if(F.col("lag") > 60).alias("n_over_1m"),
            F.count_if(F.col("lag") > 600).alias("n_over_10m"),
            F.count_if(F.col("lag") > 3600).alias("n_over_1h"),
            F.max("lag").alias("max_lag_s"),
        )
    )


def author_volume(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` accounts with the most statuses and their share."""
    posts = tables(spark, data_dir, "posts").where(F.col("author_id").isNotNull())
    once = first_delivery(posts, "author_id", "lang")
    per_author = once.groupBy("author_id").agg(
        F.count(F.lit(1)).alias("n_posts"), F.count_if(F.col("lang") == "en").alias("n_en")
    )
    per_author = stored(per_author, "author_posts")
    total = per_author.select(F.sum("n_posts")).scalar()
    order = [F.col("n_posts").desc(), F.col("author_id")]
    top = per_author.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "author_id",
        "n_posts",
        "n_en",
        (F.col("n_posts") / F.lit(total)).alias("share"),
    )


def dedupe_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per status id: its first delivery and how many there were."""
    first = F.min_by(F.struct("ts", "arrived_at", "lang", "author_id", "text"), F.col("arrived_at"))
    posts = tables(spark, data_dir, "posts").groupBy("post_id").agg(first.alias("first"), F.count(F.lit(1)).alias("deliveries"))
    return posts.select("post_id", "first.*", "deliveries")


def late_rows_report(spark: SparkSession, data_dir: str, watermark: str = "10 minutes") -> DataFrame:
    """Per event hour, the rows an event-time watermark would drop when the
    posts are processed in arrival order.

    The running maximum of ``ts`` in arrival order is computed per arrival
    minute (a window over one minute of arrivals), and the maximum of all
    earlier minutes comes from a prefix maximum over the per-minute
    summary, which has one row per minute of the span.  No task ever holds
    more than one minute of arrivals.
    """
    delay_us = windows.duration_us(watermark)
    posts = tables(spark, data_dir, "posts").select("post_id", "ts", "arrived_at")
    posts = posts.withColumn("_blk", windows.floor_time(F.col("arrived_at"), "1 minute"))
    inner = Window.partitionBy("_blk").orderBy("arrived_at", "post_id").rowsBetween(Window.unboundedPreceding, -1)
    posts = posts.withColumn("_hi_in", F.max("ts").over(inner))
    summary = posts.groupBy("_blk").agg(F.max("ts").alias("_blk_max"))
    before = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_hi_before", F.max("_blk_max").over(before)).select("_blk", "_hi_before")
    joined = posts.join(summary, "_blk")
    high = F.greatest(F.col("_hi_in"), F.col("_hi_before"))
    behind = (F.unix_micros(high) - F.unix_micros("ts")) / F.lit(1_000_000.0)
    late = high.isNotNull() & (F.unix_micros("ts") < F.unix_micros(high) - F.lit(delay_us))
    return (
        joined.withColumn("_late", late)
        .withColumn("_behind", F.when(F.col("_late"), behind))
        .groupBy(windows.floor_time(F.col("ts"), "1 hour").alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if("_late").alias("n_late"),
            F.max("_behind").alias("max_behind_s"),
        )
    )


def distinct_authors_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct authors per hour (HyperLogLog++)."""
    posts = tables(spark, data_dir, "posts").select("ts", "author_id")
    d = approx.distinct_estimate(posts, [windows.floor_time(F.col("ts"), "1 hour").alias("window_start")], "author_id", rsd)
    return d.select("window_start", "n_rows", F.col("est").alias("est_authors"))


def top_hashtags(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` hashtags used by most English statuses each hour."""
    posts = filter_language(tables(spark, data_dir, "posts")).where(F.col("text").isNotNull())
    once = first_delivery(posts.select("post_id", "ts", "arrived_at", hashtags(F.col("text")).alias("tags")), "ts", "tags")
    tags = once.select(
        windows.floor_time(F.col("ts"), "1 hour").alias("window_start"), F.explode_outer("tags").alias("tag")
    ).where(F.col("tag").isNotNull())
    counts = tags.groupBy("window_start", "tag").agg(F.count(F.lit(1)).alias("n"))
    return _top_per_group(counts, "window_start", [F.col("n").desc(), F.col("tag")], k).select(
        "window_start", "rank", "tag", "n"
    )


def hashtag_heavy_hitters_approx(spark: SparkSession, data_dir: str, support: float = 0.01) -> DataFrame:
    """Daily hashtags used by at least ``support`` of the day's rows."""
    posts = tables(spark, data_dir, "posts").select("ts", "text").withColumn("day", utc_day(F.col("ts")))
    return approx.heavy_hitter_hashtags(posts, "day", support).select("day", "tag", "est_count", "n_rows")


# -- tracked term watch list ---------------------------------------------------


def _term_rows(spark, data_dir, columns) -> DataFrame:
    posts, tracked = tables(spark, data_dir, "posts", "tracked_terms")
    return T.match_terms(posts.select(*columns), T.normalize_terms(tracked))


def hourly_term_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly volume and mean score for every tracked term.

    Terms are matched before scoring, so posts that mention no term are
    never scored; a post counts once under each term it mentions.
    """
    rows = _term_rows(spark, data_dir, ["ts", "lang", "text"])
    s = scoring.sentiment_score(spread(rows), model(spark, data_dir))
    return s.groupBy(windows.floor_time(F.col("ts"), "1 hour").alias("window_start"), "term").agg(
        F.count(F.lit(1)).alias("n"), (windows.exact_sum(F.col("score")) / F.count(F.lit(1))).alias("mean_score")
    )


def term_mention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mentions, distinct statuses and distinct authors per term."""
    rows = _term_rows(spark, data_dir, ["post_id", "ts", "lang", "author_id", "text"])
    return rows.groupBy(utc_day(F.col("ts")).alias("day"), "term").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("post_id").alias("n_posts"),
        F.count_distinct("author_id").alias("n_authors"),
    )


def term_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, pairs of tracked terms mentioned by the same status.

    Pairs are formed inside one status from its matched terms, never across
    statuses.  A status counts as its first delivery has it.
    """
    rows = _term_rows(spark, data_dir, ["post_id", "ts", "arrived_at", "lang", "text"])
    # All terms of one delivery share its arrival, so the smallest key picks them.
    per_delivery = rows.groupBy("post_id", "arrived_at").agg(F.min("ts").alias("ts"), F.array_sort(F.collect_set("term")).alias("t"))
    posts = tables(spark, data_dir, "posts").groupBy("post_id").agg(F.min("arrived_at").alias("arrived_at"))
    m = per_delivery.join(posts, ["post_id", "arrived_at"]).select(utc_day(F.col("ts")).alias("day"), "t")
    firsts = F.when(F.size("t") >= 2, F.sequence(F.lit(1), F.size("t") - 1)).otherwise(F.array().cast("array<int>"))
    pairs = F.flatten(
        F.transform(
            firsts,
            lambda i: F.transform(
                F.slice("t", i + 1, F.size("t")), lambda b: F.struct(F.get("t", i - 1).alias("a"), b.alias("b"))
            ),
        )
    )
    return (
        m.select("day", F.explode_outer(pairs).alias("p"))
        .where(F.col("p").isNotNull())
        .groupBy("day", F.col("p.a").alias("term_a"), F.col("p.b").alias("term_b"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


# -- topics ---------------------------------------------------------------------


def _scores(spark, data_dir) -> DataFrame:
    return records.valid_scores(tables(spark, data_dir, "score_records"), keep=("timestamp",))


def window_sum(spark: SparkSession, data_dir: str, window: str = WINDOW, slide: str = SLIDE) -> DataFrame:
    """Sum of valid scores per event-time window."""
    return windows.window_sum(_scores(spark, data_dir), "timestamp", "score", window, slide)


def window_count(spark: SparkSession, data_dir: str, window: str = WINDOW, slide: str = SLIDE) -> DataFrame:
    """Number of valid scores per event-time window."""
    return windows.window_count(_scores(spark, data_dir), "timestamp", "score", window, slide)


def tumbling_mean(spark: SparkSession, data_dir: str, window: str = WINDOW) -> DataFrame:
    """Mean valid score per tumbling window."""
    return windows.tumbling_mean(_scores(spark, data_dir), "timestamp", "score", window).select(*MEANS)


def sliding_mean(spark: SparkSession, data_dir: str, window: str = "10 seconds", slide: str = "2 seconds") -> DataFrame:
    """Mean valid score per overlapping window."""
    return windows.sliding_mean(_scores(spark, data_dir), "timestamp", "score", window, slide).select(*MEANS)


def sampled_sliding_mean(spark: SparkSession, data_dir: str, window: str = "2 seconds", slide: str = "10 seconds") -> DataFrame:
    """Mean valid score over a short window sampled once per slide period."""
    return windows.sliding_mean(_scores(spark, data_dir), "timestamp", "score", window, slide).select(*MEANS)


def sentiment_timeline(spark: SparkSession, data_dir: str, window: str = WINDOW) -> DataFrame:
    """The (window end, mean) series of the tumbling means: stored as it is
    computed, and put in time order when it is read."""
    means = windows.tumbling_mean(_scores(spark, data_dir), "timestamp", "score", window)
    return stored(windows.sentiment_timeline(means), "timeline").orderBy("ts")


def chart_columns(spark: SparkSession, data_dir: str, columns: int = 900) -> DataFrame:
    """The whole timeline in as many columns as the chart is wide."""
    means = windows.tumbling_mean(_scores(spark, data_dir), "timestamp", "score", WINDOW)
    return series.chart_columns(stored(windows.sentiment_timeline(means), "timeline"), columns, WINDOW)


def daily_sentiment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly, daily and overall mean of valid scores in one table."""
    return series.rollup_means(_scores(spark, data_dir))


def empty_window_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of minutes without a valid score."""
    return series.empty_gaps(_scores(spark, data_dir), size="1 minute")


def sentiment_shift_alerts(spark: SparkSession, data_dir: str, threshold: float = 0.02) -> DataFrame:
    """Hours whose mean moves sharply from the previous hour with data."""
    return series.shift_alerts(_scores(spark, data_dir), threshold=threshold)


def ewma_sentiment(spark: SparkSession, data_dir: str, alpha: float = 0.2) -> DataFrame:
    """Exponentially smoothed minute means of valid scores."""
    means = windows.window_stats(_scores(spark, data_dir), "timestamp", "score", "1 minute")
    return series.ewma(means.select("window_start", "n", "mean"), alpha)


def score_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Daily distribution of valid scores in equal bins over [0, 1]."""
    s = _scores(spark, data_dir)
    b = F.least(F.floor(F.col("score") * bins), F.lit(bins - 1)).cast("int")
    counts = s.groupBy(utc_day(F.col("timestamp")).alias("day"), b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("day")))


def median_score_approx(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate hourly quartiles of valid scores."""
    s = _scores(spark, data_dir)
    q = approx.quantiles(s, [windows.floor_time(F.col("timestamp"), "1 hour").alias("window_start")], "score", accuracy=accuracy)
    return q.select("window_start", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"))


def read_topic_job(spark: SparkSession, data_dir: str, topic: str = "sentiment") -> DataFrame:
    """Every record of a topic from its landed records, bytes unchanged."""
    return read_topic(spark, topic, path=f"{data_dir.rstrip('/')}/score_records.parquet").select(
        "key", "value", "topic", "partition", "offset", "timestamp"
    )


def quarantined(df: DataFrame, name: str) -> DataFrame:
    """Write the rows of ``df`` that have a reason to the shared work folder."""
    df.where(F.col("reason").isNotNull()).write.parquet(new_run_dir(df.sparkSession, f"quarantine/{name}"))
    return df


def decode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded texts of the tweet topic; what cannot be decoded has a reason and
    is also written to a quarantine."""
    return quarantined(records.decode_records(tables(spark, data_dir, "tweet_records")), "tweet_records")


def parse_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the sentiment topic; what is no score has a reason and is also
    written to a quarantine."""
    return quarantined(records.parse_scores(tables(spark, data_dir, "score_records")), "score_records")


def reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected payloads per topic and reason."""
    tw, sc = tables(spark, data_dir, "tweet_records", "score_records")
    return records.reject_report(tw, sc)


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where records of both topics landed: rows, offsets, replays, holes."""
    tw, sc = tables(spark, data_dir, "tweet_records", "score_records")
    return records.delivery_report(tw.unionByName(sc))


def dedupe_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tweet topic with replayed copies removed."""
    tw = tables(spark, data_dir, "tweet_records")
    return records.dedupe_records(tw).select("topic", "partition", "offset", "key", "value", "timestamp")


def tweet_topic_window_mean(spark: SparkSession, data_dir: str, window: str = WINDOW) -> DataFrame:
    """Decode, score and average the landed tweet topic per window."""
    tw = tables(spark, data_dir, "tweet_records")
    texts = records.decode_records(tw).where(F.col("reason").isNull()).select("timestamp", "text")
    s = scoring.sentiment_score(spread(texts), model(spark, data_dir))
    return windows.tumbling_mean(s, "timestamp", "score", window).select(*MEANS)


def write_topic_job(spark: SparkSession, data_dir: str, topic: str = "tweet") -> DataFrame:
    """Post texts published as keyless UTF-8 messages on a topic, as its records
    folder has them afterwards."""
    posts = tables(spark, data_dir, "posts").where(F.col("text").isNotNull())
    folder = new_run_dir(spark, f"topics/{topic}")
    write_records(to_records(posts, topic, value="text"), path=folder)
    return read_topic(spark, topic, path=folder).select("key", "value", "topic")


# -- raw feed lines ---------------------------------------------------------------


def sorted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed lines by kind, parsed once.  The unusable ones go to a quarantine
    and the lines per outcome to a report, both in the shared work folder."""
    lines = stored(S.classify_lines(tables(spark, data_dir, "status_lines")), "status_lines")
    S.quarantine_status_lines(lines).write.parquet(new_run_dir(spark, "quarantine/status_lines"))
    S.line_counts(lines).write.parquet(new_run_dir(spark, "reports/status_lines"))
    return lines


def parse_status_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status rows of the raw feed lines."""
    return S.parse_status_lines(sorted_lines(spark, data_dir))


def quarantine_status_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusable raw feed lines with a reason."""
    return S.quarantine_status_lines(sorted_lines(spark, data_dir))


def merge_statuses_with_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current statuses: the feed lines merged into a statuses table, repeats as
    one and deleted statuses removed.  What the deletes did is a report in the
    shared work folder."""
    lines = stored(S.classify_lines(tables(spark, data_dir, "status_lines")), "status_lines")
    S.delete_report(lines).write.parquet(new_run_dir(spark, "reports/deletes"))
    return merge_status_lines(spark, new_run_dir(spark, "statuses"), "first", lines).drop("_written_by")
