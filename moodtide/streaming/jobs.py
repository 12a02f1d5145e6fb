"""The service's stages as streaming transformations and queries.

Stage transformations take a streaming DataFrame and return one; the caller
attaches a sink and a checkpoint.  The same operators
as in the batch jobs are used, so a stream and a batch over the same rows
give the same answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.config import DEFAULT_LANGUAGES, DEFAULT_TERMS, SENTIMENT_TOPIC, TWEET_TOPIC
from moodtide.functions.payloads import decode_reason, decode_utf8, plain_decimal, score_columns
from moodtide.functions.polarity import PolarityModel
from moodtide.operators import scoring
from moodtide.operators.filters import select_posts
from moodtide.operators.terms import match_terms
from moodtide.operators.windows import exact_sum
from moodtide.sources.topics import to_records

MEANS = ("window_start", "window_end", "n", "score_sum", "mean")


def ingest(posts: DataFrame, terms=DEFAULT_TERMS, languages=DEFAULT_LANGUAGES, topic: str = TWEET_TOPIC) -> DataFrame:
    """Stage 1: kept post texts as keyless UTF-8 messages.

    The record ``timestamp`` carries the post's event time, so a stage
    reading the landed topic can window on event time.
    """
    kept = select_posts(posts, languages, terms).select("text", F.col("ts").alias("timestamp"))
    return to_records(kept, topic, value="text")


def score_records(records: DataFrame, model: PolarityModel, topic: str = SENTIMENT_TOPIC) -> DataFrame:
    """Stage 2: one score message per decodable text record.

    The score is written as a plain decimal with at most 5 places (its
    exact value: the compound has 4 places).  Undecodable records give no
    row here; :func:`rejected_records` is their side output.
    """
    texts = records.select(
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
        "timestamp",
        decode_utf8(F.col("value")).alias("text"),
    ).where(F.col("text").isNotNull())
    scored = scoring.sentiment_score(texts, model)
    return scored.select(
        "src_partition",
        "src_offset",
        "score",
        F.lit(None).cast("binary").alias("key"),
        F.encode(plain_decimal(F.col("score"), 5), "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
        "timestamp",
    )


def rejected_records(records: DataFrame) -> DataFrame:
    """Records that cannot be decoded, with position and reason."""
    return records.select(
        "partition", "offset", "timestamp", "value", decode_reason(F.col("value")).alias("reason")
    ).where(F.col("reason").isNotNull())


def valid_score_rows(records: DataFrame, time: str = "timestamp") -> DataFrame:
    score, reason = score_columns(F.col("value"))
    return records.select(F.col(time).alias("timestamp"), score.alias("score"))


def window_means(scores: DataFrame, window: str = "2 seconds", slide: str | None = None, watermark: str | None = "10 minutes") -> DataFrame:
    """Stage 3: mean score per event-time window with a watermark.

    ``scores`` has ``timestamp`` and ``score`` (null for rejected payloads,
    which the aggregate skips rather than a filter, so the watermark sees
    every row).  State holds one (count, sum) per open window; append mode
    emits each window once, after the watermark passes its end.  Without a
    watermark no row is ever late, and windows stay open (update mode).
    """
    s = scores.withWatermark("timestamp", watermark) if watermark else scores
    w = F.window("timestamp", window, slide) if slide else F.window("timestamp", window)
    return (
        s.groupBy(w.alias("w"))
        .agg(F.count("score").alias("n"), exact_sum(F.col("score")).alias("score_sum"))
        .where(F.col("n") > 0)
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "n",
            "score_sum",
            (F.col("score_sum") / F.col("n")).alias("mean"),
        )
    )


def scored_posts(posts: DataFrame, model: PolarityModel, terms=DEFAULT_TERMS, languages=DEFAULT_LANGUAGES, time: str = "ts") -> DataFrame:
    """Kept posts with their score, timed by ``time``."""
    kept = select_posts(posts, languages, terms).select(F.col(time).alias("timestamp"), "text")
    return scoring.sentiment_score(kept, model).select("timestamp", "score")


def term_counts(posts: DataFrame, terms: DataFrame, size: str = "1 hour", watermark: str | None = "12 hours") -> DataFrame:
    """Mentions per tracked term per event-time window.  ``watermark`` is None
    for posts that have one already."""
    posts = posts.withWatermark("ts", watermark) if watermark else posts
    rows = match_terms(posts.select("ts", "lang", "text"), terms)
    return rows.groupBy(F.window("ts", size).alias("w"), "term").agg(F.count(F.lit(1)).alias("n")).select(
        F.col("w.start").alias("window_start"), "term", "n"
    )


def earliest_arrivals(posts: DataFrame) -> DataFrame:
    """``post_id, arrived_at``: when each status came first.

    A delivery can come at any time, so ids are never forgotten (update mode); but
    an id and a time are all that is remembered of a status.
    """
    # As a struct the time is never null, so a status without one is kept too.
    arrival = F.struct(F.col("arrived_at").isNull(), "arrived_at")
    return posts.groupBy("post_id").agg(F.min(arrival).alias("first")).select("post_id", "first.arrived_at")


def timeline_rows(means: DataFrame) -> DataFrame:
    return means.select(F.col("window_end").alias("ts"), F.col("mean").alias("sentiment"), "n")
