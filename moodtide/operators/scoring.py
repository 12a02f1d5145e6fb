"""Sentiment operators over a text column (see :mod:`moodtide.functions.polarity`)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.functions import polarity as P
from moodtide.functions.polarity import PolarityModel, rescale


def polarity_scores(df: DataFrame, model: PolarityModel, text: str = "text", shares: bool = False, words: bool = False) -> DataFrame:
    """Add ``compound`` (and ``neg``, ``neu``, ``pos`` when ``shares``, and the
    lower-cased tokens when ``words``)."""
    return model.score(df, text=text, shares=shares, words=words)


def sentiment_score(df: DataFrame, model: PolarityModel, text: str = "text") -> DataFrame:
    """Add ``compound`` and ``score = (compound + 1) / 2`` in [0, 1].

    Neutral text (no lexicon words, or an empty text) scores exactly 0.5 and
    is counted like any other; a null text gets a null score.
    """
    return polarity_scores(df, model, text).withColumn("score", rescale(F.col("compound")))


def token_valences(df: DataFrame, model: PolarityModel, text: str = "text", keep=("post_id",)) -> DataFrame:
    """One row per scoring token: position, token, lexicon valence (``base``)
    and valence after the capitals, look-back and contrast rules (``final``).

    The ``final`` values of a text add up to its sum before punctuation.
    """
    scored = model.with_valences(df.where(F.col(text).isNotNull()), text)
    zipped = F.arrays_zip(F.col(P.TOKENS).alias("token"), F.col(P.BASE).alias("base"), F.col(P.FINAL).alias("final"))
    # posexplode_outer and a null test after it keep Spark from inferring a
    # size filter on the array, which it would push below the projection and
    # so run the scoring twice.
    exploded = scored.select(*keep, F.posexplode_outer(zipped).alias("position", "t")).where(F.col("t").isNotNull())
    return exploded.select(
        *keep,
        F.col("position").cast("int").alias("position"),
        F.col("t.token").alias("token"),
        F.col("t.base").alias("base"),
        F.col("t.final").alias("final"),
    )


def lexicon_hits(df: DataFrame, model: PolarityModel, text: str = "text", keep=("post_id",)) -> DataFrame:
    """Explode each text into its lower-cased scoring tokens, with a flag
    for tokens that are lexicon entries."""
    toks = df.where(F.col(text).isNotNull()).withColumn(P.TOKENS, model.tokens(F.col(text)))
    exploded = toks.select(*keep, F.explode_outer(F.transform(F.col(P.TOKENS), F.lower)).alias("token"))
    return exploded.where(F.col("token").isNotNull()).withColumn("known", F.col("token").isin(model.lexicon.tokens))
