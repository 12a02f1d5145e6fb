"""Selecting posts: language tag, tracked terms, text projection."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.config import DEFAULT_LANGUAGES, DEFAULT_TERMS
from moodtide.functions.text import mentions_any


def filter_language(posts: DataFrame, languages: Iterable[str] = DEFAULT_LANGUAGES) -> DataFrame:
    """Keep rows whose ``lang`` equals one of ``languages`` exactly.

    The feed supplies the tag; nothing detects language.  Case and form
    matter (``EN`` and ``en-gb`` are not ``en``) and null never matches.
    The equality reaches the Parquet scan as a pushed filter.
    """
    languages = list(languages)
    if len(languages) == 1:
        return posts.where(F.col("lang") == languages[0])
    return posts.where(F.col("lang").isin(languages))


def track_terms(posts: DataFrame, terms: Iterable[str] = DEFAULT_TERMS, text: str = "text") -> DataFrame:
    """Keep rows whose text mentions at least one tracked term.

    Tokens are the maximal runs of letters, digits and ``_`` of the
    lower-cased text with an optional leading ``#`` or ``@``.  A bare word
    matches itself and its ``#``/``@`` forms; a ``#word`` or ``@word`` only
    itself; words of one term must all match, in any order; terms are ORed.
    Rows are returned unchanged, repeated deliveries included.
    """
    return posts.where(mentions_any(F.col(text), list(terms)))


def project_text(posts: DataFrame, keep: Iterable[str] = ("post_id", "ts"), text: str = "text") -> DataFrame:
    """Reduce each status to its text (plus ``keep`` columns), unchanged."""
    return posts.select(*keep, text)


def select_posts(
    posts: DataFrame,
    languages: Iterable[str] = DEFAULT_LANGUAGES,
    terms: Iterable[str] = DEFAULT_TERMS,
) -> DataFrame:
    """The service's selection: listed language and a tracked term."""
    return track_terms(filter_language(posts, languages), terms)
