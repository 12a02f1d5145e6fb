"""Tokens of post texts, as native Spark expressions.

Two tokenizations are used:

* *mention tokens* decide whether a post mentions a tracked term: the maximal
  runs of Unicode letters, digits and ``_`` in the lower-cased text, each
  with one optional leading ``#`` or ``@``;
* *scoring tokens* feed the sentiment model: the text split on white space,
  with outer punctuation stripped (see :mod:`moodtide.functions.polarity`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MENTION_TOKEN = r"[#@]?[\p{L}\p{N}_]+"
# Unicode white space plus the ASCII separators U+001C..U+001F, the set that
# Python's ``str.split()`` splits on.
WHITE_SPACE = r"[\p{IsWhite_Space}\x{1c}-\x{1f}]+"
HAS_LETTER = r"\p{L}"
HAS_LOWER = r"\p{Ll}"


def mention_tokens(text: Column) -> Column:
    """Array of mention tokens of ``text`` (lower-cased); null for null text."""
    return F.regexp_extract_all(F.lower(text), F.lit(MENTION_TOKEN), 0)


def hashtags(text: Column) -> Column:
    """Distinct hashtags (tokens starting with ``#``) of ``text``, lower-cased."""
    return F.array_distinct(F.filter(mention_tokens(text), lambda t: t.startswith("#")))


def normalize_term(term: str | None) -> str:
    """Trim a user-entered term, fold inner white space and lower-case it."""
    if term is None:
        return ""
    return " ".join(term.split()).lower()


def term_words(term: str) -> list[str]:
    return normalize_term(term).split(" ") if normalize_term(term) else []


def _word_matches(tokens: Column, word: str) -> Column:
    if word.startswith("#") or word.startswith("@"):
        return F.array_contains(tokens, word)
    return F.arrays_overlap(tokens, F.array(F.lit(word), F.lit("#" + word), F.lit("@" + word)))


def term_match(tokens: Column, term: str) -> Column:
    """True when every word of ``term`` matches a token, in any order.

    A bare word matches itself and its ``#`` and ``@`` forms; a word written
    with ``#`` or ``@`` matches only that exact token.  An empty term matches
    nothing.
    """
    words = term_words(term)
    if not words:
        return F.lit(False)
    cond = None
    for word in words:
        c = _word_matches(tokens, word)
        cond = c if cond is None else cond & c
    return cond


def mentions_any(text: Column, terms) -> Column:
    """True when ``text`` is not null and mentions at least one of ``terms``.

    A cheap substring test on the lower-cased text runs first, so the token
    regex is only evaluated for texts that can match at all.
    """
    lowered = F.lower(text)
    tokens = mention_tokens(text)
    cond = F.lit(False)
    for term in terms:
        words = term_words(term)
        if not words:
            continue
        prefilter = None
        for word in words:
            c = lowered.contains(word)
            prefilter = c if prefilter is None else prefilter & c
        cond = cond | (prefilter & term_match(tokens, term))
    return text.isNotNull() & F.coalesce(cond, F.lit(False))
