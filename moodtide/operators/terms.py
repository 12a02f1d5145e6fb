"""A watch list of tracked terms, and matching posts against it.

The list is entered by users, so it is cleaned first: trimmed, inner white
space folded, lower-cased, empty terms dropped and duplicates merged, with
the union of their languages (null meaning any language).  Posts are matched by
a join on words, so the cost does not grow with the number of terms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtide.functions.bitmap import word_filter
from moodtide.functions.text import mention_tokens

UNICODE_SPACE = r"[\p{IsWhite_Space}]+"


def normalize_terms(tracked_terms: DataFrame) -> DataFrame:
    """One row per distinct cleaned term: ``term, term_ids, languages``."""
    cleaned = F.lower(F.regexp_replace(F.regexp_replace(F.col("term"), UNICODE_SPACE, " "), r"^ | $", ""))
    t = tracked_terms.withColumn("term", cleaned).where(F.col("term") != "")
    return t.groupBy("term").agg(
        F.array_sort(F.collect_list("term_id")).alias("term_ids"),
        F.when(
            F.max(F.col("languages").isNull().cast("int")) == 1,
            F.lit(None).cast("array<string>"),
        )
        .otherwise(F.array_sort(F.array_distinct(F.flatten(F.collect_list("languages")))))
        .alias("languages"),
    )


def match_terms(posts: DataFrame, terms: DataFrame, text: str = "text") -> DataFrame:
    """One row per post row and term that it mentions, with column ``term``.

    ``terms`` is a cleaned list (see :func:`normalize_terms`) of any length.  Each
    distinct word of a post is joined to the terms that begin with it, and the
    whole term is then tested on that row: all its words must match, in any order,
    and its languages must be null (any) or contain ``lang`` exactly.  A bare word
    also matches its ``#`` and ``@`` forms.  Words that no term begins with are
    left out before the join, nearly all of them.
    """
    words = F.split("term", " ")
    terms = terms.select("term", F.col("languages").alias("_languages"), words.alias("_words"), bare(words[0]).alias("_word"))
    may_match = word_filter(terms, "_word")
    tokens = F.col("_tokens")
    rows = posts.withColumn("_tokens", mention_tokens(F.col(text)))
    rows = rows.withColumn("_word", F.explode_outer(F.filter(F.array_distinct(F.transform(tokens, bare)), may_match)))
    # A word that is a term's own must not lose its mark on the way.
    whole = F.forall(
        "_words",
        lambda w: F.when(w.rlike("^[#@]"), F.array_contains(tokens, w)).otherwise(
            F.arrays_overlap(tokens, F.array(w, F.concat(F.lit("#"), w), F.concat(F.lit("@"), w)))
        ),
    )
    spoken = F.col("_languages").isNull() | F.coalesce(F.array_contains("_languages", F.col("lang")), F.lit(False))
    return rows.join(terms, "_word").where(spoken & whole).drop("_word", "_tokens", "_words", "_languages")


def bare(word: Column) -> Column:
    """A word without the mark of a hashtag or mention."""
    return F.regexp_replace(word, "^[#@]", "")
