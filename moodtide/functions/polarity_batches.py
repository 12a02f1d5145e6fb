"""The scoring rules over whole batches of texts.

The scores are those of :mod:`moodtide.functions.polarity`.  There, expressions
visit every token for every rule; here each different word of a batch is looked
up once, and a rule is a few array operations over all tokens.  This suits jobs
that score whole tables; it needs Python workers, which streams do without.
"""

from __future__ import annotations

import re
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtide.functions import polarity as P
from moodtide.functions.inline import Modifiers

# Python's \W and _ are all characters that are neither letters nor digits.
STRIP_OUTER = re.compile(r"^[\W_]+|[\W_]+\Z")


def exact_totals(values: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """The sum of the values of each text, as :func:`polarity.exact_total` adds them."""
    values, text = values[values != 0], text[values != 0]
    sizes = np.bincount(text, minlength=n)
    starts = np.cumsum(sizes) - sizes
    longest_first = np.argsort(-sizes, kind="stable")
    s, c = np.zeros(n), np.zeros(n)
    for k in range(sizes.max(initial=0)):
        longest_first = longest_first[: np.count_nonzero(sizes[longest_first] > k)]
        x, old = values[starts[longest_first] + k], s[longest_first]
        t = old + x
        c[longest_first] += np.where(np.abs(old) >= np.abs(x), (old - t) + x, (x - t) + old)
        s[longest_first] = t
    return s + c


def batch_scores(texts: pa.Array, lexicon: dict, modifiers: Modifiers) -> tuple[pa.Array, pa.Array]:
    """The compound of each text before it is rounded, and the lower-cased tokens."""
    texts, n = pc.fill_null(texts, ""), len(texts)
    split = pc.utf8_split_whitespace(texts)
    pieces = split.flatten().dictionary_encode()
    number, text = pieces.indices.to_numpy(), pc.list_parent_indices(split).to_numpy()
    tokens = [p if p.lower() in lexicon else STRIP_OUTER.sub("", p) for p in pieces.dictionary.to_pylist()]
    words = [t.lower() for t in tokens]
    lower = np.array([any(category(c) == "Ll" for c in t) for t in tokens], bool)
    capitals = ~lower & np.array([any(map(str.isalpha, t)) for t in tokens], bool)
    has_lower = np.bincount(text[lower[number]], minlength=n) > 0
    keep = np.array([len(t) >= P.MIN_TOKEN_LENGTH for t in tokens], bool)[number]
    number, text = number[keep], text[keep]

    ruled = set(modifiers.words)
    v = np.array([0.0 if w in ruled else lexicon.get(w, 0.0) for w in words], float)[number]
    v += np.where(capitals[number] & has_lower[text], np.sign(v) * P.CAPS_INCREMENT, 0.0)
    amount = np.array([modifiers.degree.get(w, 0.0) for w in words], float)[number]
    factor = np.array([1.0 if w in modifiers.degree else modifiers.negators.get(w, 1.0) for w in words], float)[number]
    for k, scale in enumerate(P.DEGREE_SCALES, start=1):
        near = text[k:] == text[:-k]
        v[k:] += np.where(near, amount[:-k] * np.sign(v[k:]) * scale, 0.0)
        v[k:] *= np.where(near, factor[:-k], 1.0)
    contrast = np.flatnonzero(np.array([w in modifiers.contrast for w in words], bool)[number])
    turned, first = np.unique(text[contrast], return_index=True)
    turn = np.full(n, -1)
    turn[turned] = contrast[first]
    turn, place = turn[text], np.arange(len(text))
    v *= np.select([(turn < 0) | (place == turn), place < turn], [1.0, P.BEFORE_CONTRAST], P.AFTER_CONTRAST)

    bangs = np.minimum(pc.count_substring(texts, "!").to_numpy(), P.EXCLAMATION_MAX)
    questions = pc.count_substring(texts, "?").to_numpy()
    punctuation = bangs * P.EXCLAMATION_STEP + np.select([questions > 3, questions >= 2], [P.QUESTION_MAX, questions * P.QUESTION_STEP], 0.0)
    s = exact_totals(v, text, n)
    s += np.sign(s) * punctuation
    ends = np.cumsum(np.bincount(text, minlength=n))
    own = pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(words, pa.string()).take(pa.array(number)))
    return pa.array(s / np.sqrt(s * s + P.NORMALIZATION)), own


class BatchPolarityModel(P.PolarityModel):
    """The same scores as its parent's, for whole tables and with less work."""

    def score(self, df: DataFrame, text: str = "text", shares: bool = False, words: bool = False) -> DataFrame:
        if shares:  # these need the valence of every token
            return super().score(df, text, shares, words)
        lexicon, modifiers = self.lexicon.valences, self.modifiers

        fields = {"ratio": "double", "words": "array<string>"} if words else {"ratio": "double"}

        @F.arrow_udf(f"struct<{', '.join(f'{k}: {v}' for k, v in fields.items())}>")
        def scores(texts: pa.Array) -> pa.Array:
            return pa.StructArray.from_arrays(batch_scores(texts, lexicon, modifiers)[: len(fields)], list(fields))

        scored = df.withColumn(P.RATIO, scores(F.col(text)))
        there = F.col(text).isNotNull()
        if words:
            scored = scored.withColumn("words", F.when(there, F.col(P.RATIO)["words"]))
        scored = scored.withColumn(P.RATIO, F.col(P.RATIO)["ratio"])
        return scored.withColumn("compound", F.when(there, P.round_half_even(F.col(P.RATIO), 4))).drop(P.RATIO)


def count_words(words: Column, counted: list[str]) -> Column:
    """How many entries of an array of words are in ``counted``, repeats included."""

    @F.arrow_udf("long")
    def count(arrays: pa.Array) -> pa.Array:
        found = pc.is_in(arrays.flatten(), value_set=pa.array(counted, arrays.type.value_type))
        return pa.array(np.bincount(pc.list_parent_indices(arrays).filter(found), minlength=len(arrays)))

    return count(words)
