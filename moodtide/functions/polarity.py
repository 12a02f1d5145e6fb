"""Lexicon-and-rule sentiment of short texts, as native Spark expressions.

The model follows the rule-based method of Hutto and Gilbert (ICWSM 2014):
word valences from a lexicon, adjusted by five heuristics, summed and
squashed into a compound polarity in [-1, 1].

1. Tokens: split the text on white space; strip outer characters that are
   not letters or digits unless the lower-cased token is itself a lexicon
   entry (emoticons such as ``:)``); keep tokens of 2 or more characters.
2. Valence: the lexicon valence of the lower-cased token, 0 when absent or
   when the token is a modifier word.  Steps 3 to 5 touch non-zero valences.
3. Capitals: a token with letters and no lower-case letter, in a text that
   has a lower-case letter, moves ``CAPS_INCREMENT`` away from zero.
4. Look-back over the 3 previous tokens, nearest first: a booster or
   dampener adds ``amount * sign(v) * DEGREE_SCALES[k]``; a negator
   multiplies by its factor.
5. Contrast: valences before the first contrast word are scaled by
   ``BEFORE_CONTRAST``, those after it by ``AFTER_CONTRAST``.
6. Punctuation: a non-zero sum moves away from zero by ``EXCLAMATION_STEP``
   per ``!`` (at most ``EXCLAMATION_MAX``), plus ``QUESTION_STEP`` per ``?``
   for two or three of them, or ``QUESTION_MAX`` for more.
7. Compound: ``s / sqrt(s * s + NORMALIZATION)`` rounded half-even to 4
   places, 0 for a text without tokens.
8. Shares: positive, negative and neutral mass of the final valences, the
   punctuation amount going to the larger of the first two.

Everything is a stateless expression over one row, so scoring is a narrow
transformation: no shuffle, no Python worker, and it runs inside streaming
queries as is.  The lexicon and modifier words are shipped as literals
(see :mod:`moodtide.functions.inline`).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtide.functions.bitmap import word_filter
from moodtide.functions.inline import Lexicon, Modifiers
from moodtide.functions.text import HAS_LETTER, HAS_LOWER, WHITE_SPACE

# Constants of the scoring rules (the method's published defaults).
CAPS_INCREMENT = 0.733
DEGREE_SCALES = (1.0, 0.95, 0.9)
BEFORE_CONTRAST = 0.5
AFTER_CONTRAST = 1.5
EXCLAMATION_STEP = 0.292
EXCLAMATION_MAX = 4
QUESTION_STEP = 0.18
QUESTION_MAX = 0.96
NORMALIZATION = 15.0

STRIP_OUTER = r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$"
MIN_TOKEN_LENGTH = 2

# Working columns added while scoring; dropped by the public operators.
TOKENS = "_tokens"
LOWER = "_lower"
BASE = "_base"
FINAL = "_final"
PUNCT = "_punct"
RAW_SUM = "_raw_sum"
CONTRAST = "_contrast"
MASSES = "_masses"
RATIO = "_ratio"
KNOWN = "_known"
WORK_COLUMNS = (
    KNOWN,
    TOKENS, LOWER, BASE, "_v0", "_v1", "_v2", "_v3", CONTRAST, FINAL, PUNCT, RAW_SUM, MASSES, RATIO,
    "_neg_ratio", "_neu_ratio", "_pos_ratio",
)


# Valences are added with Neumaier's compensated summation (as Python's
# float ``sum`` does), so valences that cancel out give the same exact 0 or
# tiny residue as an exact sum rounded once, whatever the order of terms.
def exact_total(values: Column) -> Column:
    """Compensated sum of an array of doubles."""
    zero = F.struct(F.lit(0.0).alias("s"), F.lit(0.0).alias("c"))

    def step(acc: Column, x: Column) -> Column:
        s, c = acc["s"], acc["c"]
        t = s + x
        comp = F.when(F.abs(s) >= F.abs(x), (s - t) + x).otherwise((x - t) + s)
        return F.struct(t.alias("s"), (c + comp).alias("c"))

    return F.aggregate(values, zero, step, lambda acc: acc["s"] + acc["c"])


def round_half_even(x: Column, places: int) -> Column:
    """Round the binary value of ``x`` half-to-even at ``places`` decimals.

    Spark's ``round``/``bround`` round the shortest decimal form of a double;
    when that form ends exactly on a tie (``0.2625``) while the double itself
    lies just above or below it, they pick the wrong side.  Here the product
    ``x * 2 * 10**places`` is computed exactly as a sum of two doubles
    (Veltkamp split), which tells on which side of the tie ``x`` lies.
    """
    k2 = float(2 * 10**places)
    scale = float(10**places)
    p = x * F.lit(k2)
    m = F.rint(p)
    c = x * F.lit(134217729.0)
    hi = c - (c - x)
    lo = x - hi
    err = (hi * F.lit(k2) - p) + lo * F.lit(k2)
    d = (p - m) + err
    is_tie_zone = F.pmod(m, F.lit(2.0)) == 1.0
    up = (m + 1) / 2
    down = (m - 1) / 2
    even = F.when(F.pmod(up, F.lit(2.0)) == 0.0, up).otherwise(down)
    q = F.when(d > 0, up).when(d < 0, down).otherwise(even)
    return F.when(is_tie_zone, q / F.lit(scale)).otherwise(F.bround(x, places))


def _is_in(col: Column, values) -> Column:
    values = list(values)
    return col.isin(values) if values else F.lit(False)


def _map_literal(mapping: dict) -> Column:
    keys = sorted(mapping)
    return F.map_from_arrays(
        F.array(*[F.lit(k) for k in keys]).cast("array<string>"),
        F.array(*[F.lit(float(mapping[k])) for k in keys]).cast("array<double>"),
    )


class PolarityModel:
    """Scores a text column with a given lexicon and modifier words."""

    def __init__(self, lexicon: Lexicon, modifiers: Modifiers):
        self.lexicon = lexicon
        self.modifiers = modifiers
        self._lex_keys = lexicon.tokens
        self._degree_map = _map_literal(modifiers.degree) if modifiers.degree else None
        self._negator_map = _map_literal(modifiers.negators) if modifiers.negators else None

    @classmethod
    def from_tables(cls, lexicon: DataFrame, modifiers: DataFrame) -> "PolarityModel":
        return cls(Lexicon.from_table(lexicon), Modifiers.from_table(modifiers))

    @cached_property
    def _lex_map(self) -> Column:
        return _map_literal(self.lexicon.valences)

    # -- the lexicon -----------------------------------------------------
    def is_known(self, word: Column) -> Column:
        """Whether a lower-cased word is a lexicon entry."""
        return _is_in(word, self._lex_keys)

    def lexicon_valence(self, word: Column) -> Column:
        return F.try_element_at(self._lex_map, word)

    # -- step 1 ----------------------------------------------------------
    def tokens(self, text: Column) -> Column:
        """Scoring tokens of ``text`` in their original case."""
        raw = F.filter(F.split(text, WHITE_SPACE), lambda x: x != "")
        stripped = F.transform(
            raw,
            lambda x: F.when(self.is_known(F.lower(x)), x).otherwise(
                F.regexp_replace(x, STRIP_OUTER, "")
            ),
        )
        return F.filter(stripped, lambda x: F.length(x) >= MIN_TOKEN_LENGTH)

    # -- step 2 ----------------------------------------------------------
    def base_valence(self, lower_token: Column) -> Column:
        return (
            F.when(_is_in(lower_token, self.modifiers.words), F.lit(0.0))
            .when(self.is_known(lower_token), self.lexicon_valence(lower_token))
            .otherwise(F.lit(0.0))
        )

    def _look_back(self, v: Column, word: Column, scale: float) -> Column:
        expr = F.when(v == 0, v)
        if self._degree_map is not None:
            expr = expr.when(
                _is_in(word, self.modifiers.degree),
                v + F.try_element_at(self._degree_map, word) * F.signum(v) * F.lit(scale),
            )
        if self._negator_map is not None:
            expr = expr.when(_is_in(word, self.modifiers.negators), v * F.try_element_at(self._negator_map, word))
        return expr.otherwise(v)

    def _look_back_step(self, k: int, scale: float):
        def step(v: Column, i: Column) -> Column:
            return self._look_back(v, F.get(F.col(LOWER), i - k), scale)

        return step

    def with_valences(self, df: DataFrame, text: str = "text") -> DataFrame:
        """Add the token array and the per-token valences before and after
        rules 3 to 5, plus the punctuation amount and the raw sum."""
        text_col = F.col(text)
        df = df.withColumn(TOKENS, self.tokens(text_col))
        df = df.withColumn(LOWER, F.transform(F.col(TOKENS), F.lower))
        df = df.withColumn(BASE, F.transform(F.col(LOWER), self.base_valence))
        has_lower = text_col.rlike(HAS_LOWER)
        df = df.withColumn(
            "_v0",
            F.transform(
                F.col(BASE),
                lambda v, i: F.when(
                    (v != 0)
                    & has_lower
                    & F.get(F.col(TOKENS), i).rlike(HAS_LETTER)
                    & ~F.get(F.col(TOKENS), i).rlike(HAS_LOWER),
                    v + F.signum(v) * F.lit(CAPS_INCREMENT),
                ).otherwise(v),
            ),
        )
        prev = "_v0"
        for k, scale in enumerate(DEGREE_SCALES, start=1):
            name = f"_v{k}"
            df = df.withColumn(name, F.transform(F.col(prev), self._look_back_step(k, scale)))
            prev = name
        if self.modifiers.contrast:
            df = df.withColumn(
                CONTRAST,
                F.array_position(F.transform(F.col(LOWER), lambda t: _is_in(t, self.modifiers.contrast)), True),
            )
            first = F.col(CONTRAST)
            final = F.transform(
                F.col(prev),
                lambda v, i: F.when(first == 0, v)
                .when(i < first - 1, v * F.lit(BEFORE_CONTRAST))
                .when(i > first - 1, v * F.lit(AFTER_CONTRAST))
                .otherwise(v),
            )
        else:
            final = F.col(prev)
        df = df.withColumn(FINAL, final)
        bangs = F.least(F.length(text_col) - F.length(F.translate(text_col, "!", "")), F.lit(EXCLAMATION_MAX))
        questions = F.length(text_col) - F.length(F.translate(text_col, "?", ""))
        punct = bangs * F.lit(EXCLAMATION_STEP) + (
            F.when(questions > 3, F.lit(QUESTION_MAX))
            .when(questions >= 2, questions * F.lit(QUESTION_STEP))
            .otherwise(F.lit(0.0))
        )
        df = df.withColumn(PUNCT, punct)
        df = df.withColumn(RAW_SUM, exact_total(F.col(FINAL)))
        return df

    # -- steps 6 to 8 ----------------------------------------------------
    @staticmethod
    def compound_ratio() -> Column:
        s0, p = F.col(RAW_SUM), F.col(PUNCT)
        s = F.when(s0 > 0, s0 + p).when(s0 < 0, s0 - p).otherwise(s0)
        return s / F.sqrt(s * s + F.lit(NORMALIZATION))

    @staticmethod
    def compound_from_columns() -> Column:
        return F.when(F.size(F.col(TOKENS)) == 0, F.lit(0.0)).otherwise(round_half_even(F.col(RATIO), 4))

    @staticmethod
    def masses_from_columns() -> Column:
        v = F.col(FINAL)
        return F.struct(
            exact_total(F.transform(F.filter(v, lambda x: x > 0), lambda x: x + 1)).alias("p"),
            exact_total(F.transform(F.filter(v, lambda x: x < 0), lambda x: F.lit(1.0) - x)).alias("n"),
            F.size(F.filter(v, lambda x: x == 0)).cast("double").alias("u"),
        )

    @staticmethod
    def share_ratios() -> dict:
        masses = F.col(MASSES)
        pos, neg, neu = masses["p"], masses["n"], masses["u"]
        amount = F.when(F.col(RAW_SUM) == 0, F.lit(0.0)).otherwise(F.col(PUNCT))
        pos2 = F.when(pos > neg, pos + amount).otherwise(pos)
        neg2 = F.when(neg > pos, neg + amount).otherwise(neg)
        total = pos2 + neg2 + neu
        return {"neg": F.try_divide(neg2, total), "neu": F.try_divide(neu, total), "pos": F.try_divide(pos2, total)}

    @staticmethod
    def shares_from_columns() -> dict:
        empty = F.size(F.col(TOKENS)) == 0
        return {
            k: F.when(empty, F.lit(0.0)).otherwise(round_half_even(F.col(f"_{k}_ratio"), 3)) for k in ("neg", "neu", "pos")
        }

    def score(self, df: DataFrame, text: str = "text", shares: bool = False, words: bool = False) -> DataFrame:
        """Add ``compound`` (null for null text) and, if asked, ``neg``,
        ``neu`` and ``pos`` shares and the lower-cased tokens as ``words``;
        working columns are dropped."""
        scored = self.with_valences(df, text)
        null_text = F.col(text).isNull()
        # The unrounded ratios get their own columns so that rounding, which
        # reads its input several times, does not repeat the work behind it.
        scored = scored.withColumn(RATIO, self.compound_ratio())
        scored = scored.withColumn(
            "compound", F.when(null_text, F.lit(None).cast("double")).otherwise(self.compound_from_columns())
        )
        if shares:
            scored = scored.withColumn(MASSES, self.masses_from_columns())
            for name, ratio in self.share_ratios().items():
                scored = scored.withColumn(f"_{name}_ratio", ratio)
            sh = self.shares_from_columns()
            for name in ("neg", "neu", "pos"):
                scored = scored.withColumn(name, F.when(null_text, F.lit(None).cast("double")).otherwise(sh[name]))
        if words:
            scored = scored.withColumn("words", F.col(LOWER))
        return scored.drop(*WORK_COLUMNS)


class StoredLexiconModel(PolarityModel):
    """The same scores with a lexicon of any size, which stays a table.

    The words of each distinct text are joined to the lexicon, and what is found
    comes back to the text as a map from word to valence; the rules then apply as
    ever.  Only words that may be in the lexicon are shuffled.  Streams score
    their batches with it (``foreachBatch``).
    """

    def __init__(self, lexicon: DataFrame, modifiers: Modifiers):
        super().__init__(Lexicon({}), modifiers)
        entries = lexicon.where(F.col("token").isNotNull()).groupBy(F.col("token").alias("_word"))
        self.entries = entries.agg(F.max(F.coalesce("valence", F.lit(0.0))).alias("_valence"))
        self.may_be_known = word_filter(lexicon, "token")

    @classmethod
    def from_tables(cls, lexicon: DataFrame, modifiers: DataFrame) -> "StoredLexiconModel":
        return cls(lexicon, Modifiers.from_table(modifiers))

    def is_known(self, word: Column) -> Column:
        return F.coalesce(F.map_contains_key(KNOWN, word), F.lit(False))

    def lexicon_valence(self, word: Column) -> Column:
        return F.try_element_at(F.col(KNOWN), word)

    def with_known_words(self, df: DataFrame, text: str) -> DataFrame:
        """Add the lexicon entries among the words of ``text``, as a map."""
        # Two hashes identify a text, so that it isn't shuffled with its words.
        key = [F.xxhash64(text).alias("_text1"), F.xxhash64(F.lit(1), text).alias("_text2")]
        pieces = F.filter(F.split(text, WHITE_SPACE), lambda x: x != "")
        written = F.transform(pieces, F.lower)
        stripped = F.transform(pieces, lambda x: F.lower(F.regexp_replace(x, STRIP_OUTER, "")))
        words = F.filter(F.array_distinct(F.concat(written, stripped)), self.may_be_known)
        found = df.where(F.col(text).isNotNull()).select(*key, F.explode(words).alias("_word")).distinct().join(self.entries, "_word")
        found = found.groupBy("_text1", "_text2").agg(F.map_from_entries(F.collect_list(F.struct("_word", "_valence"))).alias(KNOWN))
        return df.select("*", *key).join(found, ["_text1", "_text2"], "left").drop("_text1", "_text2")

    def with_valences(self, df: DataFrame, text: str = "text") -> DataFrame:
        return super().with_valences(self.with_known_words(df, text), text)


def rescale(compound: Column) -> Column:
    """Compound polarity in [-1, 1] to a score in [0, 1]; neutral is 0.5."""
    return (compound + F.lit(1.0)) / F.lit(2.0)
