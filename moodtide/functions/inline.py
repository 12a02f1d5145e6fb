"""Small lookup tables shipped inside the query plan.

The lexicon, the modifier words and the tracking list are lookup tables
of bounded size.  They are read once, with their size checked, and turned
into literals, so scoring and term matching stay narrow (no shuffle, no join)
and work unchanged on streams.  A table above the limit is refused instead of
being pulled whole to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from moodtide.config import MAX_INLINE_ROWS


def bounded_rows(df: DataFrame, what: str, limit: int = MAX_INLINE_ROWS) -> list:
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(
            f"{what} has more than {limit} rows; it is too large to ship inside the plan"
        )
    return rows


@dataclass(frozen=True)
class Lexicon:
    """Token -> valence, with tokens stored lower-case as in the table."""

    valences: dict

    @classmethod
    def from_table(cls, lexicon: DataFrame, limit: int = MAX_INLINE_ROWS) -> "Lexicon":
        rows = bounded_rows(lexicon.select("token", "valence").where("token IS NOT NULL"), "lexicon", limit)
        return cls({r["token"]: float(r["valence"]) if r["valence"] is not None else 0.0 for r in rows})

    @property
    def tokens(self) -> list[str]:
        return sorted(self.valences)


@dataclass(frozen=True)
class Modifiers:
    """Scoring rule words by kind: boosters and dampeners with their amount,
    negators with their factor, and contrast words."""

    degree: dict
    negators: dict
    contrast: tuple

    @classmethod
    def from_table(cls, modifiers: DataFrame, limit: int = MAX_INLINE_ROWS) -> "Modifiers":
        rows = bounded_rows(modifiers.select("word", "kind", "amount"), "modifiers", limit)
        degree, negators, contrast = {}, {}, []
        for r in rows:
            word, kind = r["word"], r["kind"]
            if word is None or kind is None:
                continue
            word = word.lower()
            if kind in ("booster", "dampener"):
                degree[word] = float(r["amount"])
            elif kind == "negator":
                negators[word] = float(r["amount"])
            elif kind == "contrast":
                contrast.append(word)
        return cls(degree, negators, tuple(sorted(contrast)))

    @property
    def words(self) -> list[str]:
        return sorted(set(self.degree) | set(self.negators) | set(self.contrast))
