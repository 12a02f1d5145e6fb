"""Quality scores of documents by naive Bayes support vectors.

Each n-gram that occurs in a document is an indicator, scaled by the log ratio
of its smoothed frequencies in good and poor documents.  A linear model with
hinge loss is fitted to the scaled indicators by dual coordinate descent.

The n-grams are words, and runs of word shapes.  A shape tells how a word is
written (letter case, digits, each other character) and whether it repeats the
word before, which shows markup, debris and repetition in any language.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.llm.samples import labelled_sample, term_counts, term_rows

LETTERS = re.compile(r"[^\W\d_]+")
DIGITS = re.compile(r"\d+")
SEEN_SHAPES = 200_000


def shape(word: str) -> str:
    """``Word`` is ``a``, ``WORD`` is ``A``, ``3.5%`` is ``0.0%``."""
    if word.isalpha():
        return "A" if len(word) > 1 and word.isupper() else "a"
    return DIGITS.sub("0", LETTERS.sub(lambda m: shape(m[0]), word))[:8]


class Terms:
    """The n-grams of a text, with remembered word shapes."""

    def __init__(self):
        self.shapes: dict[str, str] = {}

    def __call__(self, text: str) -> set[str]:
        words = text.split()
        if not words:
            return {"(empty)"}
        kinds = set(words)
        if len(self.shapes) > SEEN_SHAPES:
            self.shapes = {}
        self.shapes.update((w, shape(w)) for w in kinds if w not in self.shapes)
        shapes = ["=" if w == before else self.shapes[w] for w, before in zip(words, [None, *words])]
        runs = set(zip(shapes, shapes[1:], shapes[2:])) | set(zip(shapes, shapes[1:]))
        return kinds | {" ".join(r) for r in runs}


@dataclass(frozen=True)
class Model:
    weights: dict[str, float]
    bias: float

    def score(self, terms: set[str]) -> float:
        margin = self.bias + sum(self.weights[t] for t in terms & self.weights.keys())
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, 2 * margin))))


def log_count_ratios(counts: list[tuple[str, int, int]], smoothing: float = 1.0) -> np.ndarray:
    """How much likelier each term is in documents with label 1, as a log."""
    yes = np.array([c[1] for c in counts], float) + smoothing
    no = np.array([c[2] for c in counts], float) + smoothing
    return np.log(yes / yes.sum()) - np.log(no / no.sum())


def dual_coordinate_descent(
    rows: list[np.ndarray], values: np.ndarray, labels: np.ndarray, cost: float = 1.0, rounds: int = 20
) -> tuple[np.ndarray, float]:
    """Weights and bias with the least ``|w|^2 / 2 + cost * hinge loss``.

    ``rows`` has the features that each example shows and ``values`` what each
    feature counts.  One dual variable is solved exactly at a time, in random
    order, and the weights follow it; a round that changes little is the last.
    """
    weights, bias = np.zeros(len(values)), 0.0
    signs = np.where(labels == 1, 1.0, -1.0)
    norms = np.array([(values[r] ** 2).sum() + 1.0 for r in rows])
    dual = np.zeros(len(rows))
    rng = np.random.default_rng(0)
    for _ in range(rounds):
        most = 0.0
        for i in rng.permutation(len(rows)):
            r = rows[i]
            slope = signs[i] * (weights[r] @ values[r] + bias) - 1
            new = min(max(dual[i] - slope / norms[i], 0.0), cost)
            if new != dual[i]:
                step = (new - dual[i]) * signs[i]
                weights[r] += step * values[r]
                bias += step
                most = max(most, abs(new - dual[i]) * norms[i])
                dual[i] = new
        if most < 1e-2:
            break
    return weights, bias


def train(
    docs: DataFrame, labels: DataFrame, label: str = "quality", sample_rows: int = 10_000, max_terms: int = 50_000,
    min_docs: int = 5, cost: float = 1.0, id_col: str = "doc_id", text_col: str = "text",
) -> Model:
    """Fit the model to a sample of at most ``sample_rows`` documents that
    ``labels`` marks 1 (good) or 0 (poor).  Without labels of both kinds there
    is nothing to tell apart, and every document scores as the one label, or
    0.5 if there is none."""
    sample = labelled_sample(docs, labels, label, sample_rows, id_col, text_col)
    counts = term_counts(sample, Terms(), min_docs, max_terms)
    rows, marks = term_rows(sample, Terms(), {c[0]: i for i, c in enumerate(counts)})
    if len(set(marks.tolist())) < 2:
        return Model({}, 0.0 if not len(marks) else 1.0 if marks[0] else -1.0)
    ratios = log_count_ratios(counts)
    weights, bias = dual_coordinate_descent(rows, ratios, marks, cost)
    scaled = weights * ratios
    return Model({c[0]: float(w) for c, w in zip(counts, scaled) if w}, float(bias))


def scorer(spark: SparkSession, model: Model) -> Callable[[Column | str], Column]:
    """A function of a text column: its score from 0 to 1, higher for better
    texts.  Whole texts are scored, and a null text counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score_texts(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        terms = Terms()
        for part in parts:
            yield pd.Series([shared.value.score(terms(t or "")) for t in part], dtype=float)

    return score_texts


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score`` of every row.  Null and repeated ids are carried along,
    other columns are not read, and an empty table gives no rows."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), scorer(docs.sparkSession, model)(text_col).alias("score"))
