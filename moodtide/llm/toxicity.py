"""Toxicity scores by weak supervision.

Many voters look at a document.  A lexicon voter fires on a word, a pattern
voter on any word with a given beginning; both vote "toxic" or abstain.  One
more voter says "clean" when no other fires.  A generative label model
estimates how often each voter is right and which voters fire together, from
the votes alone, and turns the votes on a document into the chance that it is
toxic.  A linear classifier is trained on these posterior labels, over the
terms that tell most, and scores every document.

Labels only choose the voters: terms found almost only in toxic documents.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.llm.samples import labelled_sample, term_counts, term_rows

EDGES = string.punctuation + "¡¿«»“”„‘’…–—"
# Lengths of the word beginnings that patterns look at.
BEGINNINGS = (4, 5, 6, 7)
# A pattern needs one such word among this many different words of a text.
ONE_IN = 200


def terms(text: str, known: frozenset[str] | None = None) -> set[str]:
    """What voters can fire on: lower-case words without outer punctuation, and
    beginnings that several different words share, marked ``*``.  In a long text
    more words must share one.  ``known`` limits the beginnings looked at."""
    words = {w.strip(EDGES) for w in set(text.lower().split())}
    found, least = set(words), max(2, len(words) // ONE_IN)
    for n in BEGINNINGS:
        starts = (w[:n] for w in words if len(w) > n)
        shared = Counter(starts if known is None else filter(known.__contains__, starts))
        found.update(s + "*" for s, c in shared.items() if c >= least)
    return found


@dataclass(frozen=True)
class Model:
    weights: dict[str, float]
    bias: float

    def score(self, found: set[str]) -> float:
        margin = self.bias + sum(self.weights[t] for t in found & self.weights.keys())
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, margin))))


def choose_voters(counts: list[tuple[str, int, int]], precision: float, share: float) -> list[int]:
    """Places of the terms that are found in a ``share`` of the documents
    marked 1 and, when found, mark such a document with this ``precision``."""
    total = max((c[1] for c in counts), default=0)
    good = [i for i, (_, yes, no) in enumerate(counts) if yes >= max(3, share * total) and yes >= precision * (yes + no)]
    return sorted(good, key=lambda i: (-counts[i][1], counts[i][0]))


def label_model(votes: np.ndarray, prior: float, rounds: int = 50) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Posterior chance of label 1 for each row of ``votes`` (documents by
    voters, 1 where a voter fires), with each voter's accuracy and the squared
    correlations of the voters among documents of the label.

    Expectation and maximisation take turns.  An abstention says nothing.  A
    firing voter adds the log odds of its accuracy over the prior, divided by
    one plus its squared correlations with the others that fire on the document,
    so that voters which repeat each other do not count several times.  Voters
    must be right more often than not, as the chosen ones are: one that mostly
    fires alone is only judged by its own votes.
    """
    clean = ~votes.any(axis=1)
    fired = np.column_stack([votes, clean]).astype(float)
    base = math.log(prior / (1 - prior))
    posterior = np.where(clean, 0.01, 0.9)
    for _ in range(rounds):
        accuracy = (posterior @ fired + 0.01) / (fired.sum(0) + 0.02)
        spread = fired - (posterior @ fired) / posterior.sum()
        shared = (spread * posterior[:, None]).T @ spread
        size = np.sqrt(np.diag(shared)) + 1e-9
        repeats = (shared / np.outer(size, size)) ** 2
        np.fill_diagonal(repeats, 0)
        evidence = np.log(accuracy / (1 - accuracy)) - base
        new = base + (fired * evidence / (1 + fired @ repeats)).sum(1)
        new = 1 / (1 + np.exp(-np.clip(new, -30, 30)))
        change, posterior = np.abs(new - posterior).max(), new
        if change < 1e-4:
            break
    return posterior, accuracy, repeats


def logistic(rows: list[np.ndarray], n: int, targets: np.ndarray, decay: float = 1e-4, rounds: int = 300) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression on soft labels, by gradient
    steps scaled to each feature's history."""
    of_row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    features = np.concatenate(rows)
    weights, bias = np.zeros(n), math.log((targets.mean() + 1e-6) / (1 - targets.mean() + 1e-6))
    history, bias_history = np.full(n, 1e-8), 1e-8
    for _ in range(rounds):
        margin = np.bincount(of_row, weights[features], len(rows)) + bias
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - targets) / len(rows)
        slope = np.bincount(features, error[of_row], n) + decay * weights
        history += slope**2
        bias_history += error.sum() ** 2
        weights -= 0.3 * slope / np.sqrt(history)
        bias -= 0.3 * error.sum() / math.sqrt(bias_history)
    return weights, float(bias)


def train(
    docs: DataFrame, labels: DataFrame, label: str = "toxic", sample_rows: int = 10_000, max_terms: int = 500,
    precision: float = 0.9, share: float = 0.01, id_col: str = "doc_id", text_col: str = "text",
) -> Model:
    """Choose voters on a sample of at most ``sample_rows`` labelled documents,
    fit the label model to their votes there, and train the classifier on the
    posterior labels.  Without toxic examples nothing can vote, and every
    document scores 0."""
    sample = labelled_sample(docs, labels, label, sample_rows, id_col, text_col)
    counts = term_counts(sample, terms, 3, max_terms, telling=True)
    chosen = choose_voters(counts, precision, share)
    rows, marks = term_rows(sample, terms, {c[0]: i for i, c in enumerate(counts)})
    if not chosen or not marks.any():
        return Model({}, -30.0)
    column = np.full(len(counts), -1)
    column[chosen] = np.arange(len(chosen))
    votes = np.zeros((len(rows), len(chosen)), bool)
    for i, r in enumerate(rows):
        votes[i, column[r][column[r] >= 0]] = True
    posterior, _, _ = label_model(votes, min(0.5, max(0.01, marks.mean())))
    weights, bias = logistic(rows, len(counts), posterior)
    return Model({c[0]: float(w) for c, w in zip(counts, weights)}, bias)


def scorer(spark: SparkSession, model: Model) -> Callable[[Column | str], Column]:
    """A function of a text column: its score from 0 to 1, higher for likelier toxic
    texts.  Whole texts are scored, and a null text counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score_texts(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = frozenset(t[:-1] for t in shared.value.weights if t.endswith("*"))
        for part in parts:
            yield pd.Series([shared.value.score(terms(t or "", known)) for t in part], dtype=float)

    return score_texts


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score`` of every row.  Null and repeated ids are carried along,
    other columns are not read, and an empty table gives no rows."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), scorer(docs.sparkSession, model)(text_col).alias("score"))
