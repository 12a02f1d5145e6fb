"""Quality and toxicity classifiers: held-out accuracy, solvers and odd rows."""

import numpy as np
import pytest

from moodtide.llm import quality, samples, toxicity

# Made up for the test: words that mark a text, among neutral ones.
GOOD, POOR = ["careful", "evidence", "therefore"], ["CLICK", "$$$", "win!!!"]
RUDE = ["grubface", "snotling", "muckhead", "bilgebrain"]
PLAIN = [f"word{i}" for i in range(60)]


def made(spark, marks, other, label, n=400):
    """Documents with an extra ``label`` column, and their labels."""
    rng = np.random.default_rng(5)
    docs, labels = [], []
    for i in range(n):
        y = int(rng.random() < 0.4)
        words = list(rng.choice(PLAIN, 20)) + list(rng.choice(marks if y else other, 2))
        docs.append((i, " ".join(rng.permutation(words)), "clash"))
        labels.append((i, y))
    return spark.createDataFrame(docs, f"doc_id long, text string, {label} string"), spark.createDataFrame(labels, f"doc_id long, {label} int")


@pytest.mark.parametrize("module, marks, other, label", [(quality, GOOD, POOR, "quality"), (toxicity, RUDE, PLAIN, "toxic")])
def test_held_out_rows(spark, module, marks, other, label):
    docs, labels = made(spark, marks, other, label)
    model = module.train(docs, labels.where("doc_id % 4 != 0"))
    truth = {r[0]: r[1] for r in labels.where("doc_id % 4 = 0").collect()}
    scores = {r.doc_id: r.score for r in module.score(docs, model).collect()}
    assert len(scores) == 400 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.5) == y for i, y in truth.items()]) >= 0.95

    odd = [(None, "text", "x"), (1, None, "x"), (1, "", None), (2, " \n ", None), (3, "long " * 100_000, None), (3, "long " * 100_000, None)]
    odd = spark.createDataFrame(odd, docs.schema)
    got = module.score(odd, model).collect()
    assert len(got) == 6 and all(0 <= r.score <= 1 for r in got)
    assert len({r.score for r in got if r.doc_id in (1, 2)}) == 1  # null, empty and blank texts are alike
    assert module.score(odd.limit(0), model).collect() == []


@pytest.mark.parametrize("module, label", [(quality, "quality"), (toxicity, "toxic")])
def test_without_labels(spark, module, label):
    docs = spark.createDataFrame([(1, "a b c"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (None, 1), (9, 1), (2, 7)], f"doc_id long, {label} int")
    got = module.score(docs, module.train(docs, labels)).collect()
    assert {r.score for r in got} == ({0.5} if module is quality else {got[0].score}) and got[0].score <= 0.5


def test_dual_descent_finds_the_least_loss():
    rng = np.random.default_rng(3)
    rows = [np.flatnonzero(rng.random(6) < 0.5) for _ in range(60)]
    values, labels = rng.normal(size=6), rng.integers(0, 2, 60)
    signs, x = np.where(labels == 1, 1, -1), np.zeros((60, 6))
    for i, r in enumerate(rows):
        x[i, r] = values[r]

    def loss(w, b):
        return (w @ w + b * b) / 2 + np.maximum(0, 1 - signs * (x @ w + b)).sum()

    w, b = quality.dual_coordinate_descent(rows, values, labels, rounds=3000)
    least = loss(w, b)
    assert all(loss(w + 0.05 * rng.normal(size=6), b + 0.05 * rng.normal()) >= least - 1e-2 for _ in range(300))


def test_label_model_joins_precise_voters():
    rng = np.random.default_rng(4)
    truth = rng.random(4000) < 0.3
    rates = [(0.6, 0.005), (0.5, 0.01), (0.5, 0.02)]  # how often each voter fires on toxic and on clean texts
    votes = np.column_stack([np.where(truth, rng.random(4000) < hit, rng.random(4000) < false) for hit, false in rates])
    votes = np.column_stack([votes, votes[:, 0]])  # the last voter repeats the first
    posterior, accuracy, repeats = toxicity.label_model(votes, 0.3)
    assert np.mean((posterior >= 0.5) == truth) > 0.93
    assert accuracy[:4].min() > 0.8 and accuracy[4] < 0.3  # the last one says "clean"
    assert repeats[0, 3] > 0.99 > 0.1 > repeats[0, 1]


def test_labels_of_absent_documents_take_no_place_in_the_sample(spark):
    docs = spark.range(20).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    labels = spark.range(2000).selectExpr("id AS doc_id", "id % 2 AS toxic")
    assert samples.labelled_sample(docs, labels, "toxic", 10, "doc_id", "text").count() == 10
