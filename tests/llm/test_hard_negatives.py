"""Hard negatives against a plain comparison with every row."""

import math

import numpy as np
import pytest

from moodtide.llm.hard_negatives import hard_negatives, inner_products


@pytest.mark.parametrize("size", [1, 8, 13, 64])
@pytest.mark.parametrize("largest", [1, 200, 1 << 20])
def test_scores_are_inner_products(size, largest):
    rng = np.random.default_rng(size)
    anchors, rows = (rng.integers(-largest, largest + 1, (n, size)) for n in (70, 300))
    assert (inner_products(anchors, rows) == anchors @ rows.T).all()


def test_scores_that_may_not_fit_are_refused():
    with pytest.raises(OverflowError):
        inner_products(np.full((1, 4), 1 << 40), np.full((1, 4), -(1 << 40)))


def plain(rows, is_anchor, positives=5, negatives=10):
    whole = [(i, y, [math.floor(256 * x) for x in v]) for i, y, v in rows]
    out = set()
    for i, y, v in whole:
        if not is_anchor(i):
            continue
        scores = sorted((-sum(a * b for a, b in zip(v, w)), j, z) for j, z, w in whole if j != i and len(w) == len(v))
        for p, j, _ in [s for s in scores if s[2] == y][:positives]:
            hard = [(s, k) for s, k, z in scores if z != y and -30 * p <= -100 * s <= -90 * p][:negatives]
            out |= {(i, j, rank + 1, k, -p, -s) for rank, (s, k) in enumerate(hard)}
    return out


def test_negatives_equal_comparing_all_rows(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 12)) / 3
    rows = [(i, int(i % 5), (centres[i % 4] + 0.2 * rng.normal(size=12)).astype(np.float32).tolist()) for i in range(700)]
    rows += [(1000 + i, i % 3, rows[3][2]) for i in range(60)]  # ties
    rows += [(2000, 9, rows[1][2]), (2020, 1, [0.0] * 12), (2040, 1, [0.5, -0.5]), (2041, 1, [0.5, 0.1]), (2042, 2, [0.3, -0.1])]
    odd = [(3000, None, rows[0][2]), (3020, 1, None), (3040, 1, [float("nan")] * 12), (3060, 1, [None, *[1.0] * 11]), (None, 1, rows[0][2]), (3080, 1, [float("inf")] * 12)]
    again = [rows[0], (20, 9, rows[20][2])]
    df = spark.createDataFrame([(*r, 0) for r in rows + odd + again], "vec_id long, label int, embedding array<float>, id int")
    want = plain(rows, lambda i: i % 20 == 0)
    assert len(want) > 500
    for row_block, anchor_block in ((1 << 13, 1 << 12), (150, 11)):
        got = hard_negatives(df, df.where("vec_id % 20 = 0"), row_block=row_block, anchor_block=anchor_block).collect()
        assert len(got) == len(want) and set(map(tuple, got)) == want
    assert hard_negatives(df.limit(0), df.limit(0)).collect() == []
