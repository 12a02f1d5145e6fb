"""Searches over codes and vectors against a comparison with every row."""

import random

import numpy as np
import pytest

from moodtide.llm import nearest_codes as nc
from moodtide.llm import nearest_vectors as nv


def plain_codes(rows, queries, k):
    rows = {(i, c) for i, c in rows if i is not None and c is not None}
    out = set()
    for q, code in {(i, c) for i, c in queries if i is not None and c is not None}:
        near = sorted((((c ^ code) & (1 << 64) - 1).bit_count(), i) for i, c in rows if i != q)[:k]
        out |= {(q, r + 1, i, d) for r, (d, i) in enumerate(near)}
    return out


@pytest.mark.parametrize("segments", [4, 8])
def test_codes_equal_all_pairs(spark, segments):
    rng = random.Random(segments)
    centres = [rng.getrandbits(64) - (1 << 63) for _ in range(4)]
    rows = [(i, centres[i % 4] ^ sum(1 << b for b in rng.sample(range(63), rng.randrange(9)))) for i in range(600)]
    rows += [(700, rows[3][1]), (3, rows[3][1]), (None, 5), (701, None), (702, 0), (703, -1)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "id long, code long, distance string")
    queries = df.where("id % 20 = 0 OR id > 650")
    for k, block in ((7, 1 << 16), (3, 150)):
        got = nc.nearest_codes(df, queries, k=k, segments=segments, row_block=block, query_block=17)
        assert set(map(tuple, got.collect())) == plain_codes(rows, [r for r in rows if r[0] is not None and (r[0] % 20 == 0 or r[0] > 650)], k)
    assert nc.nearest_codes(df.limit(0), df, k=3).collect() == []
    assert nc.nearest_codes(df.where("id < 3"), df.where("id = 0"), k=9).count() == 2


def test_codes_of_the_same_id_crowd_nobody_out(spark):
    rows = [(1, c) for c in range(8)] + [(i, (1 << i) - 1 << 8) for i in range(2, 7)]
    df = spark.createDataFrame(rows, "id long, code long")
    got = nc.nearest_codes(df, df.where("id = 1 AND code = 0"), k=3).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(1, 1, 2, 2), (1, 2, 3, 3), (1, 3, 4, 4)]


def test_sign_codes(spark):
    df = spark.createDataFrame([(1, [1.0, -1.0, 2.0]), (2, [-1.0] * 63 + [1.0, 1.0]), (3, None), (4, [])], "v long, e array<float>")
    assert [tuple(r) for r in nc.sign_codes(df, "v", "e").orderBy("id").collect()] == [(1, 5), (2, -(1 << 63)), (3, None), (4, 0)]


def vectors(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 16))
    rows = [(i, (centres[i % 6] + 0.6 * rng.normal(size=16)).astype(np.float32).tolist()) for i in range(900)]
    rows += [(900 + i, rows[5][1]) for i in range(30)]  # ties
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None, *[1.0] * 15]), (2004, [1.0, 2.0]), (None, [1.0] * 16), (2005, [float("inf")] * 16)]
    return rows, spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<float>, score int")


def test_vectors(spark):
    rows, df = vectors(spark)
    ids, stack = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    want = {}
    for i, v in rows[::20]:
        score = (stack * np.array(v)).sum(1)
        want[i] = [(int(ids[j]), score[j]) for j in np.lexsort((ids, -score)) if ids[j] != i][:20]
    for share, least in ((1.0, 1.0), (0.7, 0.9)):
        got = {}
        for r in nv.nearest_vectors(df, df.where("vec_id % 20 = 0"), share=share, row_block=400, query_block=20).orderBy("query_id", "rank").collect():
            got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        got.pop(2000, None)
        assert got.keys() == want.keys() and all(len(g) == 20 for g in got.values())
        if share == 1:
            assert got == {i: [(j, pytest.approx(s, rel=1e-12)) for j, s in w] for i, w in want.items()}
        found = sum(len({j for j, _ in got[i]} & {j for j, _ in want[i]}) for i in want)
        assert found / (20 * len(want)) >= least
    few = nv.nearest_vectors(df.where("vec_id < 4"), df.where("vec_id = 0"))
    assert few.count() == 3
    assert nv.nearest_vectors(df.limit(0), df).collect() == []
