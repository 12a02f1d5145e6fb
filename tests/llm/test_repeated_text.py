"""Suffix arrays and repeated passages against plain versions."""

import random

import numpy as np
import pytest

from moodtide.llm.repeated_text import without_repeats
from moodtide.llm.suffix_array import common_prefixes, suffix_array


@pytest.mark.parametrize("letters", [1, 2, 3, 40])
def test_suffix_array_equals_sorting(letters):
    rng = random.Random(letters)
    for _ in range(300):
        data = bytes(rng.randrange(letters) for _ in range(rng.randrange(1, 60)))
        data += data[rng.randrange(len(data)) :]
        want = sorted(range(len(data)), key=lambda i: data[i:])
        array = np.frombuffer(data, np.uint8)
        got = suffix_array(array)
        assert got.tolist() == want
        shared = common_prefixes(array, got)
        for a, b in zip(want, want[1:]):
            n = shared[b]
            assert data[a : a + n] == data[b : b + n]
            assert data[a + n : a + n + 1] != data[b + n : b + n + 1]


def plain(rows, length):
    """Every string of ``length`` bytes is looked up among all earlier ones."""
    docs = {(float("inf") if i is None else i, (t or "").encode()) for i, t in rows}
    seen, out = set(), {}
    for i, body in sorted(docs):
        gone = np.zeros(len(body), bool)
        for at in range(len(body) - length + 1):
            string = body[at : at + length]
            gone[at : at + length] |= string in seen
            seen.add(string)
        edges = np.flatnonzero(np.diff(np.r_[False, gone, False]))
        out[i, body] = (bytes(np.frombuffer(body, np.uint8)[~gone]), list(zip(edges[::2].tolist(), edges[1::2].tolist())))
    return out


def made_up_rows():
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdeé", k=rng.randrange(1, 8))) for _ in range(60)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    passages = [prose(12) for _ in range(5)]
    rows = [(i, f"{prose(rng.randrange(20))} {rng.choice(passages)} {prose(rng.randrange(20))}") for i in range(0, 240, 2)]
    rows += [(1001 + i, rows[i][1]) for i in range(10)]  # exact copies
    rows += [(1, "una " * 80), (3, "x" * 500), (5, "x" * 130 + rows[4][1]), (7, "short"), (9, ""), (11, None), (None, rows[3][1])]
    return rows + [rows[0], rows[0]]


@pytest.mark.parametrize("shard, map_bits", [(1 << 21, 1 << 20), (3000, 64), (1, 1 << 12)])
def test_repeats_equal_looking_up_every_string(spark, shard, map_bits):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 0, "x") for r in rows], "doc_id long, text string, lo int, piece string").repartition(5)
    got = without_repeats(docs, length=40, gram=16, shard=shard, map_bits=map_bits).collect()
    want = plain(rows, 40)
    assert len(got) == len(rows)
    by_id = {}
    for r in got:
        by_id.setdefault(float("inf") if r.doc_id is None else r.doc_id, []).append(r)
    for (i, body), (kept, spans) in want.items():
        for r in by_id[i]:
            assert (r.n_bytes, bytes(r.kept), [(s.lo, s.hi) for s in r.removed]) == (len(body), kept, spans)
    assert without_repeats(docs.limit(0)).collect() == []


def test_rows_that_repeat_an_id_are_all_kept_apart(spark):
    passage = "".join(map(chr, range(97, 123))) * 3
    docs = spark.createDataFrame([(1, passage + "1"), (1, passage + "2")], "doc_id long, text string")
    got = without_repeats(docs, length=60, gram=16).collect()
    assert len(got) == 2 and sorted(bool(len(r.kept) < 30) for r in got) == [False, True]
