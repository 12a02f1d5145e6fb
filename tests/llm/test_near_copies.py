"""Near copies against a comparison of all pairs of fingerprints."""

import random

import numpy as np
import pytest
import xxhash

from moodtide.llm import near_copies as nc
from moodtide.llm.gray_index import close_pairs, gray_rank

DOCS = "doc_id long, text string"


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64(s.encode(), 42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(codes, max_bits):
    """Smallest id reachable, by comparing all pairs of (id, code)."""
    root = {i: i for i, _ in codes}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for k, (i, a) in enumerate(codes):
        for j, b in codes[:k]:
            if (a ^ b).bit_count() <= max_bits:
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    return {i: find(i) for i, _ in codes}


def test_fingerprints_follow_the_definition():
    texts = [None, "", " \t\n", "One", "one TWO", "a b c", "a b c a b c a b c", "É É é x", "x\x0by\x0cz\rw", "a b c\x1cd e f"]
    for text in texts:
        assert nc.fingerprint(None if text is None else text.encode()) == plain_fingerprint(text), text


def test_close_pairs_equal_all_pairs():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 1 << 63, 12, dtype=np.uint64)
    codes = np.unique(np.concatenate([base ^ (np.uint64(1) << rng.integers(0, 64, 12, dtype=np.uint64)) ^ (np.uint64(1) << np.uint64(s)) for s in range(40)]))
    group = rng.integers(0, 3, len(codes))
    order = np.lexsort((gray_rank(codes), group))
    codes, group = codes[order], group[order]
    found = set(zip(*map(list, close_pairs(codes, group, 2))))
    n = len(codes)
    assert found == {(i, j) for i in range(n) for j in range(i + 1, n) if group[i] == group[j] and int(codes[i] ^ codes[j]).bit_count() <= 2}


@pytest.mark.parametrize("node_size", [3, 4096])
@pytest.mark.parametrize("max_bits", [2, 3])
def test_links_lose_no_pair(spark, node_size, max_bits):
    rng = random.Random(max_bits)
    codes = {0, (1 << 64) - 1}
    for _ in range(25):
        code = rng.getrandbits(64)
        for _ in range(14):  # chains of codes that differ in few bits
            codes.add(code)
            for _ in range(rng.choice([1, 2, 3, 5])):
                code ^= 1 << rng.randrange(64)
    rows = [(i, c) for i, c in enumerate(sorted(codes))]
    df = spark.createDataFrame([(nc._signed(c), i) for i, c in rows], "code long, vertex long")
    found = nc.components(nc.links(nc.index_rows(df, max_bits, node_size), max_bits), "a", "b").collect()
    want = plain_components(rows, max_bits)
    assert {i: dict(found).get(i, i) for i, _ in rows} == want


def test_long_chain_is_one_component(spark):
    pairs = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(7, None), (None, None), (300, 300)], "a long, b long")
    assert set(nc.components(pairs, "a", "b").collect()) == {(i, 0) for i in range(201)}


def test_near_copies_of_odd_rows(spark):
    long = "word " * 30_000
    words = [f"w{i}" for i in range(400)]
    near = words[:200] + ["new"] + words[201:]
    rows = [(5, None), (3, ""), (9, "  \n"), (1, "alpha beta gamma"), (2, "ALPHA beta\tgamma"), (None, "alpha beta gamma"),
            (7, long), (8, long + "x"), (2, "ALPHA beta\tgamma"), (20, " ".join(words)), (21, " ".join(near)), (4, "alone here")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], DOCS + ", component_id string, code int")
    got = nc.near_copies(docs).collect()
    codes = {i: plain_fingerprint(t) for i, t in rows if i is not None}
    want = plain_components(sorted(codes.items()), 2)
    assert sorted((str(r.doc_id), r.fingerprint, r.component_id) for r in got) == sorted(
        (str(i), f"{plain_fingerprint(t):016x}", want.get(i)) for i, t in rows
    )
    left = nc.without_near_copies(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {i for i in want if want[i] == i} | {None}


def test_no_rows(spark):
    docs = spark.createDataFrame([], DOCS)
    assert nc.near_copies(docs).collect() == []
    assert nc.without_near_copies(docs).collect() == []
