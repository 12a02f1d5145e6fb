"""Aligned tokens against a plain version that compares byte ranges."""

import os
from collections import Counter

import numpy as np
import pytest

from moodtide.llm.alignment import ByteLevel, Csr, align, product

A, B = (os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model"))

# Made up for the test: spaces of all kinds, control strings, scripts, odd characters.
TEXTS = [
    "the cat sat on the mat", "the  cat   sat", " leading and trailing ", "a\nb\n\n c\td", "don't we'll  I'M", "<|endoftext|> <s> </s> <unk>", "",
    None, " ", "\n", "▁x y", "a b　c", "日本語のテキスト and 漢字", "naïve café über", "😀 😀😀 é́ ﬁ", "x" * 3000, "ab " * 400, "=" * 77 + "\r\n 12345 1,000.5",
    "\x00 null\x1f byte", "the cat sat on the mat", "a    b     c", "Ԥ ꙮ ᏣᎳᎩ 𐐷", "word   \n  word",
]


def plain(texts):
    import sentencepiece
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(A), sentencepiece.SentencePieceProcessor(model_file=B)
    a.encode_special_tokens = True
    spelled = ByteLevel(A).vocabulary
    found, counts = [], Counter()
    for text in texts:
        whole = (" " + (text or "")).encode()
        a_ids, b_ids = a.encode(whole.decode(), add_special_tokens=False).ids, b.encode(text or "")
        a_bytes = [bytes(spelled.spelled(np.array([i]))) for i in a_ids]
        b_bytes = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in ((i, b.id_to_piece(i)) for i in b_ids)]
        if not text or b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            found.append(None)
            continue
        ends = [np.cumsum([len(t) for t in side]).tolist() for side in (a_bytes, b_bytes)]
        spans = [list(zip([0, *e], e, ids)) for e, ids in zip(ends, (a_ids, b_ids))]
        links = [(x, y) for lo, hi, x in spans[0] for start, end, y in spans[1] if lo < end and start < hi]
        counts.update(links)
        groups, lo = [], 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            groups.append([[i for s, e, i in side if lo <= s and e <= end] for side in spans])
            lo = end
        found.append((a_ids, b_ids, groups, links))
    best = {}
    for (_, y), n in counts.items():
        best[y] = max(best.get(y, 0), n)
    out = []
    for f in found:
        if f is None:
            out.append((0,) * 7 + ("",))
            continue
        a_ids, b_ids, groups, links = f
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        out.append((len(a_ids), len(b_ids), len(groups), len(links), sum(len(x) * len(y) for x, y in groups), sum(counts[k] == best[k[1]] for k in links), sum(counts[k] for k in links), text))
    return out


@pytest.mark.parametrize("common", [1 << 20, 30, 0])
def test_alignment_equals_comparing_byte_ranges(spark, common):
    docs = spark.createDataFrame([(i % 20, t, 0) for i, t in enumerate(TEXTS)], "doc_id int, text string, n int").repartition(3)
    got = sorted(tuple(r) for r in align(docs, A, B, common=common).collect())
    assert got == sorted((i % 20, *w) for i, w in enumerate(plain(TEXTS)))


def test_empty_table(spark):
    assert align(spark.createDataFrame([], "doc_id long, text string"), A, B).collect() == []


def test_product_equals_dense_matrices():
    rng = np.random.default_rng(1)
    for _ in range(50):
        n, m, k = rng.integers(1, 9, 3)
        a, b = rng.random((n, m)) < 0.4, rng.random((m, k)) < 0.4
        sparse = lambda x: Csr(np.r_[0, np.cumsum(x.sum(1))], np.nonzero(x)[1], x.shape[1])
        got, want = product(sparse(a), sparse(b)), sparse(a.astype(int) @ b > 0)
        assert got.starts.tolist() == want.starts.tolist() and got.columns.tolist() == want.columns.tolist()
