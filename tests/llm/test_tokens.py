"""Token ids, counts and packed sequences against the tokenizers library."""

import json
import os
import tempfile

import numpy as np
import pytest
from tokenizers import Tokenizer

from moodtide.llm import packing, token_counts, tokens

TEXTS = [
    None, "", " \n ", "Hello, World!", "hello,  world!", "it's 12.5% of\tÉté ΣΟΦΟΣ", "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|>",
    "x y\x1cz  w", "é ́a", "日本語 テスト 🙂🙂", "word " * 3000, "Hello, World!", "<|endoftext|>", "İstanbul ǅ",
]


def tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def library_ids(text, name="word_bpe_49k.json"):
    return Tokenizer.from_file(tokenizer_path(name)).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_the_library(name):
    ids, sizes = tokens.TokenIds(tokenizer_path(name)).encode([None if t is None else t.encode() for t in TEXTS])
    parts = np.split(ids, np.cumsum(sizes)[:-1])
    assert [p.tolist() for p in parts] == [library_ids(t, name) for t in TEXTS]


def test_counts_and_cache(spark):
    cache = tempfile.mkdtemp() + "/cache"
    schema = "doc_id long, text string, n_tokens string"
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "Hello, World!", None), (0, None, None)]
    docs = spark.createDataFrame(rows, schema)
    want = sorted((str(i), len((t or "").encode()), len(library_ids(t)), len(library_ids(t)) > 2048) for i, t, _ in rows)
    for _ in range(2):
        got = token_counts.count_tokens(docs, tokenizer_path(), cache).collect()
        assert sorted((str(r.doc_id), *r[1:]) for r in got) == want
        cached = spark.read.parquet(cache)
        assert cached.count() == cached.select("content_digest").distinct().count()
    more = spark.createDataFrame([(1, "unseen words", None)], schema)
    assert token_counts.count_tokens(more, tokenizer_path(), cache).first().n_tokens == len(library_ids("unseen words"))
    assert spark.read.parquet(cache).count() == cached.count() + 1
    assert token_counts.count_tokens(docs.limit(0), tokenizer_path(), cache).collect() == []


def check_packed(rows, docs, window):
    """Every id once, no gap, and no sequence that needs padding."""
    pieces = {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
    whole = {i: library_ids(t) + [1] for i, t in docs}
    assert pieces.keys() == whole.keys()
    for i, own in pieces.items():
        own.sort(key=lambda r: r.start)
        assert [r.start for r in own] == [0, *np.cumsum([r.length for r in own])[:-1]]
        assert np.frombuffer(b"".join(r.token_ids for r in own), "<u4").tolist() == whole[i]
        assert {r.doc_tokens for r in own} == {len(whole[i])}
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append(r)
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        total = sum(r.length for r in own)
        assert [r.offset for r in own] == [0, *np.cumsum([r.length for r in own])[:-1]]
        assert total == window or total < window and total.bit_count() == 1


def test_packing_keeps_every_token(spark):
    docs = list(enumerate(TEXTS))
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(2, "doc_id")
    for shard_tokens in (100, 1 << 20):
        check_packed(packing.pack(df, tokenizer_path(), window=64, shard_tokens=shard_tokens).collect(), docs, 64)
    assert packing.pack(df.limit(0), tokenizer_path()).collect() == []
    assert packing.pack(spark.createDataFrame([(None, None)], "doc_id long, text string"), tokenizer_path()).collect()[0][2:6] == (None, 0, 1, 1)


def test_windows_hold_lexical_neighbours(spark):
    topics = ["solar panel roof energy", "violin cello quartet music", "glacier ice melt valley"]
    docs = [(i, " ".join([topics[i % 3]] * 4)) for i in range(24)]
    df = spark.createDataFrame(docs, "doc_id long, text string").coalesce(1)
    rows = packing.pack(df, tokenizer_path(), window=64).collect()
    check_packed(rows, docs, 64)
    topics_of = {}
    for r in rows:
        topics_of.setdefault(r.sequence_id, set()).add(r.doc_id % 3)
    assert sum(len(t) == 1 for t in topics_of.values()) >= 4


def test_neighbours_meet_whatever_the_files(spark):
    topics = ["solar panel roof energy", "violin cello quartet music", "glacier ice melt valley"]
    docs = [(i, " ".join([topics[i % 3]] * 4)) for i in range(96)]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    found = []
    for files in (1, 6):
        rows = packing.pack(df.repartition(files), tokenizer_path(), window=64, shard_tokens=800).collect()
        check_packed(rows, docs, 64)
        found.append(sorted(rows))
    assert found[0] == found[1]
    topics_of = {}
    for r in rows:
        topics_of.setdefault(r.sequence_id, set()).add(r.doc_id % 3)
    assert sum(len(t) == 1 for t in topics_of.values()) >= 0.9 * len(topics_of)


def test_latin_words_are_merged_without_the_library(monkeypatch):
    with open(tokenizer_path(), encoding="utf-8") as f:
        vocab = json.load(f)["model"]["vocab"]
    of = tokens.letter_bytes()
    words = [bytes(of[c] for c in t.removesuffix("</w>")).decode("utf-8", "replace") for t in vocab]
    library, own = Tokenizer.from_file(tokenizer_path()), tokens.TokenIds(tokenizer_path())
    ids, sizes = own.encode([w.encode() for w in words])
    want = library.encode_batch_fast(words, add_special_tokens=False)
    assert [p.tolist() for p in np.split(ids, np.cumsum(sizes)[:-1])] == [w.ids for w in want]

    monkeypatch.setattr(own, "_by_library", None)
    text = "Unheardofwords, (twelve) 12.5% ÉTÉ½ aa--bb!"
    assert own.encode([text.encode()])[0].tolist() == library_ids(text)
