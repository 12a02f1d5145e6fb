"""Pieces found by suffix array against the sentencepiece library."""

import os
import random

import numpy as np
import sentencepiece

from moodtide.llm import pieces

TEXTS = ["", " ", "a", "Hello world", "  two  spaces   and\ttabs\n\nlines ", "naïve café Ångström", "日本語のテスト 🙂🙂", "x▁y", "\x00<s></s><0x41>",
         "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", " " * 40 + "z", "The theory there: then, the!", "don't 3.14159 1000000", "one.\nTwo\n\n  \n three \n", "long " * 9000]


def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_suffixes_are_sorted():
    text = np.array([random.Random(1).randrange(3) for _ in range(300)])
    order = pieces.sorted_suffixes(pieces.packed(text + 1, 2, 3), 3, 300)
    assert order.tolist() == sorted(range(300), key=lambda i: text[i:].tolist())


def test_ids_equal_the_library():
    rng = random.Random(2)
    made = ["".join(rng.choice("abcdeth  in.ß") for _ in range(rng.randrange(60))) for _ in range(400)]
    texts = TEXTS + made
    library, own = sentencepiece.SentencePieceProcessor(model_file=model_path()), pieces.Pieces(model_path())
    ids, counts = own.encode(texts)
    got = [p.tolist() for p in np.split(ids, np.cumsum(counts)[:-1])]
    for text, mine in zip(texts, got):
        assert mine == library.encode(text), text[:80]
    assert own.decode(ids, counts) == [library.decode(g) for g in got]


def test_columns(spark):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(99, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    ids = df.select("doc_id", "text", pieces.encoder(model_path())("text").alias("ids"))
    got = {r.doc_id: r for r in ids.select("*", pieces.decoder(model_path())("ids").alias("back")).collect()}
    assert all(got[i].back == (t or "").replace("▁", " ") for i, t in rows)
    assert got[99].ids == [] and got[0].ids == []
    assert ids.limit(0).collect() == []
    assert spark.createDataFrame([(None,)], "ids array<int>").select(pieces.decoder(model_path())("ids")).first()[0] is None


def test_words_end_where_no_piece_goes_on():
    own = pieces.Pieces(model_path())
    found, counts = pieces.words(["▁then,▁▁then\n", "", "then🙂"], own.joined)
    assert found.to_pylist() == ["▁then", ",", "▁▁then", "\n", "then", "🙂"] and counts.tolist() == [4, 0, 2]
