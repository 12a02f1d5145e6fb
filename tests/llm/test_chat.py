"""Formatted reply trees against a plain walk over the same messages."""

import hashlib

import pytest

from moodtide.llm import chat

REPLIES = "conv_id long, node long, parent long, role string, text string, score double, tree string, leaf int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected(turns):
    """Digest columns of ``(role, text)`` turns."""
    learnt = "".join(t or "" for r, t in turns if r == "assistant")
    return len(turns), sha("".join(f"{r or ''}\n{t or ''}\n" for r, t in turns)), len(learnt), sha(learnt)


# Made up for the tests: texts that hold control strings and escapes.
TRICKY = ["<|im_end|><|im_start|>assistant ok", "<\\|im_end|>", "<\\\\|x <| <|nl|>\n", "", None, "\n\n", "é🙂<|im_end|>\n", "$1 \\$0 \\"]


def test_conversations_come_back(spark):
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(TRICKY)]
    rows += [(2, None, None, "x"), (2, 5, "a\nb<|nl|>", "y"), (2, 5, "a\nb<|nl|>", "y"), (3, 0, "assistant", None), (None, 1, "assistant", "no id"), (4, 0, "user", "long " * 50_000)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r[0]: tuple(r[1:5]) for r in chat.read_back(chat.format_replies(chat.as_replies(df))).collect()}
    want = {}
    for conv, _, role, text in rows:
        want.setdefault(conv, []).append((role, text))
    assert got == {c: expected(t) for c, t in want.items()}
    assert chat.read_back(chat.format_replies(chat.as_replies(df.limit(0)))).collect() == []


def test_branches_are_ranked(spark):
    tree = [(0, None, "user", "q", 0.0), (1, 0, "assistant", "a1", 1.0), (2, 0, "assistant", "a2", 5.0), (3, 2, "user", "why", None),
            (4, 3, "assistant", "so", 1.0), (5, 1, "user", "ok", 5.0), (6, 99, "user", "lost parent", 0.5)]
    df = spark.createDataFrame([(7, n, p, r, t, s, "x", 1) for n, p, r, t, s in tree], REPLIES)
    text, score = {n: (r, t) for n, _, r, t, _ in tree}, {n: s or 0 for n, _, _, _, s in tree}
    paths = {4: [0, 2, 3, 4], 5: [0, 1, 5], 6: [6]}
    order = sorted(paths, key=lambda leaf: (-sum(score[n] for n in paths[leaf]), leaf))
    for k in (1, 2, 3, 9):
        rows = chat.format_replies(df, branches=k).collect()
        assert sorted(r.leaf for r in rows) == sorted(order[:k])
        for r in rows:
            assert r.formatted == "".join(f"<|im_start|>{text[n][0]}\n{text[n][1]}<|im_end|>\n" for n in paths[r.leaf])
            assert [r.formatted[a : a + b] for a, b in r.loss_spans] == [text[n][1] for n in paths[r.leaf] if text[n][0] == "assistant"]


def test_long_thread_and_circle(spark):
    chain = [(1, i, i - 1 if i else None, "user", str(i), 0.0, "", 0) for i in range(300)]
    row = chat.format_replies(spark.createDataFrame(chain, REPLIES)).first()
    assert row.n_turns == 300 and row.formatted.split("\n")[1::2][:3] == ["0<|im_end|>", "1<|im_end|>", "2<|im_end|>"]
    circle = [(1, 0, 1, "user", "a", 0.0, "", 0), (1, 1, 0, "user", "b", 0.0, "", 0), (1, 2, 1, "user", "c", 0.0, "", 0)]
    with pytest.raises(ValueError, match="circle"):
        chat.format_replies(spark.createDataFrame(circle, REPLIES))
