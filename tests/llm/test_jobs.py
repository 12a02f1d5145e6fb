"""The jobs over a small data folder, against the libraries and plain versions."""

import hashlib
import os
import zlib

import numpy as np
import pytest

from moodtide.llm import jobs
from moodtide.llm.near_copies import fingerprint
from tests.conftest import data_dir
from tests.llm import test_alignment, test_repeated_text


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def encoded(texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.WORD_TOKENIZER))
    return {i: tokenizer.encode(t, add_special_tokens=False).ids for i, t in texts.items()}


def test_near_copies(spark, folder, texts):
    codes = {i: fingerprint(t.encode()) for i, t in texts.items()}
    component = {i: i for i in codes}
    changed = True
    while changed:
        changed = False
        for i in codes:
            least = min(component[j] for j in codes if (codes[i] ^ codes[j]).bit_count() <= 2)
            changed |= least < component[i]
            component[i] = least
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in jobs.near_copies(spark, folder).collect()}
    assert got == {i: (f"{codes[i]:016x}", component[i]) for i in codes}


def test_token_counts_and_packing(spark, folder, texts):
    ids = encoded(texts)
    got = {tuple(r) for r in jobs.document_tokens(spark, folder).collect()}
    assert got == {(i, len(t.encode()), len(ids[i]), len(ids[i]) > 2048) for i, t in texts.items()}

    pieces, sequences = {}, {}
    for r in jobs.packed_documents(spark, folder).collect():
        whole = [*ids[r.doc_id], 1]
        own = np.array(whole[r.start : r.start + r.length], "<u4")
        assert (r.doc_tokens, r.ids_crc32) == (len(whole), zlib.crc32(own.tobytes()))
        pieces.setdefault(r.doc_id, []).append((r.start, r.length))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert pieces.keys() == texts.keys()
    for spans in [*pieces.values(), *sequences.values()]:
        ends = np.cumsum([n for _, n in sorted(spans)])
        assert [s for s, _ in sorted(spans)] == [0, *ends[:-1]]
    assert max(sum(n for _, n in s) for s in sequences.values()) <= 2048


@pytest.mark.parametrize("job, folds, out", [(jobs.document_quality, 3, 1), (jobs.document_toxicity, 5, 0)])
def test_scores_cover_every_document(spark, folder, texts, job, folds, out):
    got = job(spark, folder).collect()
    assert sorted(r.doc_id for r in got) == sorted(texts)
    for r in got:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == out)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5)


def test_archives(spark, folder):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    first = {}
    for i in sorted(pages):
        first.setdefault(pages[i], i)
    want = set()
    for i, body in pages.items():
        revisit = len(body) >= 100 and first[body] != i
        want.add((i, len(body), hashlib.sha256(body).hexdigest(), "revisit" if revisit else "response", first[body] if revisit else None))
    assert {tuple(r) for r in jobs.archived_pages(spark, folder).collect()} == want


def test_repeats(spark, folder, texts):
    want = set()
    for (i, body), (kept, spans) in test_repeated_text.plain(list(texts.items()), 100).items():
        want.add((i, len(body), len(body) - len(kept), len(spans), hashlib.sha256(kept).hexdigest()))
    assert {tuple(r) for r in jobs.documents_without_repeats(spark, folder).collect()} == want


def test_alignment_of_documents(spark, texts, tmp_path):
    short = dict(sorted(texts.items(), key=lambda x: len(x[1]))[:60])
    spark.createDataFrame(list(short.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    digest = lambda groups: groups and hashlib.sha256(groups.encode()).hexdigest()
    want = {(i, *numbers, digest(groups)) for i, (*numbers, groups) in zip(short, test_alignment.plain(short.values()))}
    assert {tuple(r) for r in jobs.aligned_tokens(spark, str(tmp_path)).collect()} == want
