"""Packing documents into training sequences with their lexical neighbours.

Documents are packed shard by shard.  A shard is a bounded group of similar
documents (see :mod:`moodtide.llm.similar_groups`) and has an inverted index of
its own, with BM25 weights whose document frequencies and mean length are those
of the whole table.  The first unused document seeds a window; the index returns
its unused neighbours, best first, and they fill the window greedily.  The last
one is cut where the window ends and its rest stays in the index, so windows are
full.  What remains at the end of a shard is cut into sequences whose lengths are
powers of two.

Texts are encoded once and stored as token ids; one shuffle then brings each
shard together.  Shards do not depend on how the table is dealt into files.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.llm.similar_groups import Weights, corpus_weights, group_finder
from moodtide.llm.tokens import TEXTS_AT_ONCE, forget_tokenizers, token_ids
from moodtide.session import stored

PACKED = "sequence_id long, offset long, doc_id long, start long, length long, doc_tokens long, token_ids binary"
# Terms of a seed that are looked up: those with the highest weights.
QUERY_TERMS = 16
# A shard ends at this many tokens; groups are made to have three quarters of it.
SHARD_TOKENS = 1 << 22


class Index:
    """BM25 weights of the terms of each document, and postings by term."""

    def __init__(self, tokens: np.ndarray, sizes: np.ndarray, weights: Weights):
        doc, self.term, self.weight = weights(tokens, sizes)
        self.of_doc = np.searchsorted(doc, np.arange(len(sizes) + 1))
        order = np.argsort(self.term, kind="stable")
        self.docs, self.weights = doc[order], self.weight[order]
        self.of_term = np.r_[0, np.cumsum(np.bincount(self.term))]
        self.n = len(sizes)

    def neighbours(self, seed: int, unused: np.ndarray) -> np.ndarray:
        """Unused documents that share a chosen term with ``seed``, best first."""
        own = slice(self.of_doc[seed], self.of_doc[seed + 1])
        terms, weights = self.term[own], self.weight[own]
        if len(terms) > QUERY_TERMS:
            terms = terms[np.argpartition(-weights, QUERY_TERMS)[:QUERY_TERMS]]
        score = np.zeros(self.n)
        for t in terms:
            found = slice(self.of_term[t], self.of_term[t + 1])
            score[self.docs[found]] += self.weights[found]
        found = np.flatnonzero((score > 0) & unused)
        return found[np.argsort(-score[found], kind="stable")]


def fill_windows(index: Index, sizes: np.ndarray, window: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of ``(document, start, length)`` that hold every token once."""
    done = np.zeros(len(sizes), np.int64)  # tokens of each document that are placed
    unused = sizes > 0
    sequences, seed = [], 0
    while True:
        while seed < len(sizes) and not unused[seed]:
            seed += 1
        if seed == len(sizes):
            return sequences
        pieces, room = [], window

        def place(doc: int) -> None:
            nonlocal room
            length = int(min(room, sizes[doc] - done[doc]))
            pieces.append((doc, int(done[doc]), length))
            done[doc] += length
            room -= length
            unused[doc] = done[doc] < sizes[doc]

        place(seed)
        first = seed
        if room:
            for doc in index.neighbours(first, unused):
                place(doc)
                if not room:
                    break
        while room and seed < len(sizes):  # no neighbour is left: go on in order
            if unused[seed]:
                place(seed)
            else:
                seed += 1
        sequences += [pieces] if not room else powers_of_two(pieces)


def powers_of_two(pieces: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int]]]:
    """Cut a sequence into ones whose lengths are powers of two, longest first."""
    rest, out = sum(p[2] for p in pieces), []
    pieces = pieces[::-1]
    while rest:
        room, own = 1 << (rest.bit_length() - 1), []
        rest -= room
        while room:
            doc, start, length = pieces.pop()
            if length > room:
                pieces.append((doc, start + room, length - room))
                length = room
            own.append((doc, start, length))
            room -= length
        out.append(own)
    return out


def encoded(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """``doc_id, size, token_ids`` of rows of an id and a text, ``end_id`` included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some = batch.slice(lo, TEXTS_AT_ONCE)
                tokens, counts = token_ids(tokenizer).encode(some.column(1).cast(pa.binary()).to_pylist())
                tokens = np.insert(tokens, np.cumsum(counts), end_id).astype("<u4")
                own = [tokens[lo:hi].tobytes() for lo, hi in pairwise(np.r_[0, np.cumsum(counts + 1)])]
                yield pa.RecordBatch.from_arrays([some.column(0), pa.array(counts + 1, pa.int64()), pa.array(own, pa.binary())], ["doc_id", "size", "token_ids"])

    return docs.mapInArrow(run, "doc_id long, size long, token_ids binary")


def pack(
    docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1, shard_tokens: int = SHARD_TOKENS,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Pieces of packed sequences; every token of every document is in one.

    A document is its ids without added tokens, then ``end_id``.  A piece holds
    ``length`` ids of its document from place ``start`` (``token_ids``: unsigned
    little-endian 32-bit numbers) and stands at ``offset`` of its sequence.
    ``doc_tokens`` counts the ids of the document with the end id.  Sequences
    have ``window`` ids, or a power of two at the end of a shard, so none needs
    padding.  A null or empty text is the end id alone.  Null and repeated ids
    are carried along: each row is a document of its own.  Other columns are not
    read, and an empty table gives no rows.
    """
    rows = encoded(docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")), tokenizer, end_id)
    rows = stored(rows.withColumn("mark", F.xxhash64("doc_id", "token_ids")), "token_ids")
    weights = corpus_weights(rows)
    grouped = group_finder(rows, weights, shard_tokens * 3 // 4)(rows)

    def shard(ids, parts, sizes, first):
        ends = np.cumsum(sizes)
        starts = ends - sizes
        tokens = np.concatenate(parts)
        rows = []
        for k, sequence in enumerate(fill_windows(Index(tokens, sizes, weights), sizes, window)):
            offset = 0
            for doc, start, length in sequence:
                lo = starts[doc] + start
                rows.append((first + k, offset, ids[doc], start, length, int(sizes[doc]), tokens[lo : lo + length].tobytes()))
                offset += length
        return rows

    names = [c.split()[0] for c in PACKED.split(", ")]
    types = [pa.int64()] * 6 + [pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_tokenizers()
        group, first = None, 0
        ids, parts, sizes, held = [], [], [], 0

        def out():
            nonlocal first, ids, parts, sizes, held
            rows = shard(ids, parts, np.array(sizes, np.int64), first)
            first = rows[-1][0] + 1
            ids, parts, sizes, held = [], [], [], 0
            for lo in range(0, len(rows), 4096):
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows[lo : lo + 4096]), types)], names)

        for batch in batches:
            groups = batch.column(0).to_numpy()
            cuts = {*range(0, batch.num_rows, 256), *(np.flatnonzero(np.diff(groups)) + 1).tolist(), batch.num_rows}
            for lo, hi in pairwise(sorted(cuts)):
                if ids and (groups[lo] != group or held >= shard_tokens):
                    yield from out()
                if groups[lo] != group:
                    group, first = groups[lo], int(groups[lo]) << 32
                some = batch.slice(lo, hi - lo)
                ids += some.column(1).to_pylist()
                sizes += some.column(2).to_pylist()
                parts.append(np.frombuffer(b"".join(some.column(3).to_pylist()), "<u4"))
                held += len(parts[-1])
        if ids:
            yield from out()

    together = grouped.repartition("group").sortWithinPartitions("group", "doc_id", "mark")
    return together.select("group", "doc_id", "size", "token_ids").mapInArrow(run, PACKED)
