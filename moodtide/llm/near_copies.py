"""Near copies of documents by SimHash fingerprints.

Every document gets a 64-bit fingerprint of its word shingles.  Documents are
linked when their fingerprints differ in few bits, and linked documents form a
component.  Only distinct fingerprints are compared.

The index is hierarchical.  Its upper nodes are masked bit patterns: with
fingerprints cut into ``max_bits + 2`` blocks, two close ones agree on at least
two blocks, so they meet in the node of some pair of blocks.  A node that holds
very many fingerprints is split the same way on its open bits, which bounds the
size of a node without leaving out a pair.  Below, each node is searched with
:mod:`moodtide.llm.gray_index`.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtide.llm.components import components
from moodtide.llm.gray_index import close_pairs, gray_rank, local_roots
from moodtide.session import stored

SEED = 42
# A node with more fingerprints than this is split on its open bits.
NODE_SIZE = 4096
# Nodes with so few open bits cannot hold more than 65,536 fingerprints.
FEW_OPEN_BITS = 16


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """SimHash of UTF-8 text: A-Z are lower-cased, words end at ASCII white
    space, and a bit is set when over half of the shingle hashes have it.
    A text shorter than a shingle is one shingle; one without words gives 0."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        shingles, n = iter([tuple(words)]), 1
    else:
        shingles, n = zip(*(words[i:] for i in range(shingle))), len(words) - shingle + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8", n)
    ones = np.zeros(64, np.int64)
    for lo in range(0, n, 1 << 16):
        ones += np.unpackbits(hashes[lo : lo + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``doc_id, code``: the fingerprint of every document as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.array([fingerprint(t, shingle) for t in batch.column(1).cast(pa.binary()).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes.view(np.int64))], ["doc_id", "code"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, code long")


def block_masks(bits: int, max_bits: int) -> list[int]:
    """Masks of two of the ``max_bits + 2`` blocks that the set bits of
    ``bits`` are cut into.  Codes with at most ``max_bits`` differences agree
    under one of them at least."""
    places = np.array([i for i in range(64) if bits >> i & 1])
    blocks = [sum(1 << int(i) for i in part) for part in np.array_split(places, max_bits + 2)]
    return [a | b for a, b in combinations(blocks, 2)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _masks(masks: list[int]) -> Column:
    return F.array(*[F.lit(_signed(m)).cast("long") for m in masks])


def index_rows(codes: DataFrame, max_bits: int, node_size: int = NODE_SIZE) -> DataFrame:
    """``mask, pattern, code, vertex``: each fingerprint under the nodes where
    it can meet a close one.  Nodes of a single fingerprint are left out."""
    masks = block_masks((1 << 64) - 1, max_bits)
    rows = codes.select("code", "vertex", F.explode(_masks(masks)).alias("mask"))
    while True:
        rows = rows.withColumn("pattern", F.col("code").bitwiseAND(F.col("mask")))
        sizes = rows.groupBy("mask", "pattern").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
        rows = rows.join(sizes, ["mask", "pattern"])
        if 64 - min(m.bit_count() for m in masks) <= FEW_OPEN_BITS:
            return rows.drop("size")
        finer = {m: [m | x for x in block_masks(((1 << 64) - 1) & ~m, max_bits)] for m in masks}
        split = F.create_map(*[c for m, below in finer.items() for c in (F.lit(_signed(m)).cast("long"), _masks(below))])
        below = F.when(F.col("size") > node_size, split[F.col("mask")]).otherwise(F.array("mask"))
        rows = rows.select("code", "vertex", F.explode(below).alias("mask"))
        masks = [x for below in finer.values() for x in below]


def links(rows: DataFrame, max_bits: int) -> DataFrame:
    """``a, b``: vertices linked by close fingerprints.  A node gives a star
    around the first member of each group of linked ones, not all pairs."""

    def stars(mask, pattern, code, vertex):
        node = np.cumsum(np.r_[0, (mask[1:] != mask[:-1]) | (pattern[1:] != pattern[:-1])])
        code = code.view(np.uint64)
        order = np.lexsort((gray_rank(code), node))
        root = local_roots(len(code), *close_pairs(code[order], node[order], max_bits))
        linked = np.flatnonzero(root != np.arange(len(root)))
        vertex = vertex[order]
        return pa.RecordBatch.from_arrays([pa.array(vertex[linked]), pa.array(vertex[root[linked]])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 4
        for batch in batches:
            cols = [np.concatenate([h, c.to_numpy(zero_copy_only=False)]) for h, c in zip(held, batch.columns)]
            if not len(cols[0]):
                continue
            # The last node may go on in the next batch.
            cut = int(np.argmax((cols[0] == cols[0][-1]) & (cols[1] == cols[1][-1])))
            held = [c[cut:] for c in cols]
            if cut:
                yield stars(*(c[:cut] for c in cols))
        if len(held[0]):
            yield stars(*held)

    keyed = rows.select("mask", "pattern", "code", "vertex").repartition("mask", "pattern")
    return keyed.sortWithinPartitions("mask", "pattern").mapInArrow(run, "a long, b long")


def near_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = 3,
    max_bits: int = 2,
    node_size: int = NODE_SIZE,
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    ``fingerprint`` is 16 hex digits; ``component_id`` is the smallest id that
    can be reached over links of at most ``max_bits`` differing bits, the
    document itself included.  Null and blank texts have fingerprint 0 and are
    linked like any other.  Rows that repeat an id are each linked by their own
    text.  Rows without an id keep their fingerprint and have a null component.  An empty
    table gives no rows, and other columns of ``docs`` are not read.
    """
    codes = stored(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    distinct = stored(codes.where("doc_id IS NOT NULL").groupBy("code").agg(F.min("doc_id").alias("vertex")), "codes")
    near = links(index_rows(distinct, max_bits, node_size), max_bits)
    of_vertex = components(near, "a", "b")
    of_code = distinct.join(of_vertex, "vertex", "left").select("code", F.coalesce("component", "vertex").alias("component_id"))
    return codes.join(stored(of_code, "components"), "code", "left").select(
        "doc_id",
        F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )


def without_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """``docs`` with one document of each component: the one with the smallest
    id.  Rows that repeat an id stay or go together, and rows without an id all
    stay."""
    found = near_copies(docs, id_col, text_col, **settings)
    stays = F.max(F.col("component_id") == F.col("doc_id")).alias("_stays")
    gone = found.groupBy(F.col("doc_id").alias("_near_copy")).agg(stays).where("NOT _stays").select("_near_copy")
    return docs.join(gone, docs[id_col] == gone["_near_copy"], "left_anti")
