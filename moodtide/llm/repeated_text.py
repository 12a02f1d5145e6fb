"""Removing passages that repeat anywhere in a collection of documents.

A byte goes when some string of ``length`` bytes that covers it also starts
earlier: in a document with a smaller id, or earlier in the same one.

Equal strings must meet to be found.  Every string of ``length`` bytes has an
anchor, the short gram within it whose hash is least, and equal strings have
equal anchors.  So a document falls into pieces, each with the strings of one
anchor.  Anchors that occur once can't take part in a repeat and are left out.  Of
equal pieces all but the first go.  Where an anchor has different pieces, these go to
shards, each once, and the suffix array of a shard shows which of their strings are
equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtide.llm.parts import small_parts
from moodtide.llm.suffix_array import changes, common_prefixes, suffix_array
from moodtide.session import stored

LENGTH = 100
# Bytes of an anchor, a power of two: long enough that prose seldom repeats it by chance.
GRAM = 32
# Size of the maps of repeated anchors that all executors get: 16 MiB each.
MAP_BITS = 1 << 27
# Bytes of text in one suffix array.
SHARD = 1 << 21
# Bytes of text in which equal pieces are found before any are passed on.
PART = 1 << 24
# Bytes of text whose anchors are found at a time.
AT_ONCE = 1 << 18
PLACE = np.uint64((1 << 20) - 1)
ODD = np.uint64(0x9E3779B97F4A7C15)
# No byte of UTF-8 text has this value.
BETWEEN = b"\xff"
LAST_ID = (1 << 63) - 1
PIECE = "settled boolean, anchor long, content long, doc long, version long, lo int, hi int, piece binary"


def gram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    """A hash of the ``gram`` bytes from each place on."""
    hashes, size = (data.astype(np.uint64) + np.uint64(1)) * ODD, 1
    while size < gram:
        hashes = hashes[:-size] * ODD + hashes[size:]
        hashes ^= hashes >> np.uint64(29)
        size *= 2
    return hashes * ODD


def pieces(texts: list[bytes | None], length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, number of the text, first byte and end of every piece."""
    sizes = np.array([len(t or b"") for t in texts], np.int64)
    ends, data = np.cumsum(sizes), np.frombuffer(b"".join(t or b"" for t in texts), np.uint8)
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for lo in range(0, len(data) - length + 1, AT_ONCE):
        own = gram_hashes(data[lo : lo + AT_ONCE + length - 1], gram)
        least = own & ~PLACE | np.arange(len(own), dtype=np.uint64)  # of equal grams, the first
        size, window = 1, length - gram + 1
        while size < window:
            step = min(size, window - size)
            least = np.minimum(least[:-step], least[step:])
            size += step
        inside = np.ones(len(least), bool)
        for end in (ends[np.searchsorted(ends, lo, side="right") : np.searchsorted(ends, lo + len(least) + length)] - lo).tolist():
            inside[max(0, end - length + 1) : end] = False  # these strings would end in the next text
        start = np.flatnonzero(inside)
        place = (least[start] & PLACE).astype(np.int64)
        new = np.flatnonzero(np.r_[True, place[1:] != place[:-1]][: len(place)])
        found.append((own[place[new]], lo + start[new], lo + start[np.r_[new[1:], len(start)][: len(new)] - 1] + length))
    anchor, first, end = map(np.concatenate, zip(*found))
    text = np.searchsorted(ends, first, side="right")
    begin = (ends - sizes)[text]
    return anchor.view(np.int64), text, first - begin, end - begin


def cut(texts: list[bytes | None], text: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> list[bytes]:
    return [texts[t][a:b] for t, a, b in zip(text.tolist(), lo.tolist(), hi.tolist())]


def repeats(texts: list[bytes], order: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where strings of a shard's pieces also start earlier: number of the piece,
    first byte and end of each stretch that such strings cover.

    ``order`` ranks the documents of the pieces, ``starts`` has the places of the
    pieces in them."""
    data = np.frombuffer(BETWEEN.join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts], np.int64)
    begins = np.cumsum(sizes + 1) - sizes - 1
    suffixes = suffix_array(data)
    shared = common_prefixes(data, suffixes)[suffixes] >= length
    group = np.cumsum(~shared)
    piece = np.searchsorted(begins, suffixes, side="right") - 1
    at = suffixes - begins[piece]
    whole = at + length <= sizes[piece]
    group, piece, at = group[whole], piece[whole], at[whole]
    if not len(group):
        return piece, at, at
    seen = order[piece] << 32 | (starts[piece] + at)
    new = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    earliest = np.repeat(np.minimum.reduceat(seen, new), np.diff(np.r_[new, len(group)]))
    later = np.flatnonzero(seen > earliest)
    later = later[np.lexsort((at[later], piece[later]))]
    piece, at = piece[later], at[later]
    breaks = np.flatnonzero((piece[1:] != piece[:-1]) | (at[1:] != at[:-1] + 1)) + 1
    first, last = np.r_[0, breaks][: len(piece)], np.r_[breaks, len(piece)][: len(piece)] - 1
    return piece[first], at[first], at[last] + length


def _piece_rows(texts: DataFrame, length: int, gram: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_parts(batches, 1):
            bodies = batch.column(1).to_pylist()
            anchor, text, lo, hi = pieces(bodies, length, gram)
            content = np.fromiter(map(xxhash.xxh3_64_intdigest, cut(bodies, text, lo, hi)), np.uint64, len(text)).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(content)], ["anchor", "content"])

    return texts.select("doc", "body").mapInArrow(run, "anchor long, content long")


def _one_bit(place: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(63).cast("int"))


def _anchor_maps(texts: DataFrame, length: int, gram: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Two bit maps over hashed anchors: those that occur more than once, and those
    among them whose pieces differ."""
    often = _piece_rows(texts, length, gram).groupBy("anchor")
    often = often.agg(F.count(F.lit(1)).alias("n"), F.min("content").alias("least"), F.max("content").alias("most")).where("n > 1")
    place = F.col("anchor").bitwiseAND(bits - 1)
    mixed = F.when(F.col("least") != F.col("most"), _one_bit(place)).otherwise(0)
    words = often.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(_one_bit(place)).alias("shared"), F.bit_or(mixed).alias("mixed")).toArrow()
    maps = np.zeros((2, bits // 64), np.int64)
    maps[:, words["word"].to_numpy()] = words["shared"].to_numpy(), words["mixed"].to_numpy()
    return maps[0].view(np.uint64), maps[1].view(np.uint64)


def _is_set(held: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    place = anchor & (64 * len(held) - 1)
    return (held[place >> 6] >> (place & 63).astype(np.uint64) & np.uint64(1)).astype(bool)


def _runs(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last place of each run, given where runs begin."""
    begins = np.flatnonzero(first)
    return begins, np.r_[begins[1:], len(first)][: len(begins)] - 1


def _first_and_later(key: np.ndarray, position: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which rows begin a run of equal keys, and which lie elsewhere than the one
    that begins theirs.  Rows that repeat a document are neither."""
    first = np.ones(len(key), bool)
    first[1:] = (key[1:] != key[:-1]).any(axis=1)
    begin = np.flatnonzero(first)[np.cumsum(first) - 1]
    return first, (position != position[begin]).any(axis=1)


def _shared_pieces(texts: DataFrame, length: int, gram: int, bits: int) -> DataFrame:
    """All pieces whose anchor occurs more than once, and some others.  Those of an
    anchor whose pieces are all equal mostly come without their bytes.

    Of equal pieces in one part of the rows only the first is passed on.  What the
    others cover comes as ``settled`` stretches, dealt by document."""
    maps = texts.sparkSession.sparkContext.broadcast(_anchor_maps(texts, length, gram, bits))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared, mixed = maps.value
        for batch in small_parts(batches, 2, PART):
            bodies = batch.column(2).to_pylist()
            anchor, text, lo, hi = pieces(bodies, length, gram)
            wanted = _is_set(shared, anchor)
            anchor, text, lo, hi = anchor[wanted], text[wanted], lo[wanted], hi[wanted]
            own = cut(bodies, text, lo, hi)
            content = np.fromiter(map(xxhash.xxh3_64_intdigest, own), np.uint64, len(own)).view(np.int64)
            doc, version = (batch.column(i).to_numpy() for i in (0, 1))
            key, position = np.stack([anchor, content], 1), np.stack([doc[text], version[text], lo], 1)
            order = np.lexsort([*position.T[::-1], *key.T])
            first, later = (np.sort(order[chosen]) for chosen in _first_and_later(key[order], position[order]))
            begins, ends = _runs(changes(text[later]) | np.r_[True, lo[later][1:] > hi[later][:-1]][: len(later)])
            settled = text[later[begins]]
            text, bytes_ = text[first], pa.array([own[i] for i in first.tolist()], pa.binary(), mask=~_is_set(mixed, anchor[first]))
            yield _piece_batch(False, anchor[first], content[first], doc[text], version[text], lo[first], hi[first], bytes_)
            doc, version = doc[settled], version[settled]
            yield _piece_batch(True, doc, doc, doc, version, lo[later[begins]], hi[later[ends]], pa.nulls(len(doc), pa.binary()))

    return texts.select("doc", "version", "body").mapInArrow(run, PIECE)


def _piece_batch(settled: bool, anchor: np.ndarray, content: np.ndarray, doc: np.ndarray, version: np.ndarray, lo: np.ndarray, hi: np.ndarray, piece: pa.Array) -> pa.RecordBatch:
    columns = [np.full(len(doc), settled), anchor, content, doc, version, lo.astype(np.int32), hi.astype(np.int32)]
    return pa.RecordBatch.from_arrays([*map(pa.array, columns), piece], ["settled", "anchor", "content", "doc", "version", "lo", "hi", "piece"])


def _in_company(part: pd.DataFrame, length: int) -> pd.DataFrame:
    """The pieces that may share ``length`` bytes with another one: all shorter
    strings within so many bytes must occur twice."""
    texts = part["piece"].tolist()
    data = np.frombuffer(BETWEEN.join(texts), np.uint8)
    size = 1 << (length.bit_length() - 1)
    if len(data) < size:
        return part[:0]
    hashes = gram_hashes(data, size)
    order = hashes.argsort()
    same = ~changes(hashes[order])
    same[:-1] |= same[1:]
    alone = np.sort(order[~same])
    before, after = np.r_[-1, alone], np.r_[alone, len(hashes)]
    begin = before[after - before > length - size + 1] + 1
    last = after[after - before > length - size + 1] - 1
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    first, last = np.searchsorted(ends, begin, side="right"), np.searchsorted(ends, last, side="right")
    touched = np.cumsum(np.bincount(first, minlength=len(texts) + 1) - np.bincount(last + 1, minlength=len(texts) + 1)[: len(texts) + 1])
    return part[touched[: len(texts)] > 0]


def _search(part: pd.DataFrame, length: int) -> pd.DataFrame:
    """Repeats between different pieces, from the suffix array of a shard."""
    rank = part.groupby(["doc", "version"]).ngroup().to_numpy()
    piece, lo, hi = repeats(part["piece"].tolist(), rank, part["lo"].to_numpy(np.int64), length)
    own = part.iloc[piece]
    return own.assign(lo=own["lo"] + lo, hi=own["lo"] + hi, piece=None)


def _repeats(shared: DataFrame, length: int, shard: int) -> DataFrame:
    """What repeats, as stretches ``doc, version, lo, hi``.

    The rows of an anchor arrive together, equal pieces one after another.  The
    different pieces of about ``shard`` bytes make a suffix array, without those that
    can't have a repeat in common with another one.  If those of one
    anchor are more, they are passed on with their bytes, for a search elsewhere."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        held, size, too_large, before = [], 0, None, None
        waiting, waiting_size = [], 0
        for rows in batches:
            yield rows[rows["settled"]]
            rows = rows[~rows["settled"]]
            if rows.empty:
                continue
            rows = pd.concat([before, rows])
            first, later = _first_and_later(rows[["anchor", "content"]].to_numpy(), rows[["doc", "version", "lo"]].to_numpy(np.int64))
            yield rows[later].assign(piece=None)
            begun = before is not None
            before = rows[first][-1:]
            first[:begun] = False  # this row was there in the last batch
            rows = rows[first & rows["piece"].notna().to_numpy()]
            if rows.empty:
                continue
            yield rows[rows["anchor"] == too_large]
            held.append(rows[rows["anchor"] != too_large])
            size += int(held[-1]["piece"].str.len().sum())
            if size >= shard:
                part = pd.concat(held)
                # The last anchor may go on in the next batch.
                open_ = part["anchor"] == part["anchor"].iloc[-1]
                waiting.append(_in_company(part[~open_], length))
                waiting_size += int(waiting[-1]["piece"].str.len().sum())
                if waiting_size >= shard:
                    yield _search(pd.concat(waiting), length)
                    waiting, waiting_size = [], 0
                held = [part[open_]]
                size = int(held[0]["piece"].str.len().sum())
                if size >= shard:
                    yield held[0]
                    held, size, too_large = [], 0, held[0]["anchor"].iloc[0]
        waiting += [_in_company(part, length) for part in held]
        if sum(map(len, waiting)):
            yield _search(pd.concat(waiting), length)

    def of_columns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (found[["doc", "version", "lo", "hi", "piece"]] for found in run(batches) if len(found))

    dealt = shared.repartition("anchor").sortWithinPartitions("anchor", "content", "doc", "version", "lo")
    return dealt.mapInPandas(of_columns, "doc long, version long, lo int, hi int, piece binary")


def _string_by_string(distinct: DataFrame, length: int) -> DataFrame:
    """The same for anchors with more text than a shard holds: all their strings
    are compared as they are, wherever they lie."""
    at = F.explode(F.sequence(F.lit(0), F.length("piece") - length)).alias("at")
    strings = distinct.select("doc", "version", "lo", "piece", at)
    strings = strings.select("doc", "version", (F.col("lo") + F.col("at")).alias("lo"), F.substring("piece", F.col("at") + 1, F.lit(length)).alias("string"))
    first = strings.groupBy("string").agg(F.min(F.struct("doc", "version", "lo")).alias("first"))
    later = strings.join(first, "string").where(F.struct("doc", "version", "lo") > F.col("first"))
    return later.select("doc", "version", "lo", (F.col("lo") + length).alias("hi"))


def _kept(texts: DataFrame) -> DataFrame:
    """Texts without what their ``covered`` stretches cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_parts(batches, 1):
            kept, spans = [], []
            for body, covered in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                merged: list[dict] = []
                for s in sorted(covered or (), key=lambda s: s["lo"]):
                    if merged and s["lo"] <= merged[-1]["hi"]:
                        merged[-1]["hi"] = max(merged[-1]["hi"], s["hi"])
                    else:
                        merged.append(s)
                edges = [0, *(x for s in merged for x in (s["lo"], s["hi"])), len(body)]
                kept.append(b"".join(body[a:b] for a, b in zip(edges[::2], edges[1::2])))
                spans.append(merged)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(b) for b in batch.column(1).to_pylist()], pa.int64()), pa.array(kept, pa.binary()), pa.array(spans, batch.schema.field(2).type)],
                ["doc_id", "n_bytes", "kept", "removed"],
            )

    return texts.mapInArrow(run, "doc_id long, n_bytes long, kept binary, removed array<struct<lo:int,hi:int>>")


def without_repeats(
    docs: DataFrame, length: int = LENGTH, gram: int = GRAM, shard: int = SHARD, map_bits: int = MAP_BITS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, n_bytes, kept, removed`` of every row of ``docs``.

    ``kept`` is the UTF-8 text without its repeats, as bytes, because a repeat may
    begin or end within a character; ``removed`` lists the stretches ``[lo, hi)``
    taken out, in order and apart.  A null text is empty.  Rows without an id come
    after all others.  Rows that repeat an id come in an order fixed by their texts,
    and rows equal in id and text count as one document.  Texts shorter than
    ``length`` are kept whole.  Other columns are not read.

    The maps of repeated anchors have ``map_bits`` bits, a power of two, however many
    documents there are.  When they fill up, pieces that occur once are moved along
    with the others; the result stays the same.
    """
    body = F.coalesce(text_col, F.lit("")).cast("binary")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), body.alias("body"))
    texts = texts.withColumns({"doc": F.coalesce("doc_id", F.lit(LAST_ID)), "version": F.xxhash64("body")})
    found = stored(_repeats(_shared_pieces(texts, length, gram, map_bits), length, shard), "repeats")
    covered = found.where("piece IS NULL").drop("piece").union(_string_by_string(found.where("piece IS NOT NULL"), length))
    covered = covered.groupBy("doc", "version").agg(F.collect_set(F.struct("lo", "hi")).alias("covered"))
    return _kept(texts.join(covered, ["doc", "version"], "left").select("doc_id", "body", "covered"))
