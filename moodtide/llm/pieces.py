"""SentencePiece encoding and decoding of whole batches with a suffix array.

The distinct words of a batch are joined to one text, and its suffixes are
sorted.  A binary search finds the range of suffixes that begin with a piece, and
so all its occurrences, for every piece of the vocabulary at once.  Each occurrence
is an edge over the text.  The edges are sorted by word and relaxed: of those that
join two neighbouring symbols of a word, the one with the best score, and of equal
ones the first, is applied, until none is left.  That is the order in which a BPE model merges, so the ids
equal those of the ``sentencepiece`` library.

Works with BPE models that fall back to bytes and whose pieces hold no space
after another character and no line end beside one; others are refused.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from moodtide.llm.gray_index import ranges
from moodtide.llm.tokens import Remembered

SPACE = "▁"
REMEMBERED = 300_000
# One search for all pieces serves the new words of so many texts.
TEXTS_AT_ONCE = 1024
WORDS_AT_ONCE = 50_000  # below 2 ** 16, so that they sort fast
# Decoding needs several numbers for each byte of its texts.
DECODED_AT_ONCE = 128


def points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)


def packed(codes: np.ndarray, bits: int, count: int) -> np.ndarray:
    """For each place, the codes of ``count`` characters from there as one number."""
    padded, keys = np.r_[codes, np.zeros(count, np.int64)], np.zeros(len(codes), np.int64)
    for i in range(count):
        keys = keys << bits | padded[i : i + len(codes)]
    return keys


def sorted_suffixes(keys: np.ndarray, known: int, length: int) -> np.ndarray:
    """Places of all suffixes in the order of their first ``length`` characters.
    ``keys`` ranks the first ``known`` ones.  Known prefixes are doubled: two ranks
    in a row rank a prefix twice as long."""
    while True:
        order = np.argsort(keys)
        if known >= length:
            return order
        rank = np.empty_like(keys)
        rank[order] = np.cumsum(np.r_[1, np.diff(keys[order]) != 0])
        keys = rank << 32
        keys[: max(0, len(rank) - known)] |= rank[known:]
        known *= 2


def first_at_least(keys: np.ndarray, order: np.ndarray, target: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    """Binary search for each target: the first of the places ``lo`` to ``hi`` in
    ``order`` whose key is not below it, or ``hi``."""
    while np.any(lo < hi):
        middle = (lo + hi) // 2
        less = (lo < hi) & (keys[order[np.minimum(middle, len(order) - 1)]] < target)
        lo, hi = np.where(less, middle + 1, lo), np.where(less, hi, middle)
    return lo


def words(texts: list[str], joined: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in a row, and how many each text has.  A word begins
    where a run of spaces does, and between bytes that no piece has side by side
    (``joined`` is true for those that one has).  A line end is a word of its own."""
    encoded = [t.encode() for t in texts]
    data = np.frombuffer(b"".join(encoded), np.uint8)
    upto = np.r_[0, np.cumsum([len(t) for t in encoded])]
    begins = np.zeros(len(data) + 1, bool)
    begins[1:-1] = ~joined[data[:-1], data[1:]] & (data[1:] & 0xC0 != 0x80)  # never inside a character
    mark = SPACE.encode()
    space = np.flatnonzero(data == mark[0])
    for i in (1, 2):
        space = space[data[np.minimum(space + i, len(data) - 1)] == mark[i]]
    begins[space] = True
    begins[space[1:][np.diff(space) == len(mark)]] = False
    line = np.flatnonzero(data == ord("\n"))
    begins[line] = begins[line + 1] = begins[upto] = True
    starts = np.flatnonzero(begins[: len(data)])
    ends = pa.py_buffer(np.r_[starts, len(data)].astype(np.int64))
    return pa.Array.from_buffers(pa.large_string(), len(starts), [None, ends, pa.py_buffer(data)]), np.diff(np.searchsorted(starts, upto))


class Pieces:
    def __init__(self, path: str):
        import sentencepiece

        self.model = sp = sentencepiece.SentencePieceProcessor(model_file=path)
        size = sp.get_piece_size()
        names = [sp.id_to_piece(i) for i in range(size)]
        self.byte_ids = np.array([i for i in range(size) if sp.is_byte(i)])
        plain = [i for i in range(size) if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))]
        if len(self.byte_ids) != 256 or any(SPACE in names[i].lstrip(SPACE) or "\n" in names[i][:-1] + names[i][1:] for i in plain):
            raise ValueError("only BPE models with byte pieces and leading spaces are supported")
        self.single = np.full(0x110001, -1, np.int32)  # by character; the last place is for none
        for i in plain:
            if len(names[i]) == 1:
                self.single[ord(names[i])] = i
        joined = [i for i in plain if len(names[i]) > 1]
        self.ids, self.lengths = np.array(joined), np.array([len(names[i]) for i in joined], np.int32)
        self.longest = int(self.lengths.max())
        self.letters = np.full((len(joined), self.longest), -1, np.int32)
        for row, i in enumerate(joined):
            self.letters[row, : len(names[i])] = points(names[i])
        self.joined = np.zeros((256, 256), bool)
        for i in joined:
            spelt = np.frombuffer(names[i].encode(), np.uint8)
            self.joined[spelt[:-1], spelt[1:]] = True
        # Place of each piece in the order of merging; equal scores are equal.
        self.turn = np.unique(-np.array([sp.get_score(i) for i in joined]), return_inverse=True)[1]
        texts = [b"" if sp.is_control(i) else " ⁇ ".encode() if sp.is_unknown(i) else n.replace(SPACE, " ").encode() for i, n in enumerate(names)]
        for value, i in enumerate(self.byte_ids):
            texts[i] = bytes([value])
        self.sizes = np.array([len(t) for t in texts])
        self.starts, self.bytes = np.cumsum(self.sizes) - self.sizes, np.frombuffer(b"".join(texts), np.uint8)
        self.words = Remembered(self._words, REMEMBERED)

    def occurrences(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every place where a piece occurs in ``text``: piece row and place."""
        code = np.zeros(0x110001, np.int64)
        code[text] = 1
        code[-1] = 0  # ends words, and pads pieces
        alphabet = np.flatnonzero(code)
        code[:-1] = -1
        code[alphabet] = np.arange(1, len(alphabet) + 1)
        bits = len(alphabet).bit_length()
        at_once = 62 // bits
        keys = packed(code[text], bits, at_once)
        order = sorted_suffixes(keys, at_once, self.longest)

        letters = code[self.letters]
        piece = np.flatnonzero((letters >= 0).all(axis=1))
        letters, lengths = np.pad(letters[piece], ((0, 0), (0, at_once))), self.lengths[piece].astype(np.int64)
        digits = np.int64(1) << bits * np.arange(at_once)[::-1]
        lo, hi = np.zeros(len(piece), np.int64), np.full(len(piece), len(order))
        for start in range(0, self.longest, at_once):
            longer = np.flatnonzero((lengths > start) & (lo < hi))
            target = letters[longer, start : start + at_once] @ digits
            beyond = target + (1 << bits * np.maximum(0, start + at_once - lengths[longer]))
            ahead = np.r_[keys[start:], np.zeros(min(start, len(keys)), np.int64)]
            begin, end = lo[longer], hi[longer]
            lo[longer] = first_at_least(ahead, order, target, begin, end)
            hi[longer] = first_at_least(ahead, order, beyond, begin, end)
        count = hi - lo
        return np.repeat(piece, count), order[ranges(lo, count)].astype(np.int32)

    def _words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        parts = [self._some_words(words[lo : lo + WORDS_AT_ONCE]) for lo in range(0, len(words), WORDS_AT_ONCE)]
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])

    def _some_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.array([len(w) for w in words])
        # A number that is no character ends each word, so no piece crosses it.
        text = np.insert(points("".join(words)), np.cumsum(sizes), -1)
        word = np.repeat(np.arange(len(words), dtype=np.int32), sizes + 1)
        piece, start = self.occurrences(text)
        order = np.argsort(word[start].astype(np.uint16), kind="stable")
        piece, start = piece[order], start[order]
        end, of, turn = start + self.lengths[piece], word[start], self.turn[piece] << 32 | start

        symbol = self.single[text]
        cut = np.ones(len(text), bool)  # places where a symbol begins
        after = np.arange(1, len(text) + 1, dtype=np.int32)  # where it ends
        while True:
            middle = after[start]
            best = np.flatnonzero(after[middle] == end)  # joins exactly two symbols
            if not len(best):
                break
            heads = np.flatnonzero(np.r_[True, np.diff(of[best]) != 0])
            first = np.minimum.reduceat(turn[best], heads)
            best = best[turn[best] == np.repeat(first, np.diff(np.r_[heads, len(best)]))]
            cut[middle[best]] = False
            after[start[best]] = end[best]
            symbol[start[best]] = self.ids[piece[best]]
            going = np.zeros(len(words), bool)
            going[of[best]] = True
            keep = going[of] & cut[start] & cut[end] & (after[start] < end)
            piece, start, end, of, turn = piece[keep], start[keep], end[keep], of[keep], turn[keep]

        place = np.flatnonzero(cut & (text >= 0))
        ids, owner = symbol[place], word[place]
        if (ids < 0).any():  # characters without a piece are written as bytes
            spelt = [self.byte_ids[list(chr(text[p]).encode())] if i < 0 else [i] for p, i in zip(place, ids)]
            owner, ids = np.repeat(owner, [len(s) for s in spelt]), np.concatenate(spelt)
        return ids.astype(np.uint32), np.bincount(owner, minlength=len(words))

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        parts = [self.words(*words([self.model.normalize(t) if t else "" for t in texts[lo : lo + TEXTS_AT_ONCE]], self.joined)) for lo in range(0, len(texts), TEXTS_AT_ONCE)]
        return np.concatenate([np.zeros(0, np.uint32), *(p[0] for p in parts)]), np.concatenate([np.zeros(0, np.int64), *(p[1] for p in parts)])

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The texts of runs of ids.  The space that encoding puts first goes."""
        texts, upto = [], np.r_[0, np.cumsum(counts)]
        for lo in range(0, len(counts), DECODED_AT_ONCE):
            part = upto[lo : lo + DECODED_AT_ONCE + 1]
            own = ids[part[0] : part[-1]]
            sizes = self.sizes[own]
            data = self.bytes[ranges(self.starts[own], sizes)].tobytes()
            ends = np.r_[0, np.cumsum(sizes)][part - part[0]]
            texts += [data[a:b].decode("utf-8", "replace").removeprefix(" ") for a, b in zip(ends[:-1], ends[1:])]
        return texts


_loaded: dict[str, Pieces] = {}


def load(path: str) -> Pieces:
    """The model of ``path``, which a Python worker loads once."""
    if path not in _loaded:
        _loaded[path] = Pieces(path)
    return _loaded[path]


def encoder(path: str) -> Callable[[Column | str], Column]:
    """A function of a text column: the piece ids of each whole text.  A null
    text counts as empty and has none."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        ids, counts = load(path).encode(texts.to_pylist())
        return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32)), pa.array(ids.astype(np.int32)))

    return encode


def decoder(path: str) -> Callable[[Column | str], Column]:
    """A function of a column of piece ids: the text.  Null ids give null."""

    @F.arrow_udf("string")
    def decode(pieces: pa.Array) -> pa.Array:
        counts = pieces.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        texts = load(path).decode(pieces.flatten().to_numpy(zero_copy_only=False), counts)
        return pa.array([t if v else None for t, v in zip(texts, pieces.is_valid().to_pylist())], pa.string())

    return decode
