"""Aligning the tokens that two tokenizers make of the same texts.

A token of one tokenizer is linked to a token of the other when they share a
byte.  With a row for each token and a column for each byte, that is the product
of one incidence matrix with the transpose of the other.  Places where tokens of
both end cut a text into groups, and the same product over groups instead of
bytes gives the tokens that share one.

Both tokenizers end a token wherever a single space begins a new word.  So texts
are aligned word by word, each distinct word once.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtide.llm.gray_index import ranges
from moodtide.llm.parts import small_parts
from moodtide.llm.tokens import letter_bytes
from moodtide.session import stored

# How byte-level BPE splits a text before it merges bytes.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SINGLE_SPACE = re.compile(r"(?<=[^ ]) (?=\S)")
OTHER_SPACES = re.compile(r"^ | \s| $")
BEYOND_LATIN = re.compile("[^\0-ɏ]")
# Distinct words that a worker remembers before it starts afresh.
REMEMBERED = 250_000
# Pairs of token ids whose counts are sent to all executors, at most.
COMMON_PAIRS = 1 << 20


class Csr(NamedTuple):
    """A sparse matrix of ones: the columns of row ``i`` are
    ``columns[starts[i] : starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray
    width: int

    def transposed(self) -> Csr:
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        order = np.argsort(self.columns, kind="stable")
        return Csr(np.r_[0, np.cumsum(np.bincount(self.columns, minlength=self.width))], rows[order], len(self.starts) - 1)


def product(a: Csr, b: Csr) -> Csr:
    """Where ``a`` times ``b`` is not zero, row by row: the rows of ``b`` that a
    row of ``a`` names are put together, and equal columns become one."""
    sizes = np.diff(b.starts)[a.columns]
    columns = b.columns[ranges(b.starts[a.columns], sizes)]
    rows = np.repeat(np.repeat(np.arange(len(a.starts) - 1), np.diff(a.starts)), sizes)
    places = rows * b.width + columns
    if np.any(places[1:] < places[:-1]):
        places.sort()
    places = places[np.r_[True, places[1:] != places[:-1]][: len(places)]]
    rows, columns = np.divmod(places, max(b.width, 1))
    return Csr(np.r_[0, np.cumsum(np.bincount(rows, minlength=len(a.starts) - 1))], columns, b.width)


def incidence(sizes: np.ndarray) -> Csr:
    """Tokens by bytes, for tokens of these sizes in a row."""
    total = int(sizes.sum())
    return Csr(np.r_[0, np.cumsum(sizes)], np.arange(total), total)


class Vocabulary:
    """The bytes of every token of a vocabulary."""

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.names = [str(i) for i in range(len(tokens))]

    def spelled(self, ids: np.ndarray) -> np.ndarray:
        return self.bytes[ranges(self.starts[ids], self.sizes[ids])]


class ByteLevel:
    """A byte-level BPE file of the ``tokenizers`` library.

    Merging is left to ``tiktoken``, which gives the same ids in a tenth of the
    time.  Words with characters beyond the Latin blocks go to the library
    itself, since the two may know different versions of Unicode."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as f:
            vocab = json.load(f)["model"]["vocab"]
        special = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        of, tokens = letter_bytes(), [b""] * (max(vocab.values()) + 1)
        for token, i in vocab.items():
            if token not in special:
                tokens[i] = bytes(of[c] for c in token)
        self.fast = tiktoken.Encoding("byte level", pat_str=WORDS, mergeable_ranks={t: i for i, t in enumerate(tokens) if t}, special_tokens={})
        self.vocabulary = Vocabulary(tokens)

    def __call__(self, words: list[str]) -> list[list[int]]:
        merged = self.fast.encode_ordinary
        return [self.tokenizer.encode(" " + w, add_special_tokens=False).ids if BEYOND_LATIN.search(w) else merged(" " + w) for w in words]


class SpacePieces:
    """A model of the ``sentencepiece`` library that puts a space before a text."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.vocabulary = Vocabulary([bytes([int(n[3:5], 16)]) if model.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)])

    def __call__(self, words: list[str]) -> list[list[int]]:
        return self.model.encode(words, num_threads=1)


class Words:
    """The alignment of every distinct word that a worker has met."""

    def __init__(self, a_path: str, b_path: str):
        self.a, self.b = ByteLevel(a_path), SpacePieces(b_path)
        self.width = len(self.b.vocabulary.names)
        self.age = 0
        self.forget()

    def forget(self) -> None:
        self.age += 1
        self.place: dict[str, int] = {}
        self.groups: list[str] = []
        self.good = np.zeros(0, bool)
        # By word: tokens of both, groups, links, and links within groups.
        self.numbers = np.zeros((0, 5), np.int64)
        self.pair_starts, self.pairs = np.zeros(1, np.int64), np.zeros(0, np.int64)

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The places of all words, how many each text has, and whether both
        tokenizers give the text back."""
        if len(self.place) > REMEMBERED:
            self.forget()
        words = [SINGLE_SPACE.split(t) if OTHER_SPACES.search(t) else t.split(" ") for t in texts]
        new = [w for w in set().union(*words) if w not in self.place]
        if new:
            self.place.update(zip(new, range(len(self.place), len(self.place) + len(new))))
            self.learn(new)
        sizes = np.array([len(w) for w in words], np.int64)
        places = np.fromiter(map(self.place.__getitem__, chain.from_iterable(words)), np.int64, sizes.sum())
        return places, sizes, np.logical_and.reduceat(self.good[places], np.cumsum(sizes) - sizes)

    def learn(self, words: list[str]) -> None:
        sides = []
        for encode in (self.a, self.b):
            ids = encode(words)
            sides.append((np.fromiter(chain.from_iterable(ids), np.int64), np.array([len(i) for i in ids], np.int64)))
        spelled = (" " + " ".join(words)).encode()
        sizes = np.array([len(w.encode()) + 1 for w in words], np.int64)
        good = np.ones(len(words), bool)
        for encode, (ids, counts) in zip((self.a, self.b), sides):
            good &= self.spells(encode.vocabulary, ids, counts, np.frombuffer(spelled, np.uint8), sizes)
        (a_ids, a_counts), (b_ids, b_counts) = ((ids[np.repeat(good, counts)], np.where(good, counts, 0)) for ids, counts in sides)
        a, b = incidence(self.a.vocabulary.sizes[a_ids]), incidence(self.b.vocabulary.sizes[b_ids])
        links = product(a, b.transposed())
        ends = np.intersect1d(a.starts[1:], b.starts[1:], assume_unique=True)
        a_group, b_group = np.searchsorted(ends, a.starts[1:]), np.searchsorted(ends, b.starts[1:])
        a_groups, b_groups = (Csr(np.arange(len(g) + 1), g, len(ends)) for g in (a_group, b_group))
        shared = product(a_groups, b_groups.transposed())

        upto = lambda counts: np.r_[0, np.cumsum(counts)]
        a_upto, b_upto = upto(a_counts), upto(b_counts)
        group_upto = np.r_[a_group, len(ends)][a_upto]
        link_upto = links.starts[a_upto]
        row = np.repeat(np.arange(len(a_ids)), np.diff(links.starts))
        self.pairs = np.concatenate([self.pairs, a_ids[row] * self.width + b_ids[links.columns]])
        self.pair_starts = np.concatenate([self.pair_starts, self.pair_starts[-1] + link_upto[1:]])
        numbers = [a_counts, b_counts, np.diff(group_upto), np.diff(link_upto), np.diff(shared.starts[a_upto])]
        self.numbers = np.concatenate([self.numbers, np.stack(numbers, axis=1)])
        self.good = np.concatenate([self.good, good])
        a_text, b_text = (self.joined(e.vocabulary, ids, group) for e, ids, group in ((self.a, a_ids, a_group), (self.b, b_ids, b_group)))
        each = [f"{x}|{y}" for x, y in zip(a_text, b_text)]
        cuts = group_upto.tolist()
        self.groups += [";".join(each[lo:hi]) for lo, hi in zip(cuts, cuts[1:])]

    @staticmethod
    def spells(vocabulary: Vocabulary, ids: np.ndarray, counts: np.ndarray, text: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Whether the tokens of each word spell it."""
        ends = np.r_[0, np.cumsum(vocabulary.sizes[ids])][np.cumsum(counts)]
        own = np.diff(np.r_[0, ends])
        same = own == sizes
        bytes_ = vocabulary.spelled(ids)
        at = np.flatnonzero(same)
        differs = bytes_[ranges((ends - own)[at], sizes[at])] != text[ranges((np.cumsum(sizes) - sizes)[at], sizes[at])]
        same[np.repeat(at, sizes[at])[differs]] = False
        return same

    @staticmethod
    def joined(vocabulary: Vocabulary, ids: np.ndarray, group: np.ndarray) -> list[str]:
        names = [vocabulary.names[i] for i in ids.tolist()]
        cuts = [*np.flatnonzero(np.r_[True, group[1:] != group[:-1]][: len(group)]).tolist(), len(names)]
        return [names[lo] if hi == lo + 1 else ",".join(names[lo:hi]) for lo, hi in zip(cuts, cuts[1:])]


_loaded: dict[tuple[str, str], Words] = {}


def words_of(a_path: str, b_path: str) -> Words:
    """The words of a pair of tokenizers, which a Python worker loads once."""
    if (a_path, b_path) not in _loaded:
        _loaded.clear()
        _loaded[a_path, b_path] = Words(a_path, b_path)
    return _loaded[a_path, b_path]


def alignments(texts: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """The alignment of every text on its own; ``pairs`` has the ids of each link
    as one number."""
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_shared", "groups", "pairs"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_parts(batches, 1):
            words = words_of(a_path, b_path)
            places, sizes, good = words(batch.column(1).to_pylist())
            begins = np.cumsum(sizes) - sizes
            numbers = np.add.reduceat(words.numbers[places], begins) * good[:, None]
            groups, own = [], places.tolist()
            for lo, size, whole in zip(begins.tolist(), sizes.tolist(), good.tolist()):
                groups.append(";".join([words.groups[p] for p in own[lo : lo + size]]) if whole else "")
            links = np.diff(words.pair_starts)[places] * np.repeat(good, sizes)
            upto = np.r_[0, np.cumsum(links)][np.r_[0, np.cumsum(sizes)]]
            pairs = pa.ListArray.from_arrays(pa.array(upto, pa.int32()), pa.array(words.pairs[ranges(words.pair_starts[places], links)]))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, numbers.T), pa.array(groups), pairs], names)

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"doc_id {kind}, " + ", ".join(f"{x} long" for x in names[1:-2]) + ", groups string, pairs array<long>")


def pair_counts(pairs: DataFrame, width: int) -> DataFrame:
    """``pair, n, is_best``: how many links of all texts join two token ids, and
    whether no other first id has more with the second one."""
    counts = stored(pairs.groupBy("pair").agg(F.count(F.lit(1)).alias("n")).withColumn("b_id", F.col("pair") % width), "pair_counts")
    best = counts.groupBy("b_id").agg(F.max("n").alias("most"))  # no more rows than the second vocabulary
    return stored(counts.join(F.broadcast(best), "b_id").select("pair", "n", (F.col("n") == F.col("most")).alias("is_best")), "pair_counts")


def common_from(counts: DataFrame, most: int) -> int:
    """The least power of two so that at most ``most`` pairs have such a count."""
    sizes = counts.groupBy(F.floor(F.log2("n")).alias("power")).count().collect()
    least, held = 62, 0
    for power, n in sorted(map(tuple, sizes), reverse=True):
        held += n
        if held > most:
            break
        least = power
    return 1 << least


def align(
    docs: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id", text_col: str = "text",
    kept: Callable[[Column], Column] = lambda groups: groups, common: int = COMMON_PAIRS,
) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, n_shared, n_best, count_sum, groups``
    of every row of ``docs``.

    ``a_path`` is a byte-level BPE file of the ``tokenizers`` library, ``b_path`` a
    ``sentencepiece`` model; both encode the text with a space before it.  A link's
    count is how many links of all texts join the same two ids.  ``n_best`` counts
    the links whose count is the highest of their second id, ``count_sum`` adds up
    all counts, and ``n_shared`` counts pairs of tokens that share a group.
    ``groups`` lists the ids of both by group, as in ``a1,a2|b1;a3|b2,b3``;
    ``kept`` says what to keep of it.

    A text that is null or empty, or that one tokenizer does not give back byte for
    byte, has no tokens: all its numbers are 0 and ``groups`` is empty.  Null and
    repeated ids are carried along, and other columns are not read.

    Counts of the ``common`` most frequent pairs at most are sent to all executors;
    links of other pairs are joined to theirs.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    found = alignments(texts, a_path, b_path)
    found = stored(found.withColumns({"groups": kept(F.col("groups")), "row": F.monotonically_increasing_id()}), "alignments")
    links = found.select("row", F.explode("pairs").alias("pair"))
    counts = pair_counts(links, len(words_of(a_path, b_path).b.vocabulary.names))
    least = common_from(counts, common)
    frequent, rare = counts.where(F.col("n") >= least), counts.where(F.col("n") < least)
    sums = [F.sum("n").alias("count_sum"), F.count_if("is_best").alias("n_best")]
    of_row = links.join(F.broadcast(frequent), "pair").groupBy("row").agg(*sums)
    if not rare.isEmpty():
        others = links.join(F.broadcast(frequent), "pair", "left_anti").join(rare, "pair").groupBy("row").agg(*sums)
        of_row = of_row.union(others).groupBy("row").agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))
    counted = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")]
    return found.join(of_row, "row", "left").select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_shared", *counted, "groups")
