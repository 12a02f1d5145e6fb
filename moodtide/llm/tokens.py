"""Token ids of whole texts, as the ``tokenizers`` library gives them.

Most words of a corpus repeat.  For a tokenizer that drops white space, the ids
of a text are the ids of its space-separated chunks in a row, so each distinct
chunk is encoded once and looked up afterwards.  New chunks are encoded many at
a time, joined by a special token that marks where one ends.  A tokenizer that
keeps white space gets whole texts.

Chunks in Latin letters are merged by ``tiktoken`` where the vocabulary allows it
(see :class:`LatinWords`), which takes a fraction of the time.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Callable
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from moodtide.llm.gray_index import ranges

# Distinct chunks that a worker remembers before it starts afresh.
REMEMBERED = 750_000
CHUNKS_AT_ONCE = 20_000
TEXTS_AT_ONCE = 512
# Texts that show whether white space has any part in the ids.
SPACING = ("a b", " a\n\tb ", "it's 12  x.y\r\n- z")
NORMALIZERS = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "}, {"type": "Lowercase"}]
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
SPACE, LETTER, DIGIT, SIGN, OTHER = range(5)


def latin_kinds() -> tuple[np.ndarray, np.ndarray]:
    """Kind and lower case of each character up to U+024F, and of one beyond.
    Those that need more than a look at their kind are ``OTHER``."""
    kinds = [{"L": LETTER, "N": DIGIT}.get(unicodedata.category(chr(c))[0], SIGN) for c in range(0x250)] + [OTHER]
    for c in (*range(33), *range(127, 161), ord("'"), 0x130):
        kinds[c] = OTHER
    kinds[ord(" ")] = SPACE
    return np.array(kinds, np.uint8), np.array([ord(chr(c).lower()[0]) for c in range(0x251)], np.uint32)


def letter_bytes() -> dict[str, int]:
    """The byte for each letter of a byte-level vocabulary: printable characters
    stand for themselves, the other bytes for characters from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Remembered:
    """Ids of chunks of text; ``encode`` is asked once for each distinct one.

    ``encode`` takes a list of chunks and returns all their ids in a row and how
    many each has.
    """

    def __init__(self, encode: Callable[[list], tuple[np.ndarray, np.ndarray]], most: int = REMEMBERED):
        self.encode, self.most = encode, most
        self._forget()

    def _forget(self) -> None:
        self.place: dict = {}
        self.starts, self.sizes, self.ids = (np.zeros(0, t) for t in (np.int64, np.int64, np.uint32))

    def __call__(self, chunks: pa.Array, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, given as their chunks in a row and how many each
        text has, and each text's count of ids."""
        if len(self.place) > self.most:
            self._forget()
        coded = chunks.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        place = np.fromiter(map(self.place.get, distinct, repeat(-1)), np.int64, len(distinct))
        unknown = np.flatnonzero(place < 0)
        if len(unknown):
            new = [distinct[i] for i in unknown]
            ids, sizes = self.encode(new)
            place[unknown] = np.arange(len(self.place), len(self.place) + len(new))
            self.place.update(zip(new, place[unknown].tolist()))
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
            self.sizes = np.concatenate([self.sizes, sizes])
            self.ids = np.concatenate([self.ids, ids])
        place = place[coded.indices.to_numpy()]
        sizes = self.sizes[place]
        upto, ends = np.r_[0, np.cumsum(sizes)], np.cumsum(counts)
        return self.ids[ranges(self.starts[place], sizes)], upto[ends] - upto[ends - counts]


class LatinWords:
    """Merges the words of chunks in Latin letters with ``tiktoken``.

    The vocabulary marks the last letter of a word.  Here a zero byte ends the word
    instead, and joins its letter before anything else merges.  Each token comes
    from one pair only, so the same pairs merge in the same order as in the
    ``tokenizers`` library.
    """

    def __init__(self, settings: dict):
        import tiktoken

        model, of = settings["model"], letter_bytes()
        suffix = model["end_of_word_suffix"]
        special = {t["content"] for t in settings["added_tokens"]}
        ranks = {bytes(of[c] for c in t.removesuffix(suffix)) + b"\0" * t.endswith(suffix): i for t, i in model["vocab"].items() if t not in special}
        self.kinds, self.lower = latin_kinds()
        self.space = ranks[b" "]
        self.merging = tiktoken.Encoding("words", pat_str=r"[^\x00 ]+\x00| ", mergeable_ranks=ranks, special_tokens={})

    @staticmethod
    def fit(settings: dict) -> bool:
        """Whether a tokenizer file lower-cases, splits and merges in this way."""
        model, splits = settings["model"], (settings["pre_tokenizer"] or {}).get("pretokenizers", [])
        if model["type"] != "BPE" or not model.get("end_of_word_suffix") or (settings["normalizer"] or {}).get("normalizers") != NORMALIZERS:
            return False
        if [t["type"] for t in splits] != ["Split", "ByteLevel"] or splits[0] != {"type": "Split", "pattern": {"Regex": WORDS}, "behavior": "Removed", "invert": True}:
            return False
        if splits[1]["add_prefix_space"] or splits[1]["use_regex"] or any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "ignore_merges")):
            return False
        suffix, of, vocab = model["end_of_word_suffix"], letter_bytes(), model["vocab"]
        first = sorted([vocab.get(c, -1) for c in of]) + sorted([vocab.get(c + suffix, -1) for c in of])
        merged = [vocab["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        return first + merged == list(range(len(first) + len(merged)))

    def __call__(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which chunks are in Latin letters, their ids in a row, and how many each has."""
        text = np.frombuffer((" ".join(chunks) + " ").encode("utf-32-le"), np.uint32)
        text = np.minimum(text, len(self.kinds) - 1)
        kind = self.kinds[text]
        sizes = np.diff(np.r_[-1, np.flatnonzero(kind == SPACE)])
        latin = np.maximum.reduceat(kind, np.cumsum(sizes) - sizes) < OTHER
        own = np.repeat(latin, sizes)
        text, kind = self.lower[text[own]], kind[own]
        last = np.flatnonzero((kind[:-1] != SPACE) & ((kind[:-1] != kind[1:]) | (kind[:-1] == DIGIT)))
        got = self.merging.encode_to_numpy(np.insert(text, last + 1, 0).tobytes().decode("utf-32-le"), disallowed_special=())
        ends = np.flatnonzero(got == self.space)
        return latin, np.delete(got, ends), np.diff(np.r_[-1, ends]) - 1


class TokenIds:
    """Encodes UTF-8 texts with one tokenizer file, without added tokens."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = self.tokenizer.get_added_tokens_decoder()
        marks = [(i, t) for i, t in added.items() if t.special and not (t.lstrip or t.rstrip or t.single_word)]
        self.mark, self.marker = (marks[-1][0], marks[-1][1].content) if marks else (None, None)
        self.special = [t.content for t in added.values()]
        self.drops_spaces = bool(marks) and all(self._whole(t) == sum(map(self._whole, t.split()), []) for t in SPACING)
        with open(path, encoding="utf-8") as f:
            settings = json.load(f)
        self.latin = LatinWords(settings) if self.drops_spaces and LatinWords.fit(settings) else None
        self.chunks = Remembered(self._chunks)

    def _whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        parts = [self._some([t or b"" for t in texts[lo : lo + TEXTS_AT_ONCE]]) for lo in range(0, len(texts), TEXTS_AT_ONCE)]
        if not parts:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])

    def _some(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        if self.drops_spaces:
            chunks = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
            return self.chunks(chunks.flatten(), chunks.value_lengths().to_numpy().astype(np.int64))
        found = [self._whole(t.decode()) for t in texts]
        return np.array(list(chain.from_iterable(found)), np.uint32), np.array([len(f) for f in found], np.int64)

    def _chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all chunks in a row, and how many each has."""
        parts = [self._some_chunks(chunks[lo : lo + CHUNKS_AT_ONCE]) for lo in range(0, len(chunks), CHUNKS_AT_ONCE)]
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])

    def _some_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        joined = " ".join(chunks)
        if not self.latin or any(s in joined for s in self.special):
            return self._by_library(chunks)
        latin, ids, sizes = self.latin(chunks)
        others = np.flatnonzero(~latin)
        if not len(others):
            return ids, sizes
        more, counts = self._by_library([chunks[i] for i in others])
        ids, found = np.concatenate([ids, more]), np.concatenate([sizes, counts])
        place = np.argsort(np.r_[np.flatnonzero(latin), others])
        return ids[ranges((np.cumsum(found) - found)[place], found[place])], found[place]

    def _by_library(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        odd = {i: np.array(self._whole(c), np.uint32) for i, c in enumerate(chunks) if any(s in c for s in self.special)}
        joined = self.marker.join("" if i in odd else c for i, c in enumerate(chunks))
        got = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.uint32)
        parts = np.flatnonzero(got == self.mark)
        size = np.diff(np.r_[-1, parts, len(got)]) - 1
        got = np.delete(got, parts)
        for i in sorted(odd, reverse=True):
            got = np.insert(got, size[:i].sum(), odd[i])
            size[i] = len(odd[i])
        return got, size


_loaded: dict[str, TokenIds] = {}


def token_ids(path: str) -> TokenIds:
    """The encoder of ``path``, which a Python worker loads once."""
    if path not in _loaded:
        _loaded[path] = TokenIds(path)
    return _loaded[path]


def forget_tokenizers() -> None:
    """Free the encoders of a Python worker that goes on with other work."""
    _loaded.clear()
