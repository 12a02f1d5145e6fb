"""Suffix arrays by induced sorting, and permuted common prefixes.

A suffix is smaller or larger than the one after it.  The leftmost smaller ones
are few; once they are in order, one scan puts all larger suffixes in order and a
second one all smaller ones.  The same two scans order the substrings between
leftmost smaller places, and where those repeat, the string of their names is
sorted first, in the same way.  Each scan takes as many buckets at a time as
don't feed one another.
"""

from __future__ import annotations

import numpy as np

NEVER = np.iinfo(np.int32).max
# A bucket with more places than this is scanned on its own.
LARGE = 512


def changes(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it, or is the first."""
    new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return new


def is_smaller(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next; the last one counts as so."""
    step = np.sign(np.diff(text.astype(np.int32)))
    places = np.where(step != 0, np.arange(len(step)), len(step))
    decides = np.minimum.accumulate(places[::-1])[::-1]
    return np.r_[np.r_[step, 1][decides] > 0, True]


def induced(keys: np.ndarray, wanted: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All ``wanted`` places in scan order, given the others that start runs.

    Buckets are scanned by key; each holds its wanted places and then its seeds.
    Whatever is scanned puts the place before it, if wanted, next in its bucket.
    """
    top = int(keys.max()) + 1
    feeds = np.full(len(keys), NEVER, np.int32)  # the bucket that a scanned place adds to
    feeds[1:][wanted[:-1]] = keys[:-1][wanted[:-1]]
    starts = np.r_[0, np.cumsum(np.bincount(keys[wanted], minlength=top))]
    ends = starts[:-1].copy()
    out = np.full(starts[-1], -1, np.int32)
    seed_starts = np.searchsorted(keys[seeds], np.arange(top + 1))
    places = np.arange(len(keys))

    def put(scanned: np.ndarray, bucket: np.ndarray) -> None:
        live = bucket != NEVER
        scanned, bucket = scanned[live], bucket[live]
        if not len(scanned):
            return
        order = bucket.argsort(kind="stable") if top >= 1 << 16 else bucket.astype(np.uint16).argsort(kind="stable")
        bucket, scanned = bucket[order], scanned[order]
        begins = changes(bucket).nonzero()[0]
        sizes = np.empty_like(begins)
        np.subtract(begins[1:], begins[:-1], out=sizes[:-1])
        sizes[-1] = len(bucket) - begins[-1]
        fed = bucket[begins]
        out[(ends[fed] - begins).repeat(sizes) + places[: len(bucket)]] = scanned - 1
        ends[fed] += sizes

    at, ahead = 0, 1
    while at < top:
        if ends[at] - starts[at] + seed_starts[at + 1] - seed_starts[at] > LARGE:
            stop = at
        else:
            to = min(top, at + ahead)
            own = out[starts[at] : starts[to]]
            both = np.concatenate([own[own >= 0], seeds[seed_starts[at] : seed_starts[to]]])
            if not len(both):
                at, ahead = to, 2 * ahead
                continue
            bucket = keys[both]
            if to > at + 1:
                order = bucket.argsort(kind="stable")
                both, bucket = both[order], bucket[order]
            fed = feeds[both]
            least = np.minimum.accumulate(fed)
            early = least <= bucket
            stop = min(to, int(least[np.argmax(early)] if early.any() else least[-1]))
        if stop > at:
            few = np.searchsorted(bucket, stop)
            put(both[:few], fed[:few])
            at, ahead = stop, 2 * ahead if stop == to else max(1, stop - at)
            continue
        # One bucket alone: it may feed itself, as a repeated letter does, wave by wave.
        wave = out[starts[at] : ends[at]]
        while len(wave := wave[feeds[wave] == at] - 1):
            out[ends[at] : ends[at] + len(wave)] = wave
            ends[at] += len(wave)
        both = np.concatenate([out[starts[at] : ends[at]], seeds[seed_starts[at] : seed_starts[at + 1]]])
        fed = feeds[both]
        put(both, np.where(fed == at, NEVER, fed))
        at, ahead = at + 1, 1
    return out


def both_scans(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The larger and the smaller suffixes, each in order, from ``leftmost`` ones in order."""
    larger = induced(text, ~smaller, leftmost)
    wanted = smaller.copy()
    wanted[-1] = False
    falling = induced(text.max() - text, wanted, larger[::-1])
    return larger, np.r_[np.int32(len(text) - 1), falling[::-1]]


def names_of(text: np.ndarray, ends: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Whether each of the ordered substrings differs from the one before it.

    ``ends`` has the last place of the substring that begins at a place."""
    a, b = ordered[:-1], ordered[1:]
    size = ends[b] - b
    differs = size != ends[a] - a
    open_ = np.flatnonzero(~differs)
    step = 0
    while len(open_):
        equal = text[a[open_] + step] == text[b[open_] + step]
        differs[open_[~equal]] = True
        open_ = open_[equal & (size[open_] > step)]
        step += 1
    return np.r_[True, differs]


def sorted_suffixes(text: np.ndarray) -> np.ndarray:
    """The suffix array of a string whose last letter is its only smallest one."""
    if len(text) < 2:
        return np.arange(len(text), dtype=np.int32)
    smaller = is_smaller(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]).astype(np.int32) + 1
    if len(leftmost) > 1:
        by_letter = leftmost[np.argsort(text[leftmost], kind="stable")]
        _, ordered = both_scans(text, smaller, by_letter)
        place = np.full(len(text), -1, np.int32)
        place[leftmost] = np.arange(len(leftmost))
        ordered = ordered[place[ordered] >= 0]
        ends = np.zeros(len(text), np.int32)
        ends[leftmost] = np.r_[leftmost[1:], leftmost[-1]]
        names = np.cumsum(names_of(text, ends, ordered), dtype=np.int32) - 1
        if names[-1] + 1 < len(leftmost):
            named = np.empty(len(leftmost), np.int32)
            named[place[ordered]] = names
            ordered = leftmost[sorted_suffixes(named)]
        leftmost = ordered
    larger, rest = both_scans(text, smaller, leftmost)
    both = np.concatenate([larger, rest])
    return both[np.argsort(text[both], kind="stable")]


def suffix_array(data: np.ndarray) -> np.ndarray:
    """The places of ``data``, an array of small whole numbers from 0, in the
    order of the suffixes that begin there."""
    return sorted_suffixes(np.r_[data.astype(np.int32) + 1, np.int32(0)])[1:]


def common_prefixes(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """For each place in text order, how many letters its suffix shares with the
    one before it in the suffix array.

    From one place to the next this falls by one at most, and by exactly one
    where the letters before both suffixes are equal.  Letters are compared at
    the other places only."""
    n = len(data)
    before = np.full(n, -1, np.int64)
    before[suffixes[1:]] = suffixes[:-1]
    follows = before > 0
    follows[:1] = False
    at = np.flatnonzero(follows)
    follows[at] = data[at - 1] == data[before[at] - 1]
    own = np.flatnonzero(~follows & (before >= 0))
    other, step, shared = before[own], 0, np.zeros(n, np.int64)
    while len(own):
        inside = np.maximum(own, other) + step < n
        equal = inside & (data[np.where(inside, own + step, 0)] == data[np.where(inside, other + step, 0)])
        shared[own[~equal]] = step
        own, other = own[equal], other[equal]
        step += 1
    reach = np.where(follows, 0, shared + np.arange(n))
    return np.maximum.accumulate(reach) - np.arange(n)
