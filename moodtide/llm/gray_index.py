"""Pairs of close 64-bit codes, found with a Gray-order hierarchical index.

Codes are sorted by Gray rank, so neighbours in the order differ in few bits.
Runs of neighbours form nodes, runs of nodes form upper nodes, and each node
keeps the bits on which everything below it agrees.  A search walks down with
the number of differences found so far: a node adds only the differences on
the bits that its parent had not fixed, and a whole group is left as soon as
the sum passes the limit.
"""

from __future__ import annotations

import numpy as np

FAN_OUT = 8
ALL_BITS = np.uint64(0xFFFFFFFFFFFFFFFF)
# Candidate rows that one step of the search may hold at once.
STEP_ROWS = 1 << 21


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges ``[start, start + size)`` in one array."""
    ends = np.cumsum(sizes)
    if not len(ends) or not ends[-1]:
        return np.zeros(0, np.int64)
    return np.arange(ends[-1]) + np.repeat(starts - (ends - sizes), sizes)


class Level:
    """Nodes of one height: the bits they fix, and where their children are."""

    def __init__(self, fixed, pattern, group, first=None, count=None):
        self.fixed, self.pattern, self.group, self.first, self.count = fixed, pattern, group, first, count
        self.fresh = fixed  # the fixed bits that the parent leaves open

    def parents(self) -> Level:
        """The level above: runs of ``FAN_OUT`` nodes of the same group."""
        heads = np.flatnonzero(np.r_[True, self.group[1:] != self.group[:-1]])
        place = np.arange(len(self.group)) - np.repeat(heads, np.diff(np.r_[heads, len(self.group)]))
        first = np.flatnonzero(place % FAN_OUT == 0)
        count = np.diff(np.r_[first, len(self.group)])
        every = np.bitwise_and.reduceat(self.pattern, first)
        some = np.bitwise_or.reduceat(self.pattern, first)
        fixed = np.bitwise_and.reduceat(self.fixed, first) & ~(every ^ some)
        self.fresh = self.fixed & ~np.repeat(fixed, count)
        return Level(fixed, every & fixed, self.group[first], first, count)


def close_pairs(codes: np.ndarray, group: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Places ``(i, j)``, ``i < j``, of codes of the same group that differ in
    at most ``max_bits`` bits.  Rows must be sorted by group, then Gray rank."""
    if not len(codes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    levels = [Level(np.full(len(codes), ALL_BITS), codes, group)]
    while np.any(levels[-1].group[1:] == levels[-1].group[:-1]):
        levels.append(levels[-1].parents())
    top = levels[-1]
    root = np.searchsorted(top.group, group)
    sizes = np.bincount(root)[root]
    step = np.cumsum(sizes) // STEP_ROWS
    found = [
        _search(codes, levels, np.arange(lo, hi), root[lo:hi], max_bits)
        for lo, hi in zip(np.searchsorted(step, np.unique(step)), np.searchsorted(step, np.unique(step), "right"))
    ]
    return np.concatenate([i for i, _ in found]), np.concatenate([j for _, j in found])


def _search(codes, levels, query, node, max_bits):
    differ = np.zeros(len(query), np.int64)  # all members agree with their root
    for above, level in zip(levels[:0:-1], levels[-2::-1]):
        sizes = above.count[node]
        query, differ = np.repeat(query, sizes), np.repeat(differ, sizes)
        node = ranges(above.first[node], sizes)
        differ = differ + np.bitwise_count((codes[query] ^ level.pattern[node]) & level.fresh[node])
        near = differ <= max_bits
        query, node, differ = query[near], node[near], differ[near]
    later = query < node
    return query[later], node[later]


def local_roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For ``n`` places linked by pairs, the smallest place each one reaches."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, i, least)
        np.minimum.at(new, j, least)
        np.minimum.at(new, root[i], least)
        np.minimum.at(new, root[j], least)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new
