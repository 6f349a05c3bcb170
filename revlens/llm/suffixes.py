"""Suffix arrays by Larsson and Sadakane's refinement, with numpy.

Suffixes are first sorted by a few symbols packed into one integer.  Their
ranks then double the sorted length again and again, and only groups that are
still tied are sorted on.
"""

from __future__ import annotations

import numpy as np


def packed_symbols(text: np.ndarray, most: int) -> tuple[np.ndarray, int, int]:
    """From each place on, up to ``most`` symbols in one integer; how many, and the
    bits of each.  Symbols after a 0 are 0 too."""
    bits = max(int(text.max(initial=0)).bit_length(), 1)
    width = max(1, min(62 // bits, most))
    padded = np.append(text, np.zeros(width, text.dtype)).astype(np.int64)
    packed = np.zeros(len(text), np.int64)
    alive = np.ones(len(text), bool)
    for k in range(width):
        symbol = padded[k:k + len(text)]
        alive &= symbol > 0
        packed = packed << bits | symbol * alive
    return packed, width, bits


def sort_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """The places of all suffixes of ``text`` in their order.

    ``text`` holds integers from 0 on; a 0 ends the suffixes before it and
    starts none.  Suffixes are told apart by their first ``depth`` symbols at
    least.  Equal ones keep the order of their places.
    """
    places = np.flatnonzero(text)
    if not len(places):
        return places
    packed, width, _ = packed_symbols(text, depth)
    packed = packed[places]
    ranks = np.zeros(len(text) + depth * 2, np.int64)
    ends = np.append(np.flatnonzero(text == 0), len(text))
    order = np.argsort(packed, kind="stable")
    sorted_, packed = places[order], packed[order]
    new = np.append(True, packed[1:] != packed[:-1])
    group = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    ranks[sorted_] = group + 1
    length = width
    tied = np.flatnonzero(~(new & np.append(new[1:], True)))
    left = np.zeros(len(text), np.int64)
    left[places] = ends[np.searchsorted(ends, places)] - places
    while length < depth:
        tied = tied[left[sorted_[tied]] >= length]  # shorter ones are equal to their ends
        if not len(tied):
            break
        at, own = sorted_[tied], group[tied]
        key = own * (len(ranks) + 1) + ranks[at + length]
        order = np.argsort(key, kind="stable")
        at, key, own = at[order], key[order], own[order]
        sorted_[tied] = at
        new = np.append(True, key[1:] != key[:-1])
        group[tied] = np.maximum.accumulate(np.where(new, tied, 0))
        ranks[at] = group[tied] + 1
        tied = tied[~(new & np.append(new[1:], True))]
        length *= 2
    return sorted_


def common_prefixes(text: np.ndarray, order: np.ndarray, begins: np.ndarray,
                    counts: np.ndarray) -> np.ndarray:
    """Length of what each suffix in ``order`` shares with the one before it.

    Only the ``counts`` suffixes from each of ``begins`` on are compared; others
    get 0.  By Kasai's method, moving a suffix by one symbol loses at most one of
    its common symbols.  All runs move along together.
    """
    before = np.full(len(text) + 1, -1, np.int64)
    before[order[1:]] = order[:-1]
    shared = np.zeros(len(text) + 1, np.int64)
    # Compare several symbols at a time, then the last few one by one.
    packed, width, bits = packed_symbols(text, len(text))
    steps = ((width, np.append(packed, 0), (1 << bits) - 1), (1, np.append(text, 0), -1))
    runs = np.argsort(-counts, kind="stable")
    begins, falling = begins[runs], -counts[runs]
    known = np.zeros(len(runs), np.int64)
    for step in range(int(counts.max()) if len(counts) else 0):
        n = int(np.searchsorted(falling, -step))
        at = begins[:n] + step
        other = before[at]
        known = np.maximum(known[:n] - 1, 0)
        known[other < 0] = 0
        for size, symbols, last in steps:
            going = np.flatnonzero(other >= 0)
            while len(going):
                far = known[going]
                symbol = symbols[at[going] + far]
                going = going[(symbol == symbols[other[going] + far]) & (symbol & last > 0)]
                known[going] += size
        shared[at] = known
    return shared[order]
