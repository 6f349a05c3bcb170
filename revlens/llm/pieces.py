"""Cut texts into a tokenizer's pieces with a finite-state transducer.

Tokenizers first split a text into pieces (a word with its leading space, a
run of digits, an English contraction) and then encode each piece by itself.
The splitting rule is compiled to a transition table whose entries say where
a piece starts.  A text is cut into equal chunks.  Each chunk yields its state
map, the end state for every start state; a parallel prefix scan composes the
maps and so gives the state in which each chunk begins.  All chunks then run
at once, one table lookup per character.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from functools import cache

import numpy as np

from revlens.llm.texts import hashes

CHUNK = 256
#: Stands between texts; no piece crosses it.
GAP = 0x110000

(END, SPACE, BLANK, NUMBER, SYMBOL, QUOTE, LETTER, ENDING, BEFORE_E, L, E) = range(11)
(FRESH, WORD, DIGITS, SYMBOLS, QUOTED, MAYBE_E, MAYBE_L, CLOSED,
 ONE_SPACE, SPACES, ONE_BLANK, BLANKS) = range(12)
STARTS_HERE, STARTS_BEFORE = 1, 2


@cache
def character_classes(any_case: bool) -> np.ndarray:
    """The class of every code point; contractions may ignore case."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], SYMBOL)
                         for c in range(GAP)), np.uint8, GAP)
    table = np.append(table, np.uint8(END))
    table[[*range(0x09, 0x0E), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
           0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = BLANK
    table[ord(" ")] = SPACE
    table[ord("'")] = QUOTE
    for letters, kind in (("stmd", ENDING), ("rv", BEFORE_E), ("l", L), ("e", E)):
        for c in letters + letters.upper() * any_case:
            table[ord(c)] = kind
    return table


def _after_boundary(kind: int) -> int:
    """The state after a character that begins a piece."""
    return {END: FRESH, SPACE: ONE_SPACE, BLANK: ONE_BLANK, NUMBER: DIGITS,
            SYMBOL: SYMBOLS, QUOTE: QUOTED}.get(kind, WORD)


def spaced_pieces(state: int, kind: int) -> tuple[int, int]:
    """Pieces keep one leading space: ``'s|'re|...| ?letters| ?digits| ?symbols|
    white space``, where the last space before a word belongs to the word."""
    letter = kind >= LETTER
    if kind == END:
        return FRESH, STARTS_HERE | STARTS_BEFORE * (state in (MAYBE_E, MAYBE_L))
    if kind in (SPACE, BLANK) and state in (ONE_SPACE, SPACES, ONE_BLANK, BLANKS):
        return (SPACES if kind == SPACE else BLANKS), 0
    if state in (ONE_SPACE, SPACES):
        joined = SYMBOLS if kind == QUOTE else _after_boundary(kind)
        return joined, STARTS_BEFORE * (state == SPACES)
    if state == BLANKS:
        return _after_boundary(kind), STARTS_HERE | STARTS_BEFORE
    return _inside(state, kind, letter, DIGITS)


def plain_pieces(state: int, kind: int) -> tuple[int, int]:
    """Pieces without white space: ``'s|'re|...|letters|one digit|symbols``."""
    if kind in (SPACE, BLANK):
        kind = END
    if kind == END:
        return FRESH, STARTS_HERE | STARTS_BEFORE * (state in (MAYBE_E, MAYBE_L))
    return _inside(state, kind, kind >= LETTER, None)


def _inside(state: int, kind: int, letter: bool, number_run: int | None) -> tuple[int, int]:
    if state == QUOTED:
        if kind in (SYMBOL, QUOTE):
            return SYMBOLS, 0
        if kind == ENDING:
            return CLOSED, 0
        if kind == BEFORE_E:
            return MAYBE_E, 0
        if kind == L:
            return MAYBE_L, 0
    if (state, kind) in ((MAYBE_E, E), (MAYBE_L, L)):
        return CLOSED, 0
    if state in (MAYBE_E, MAYBE_L):  # the quote stood alone and a word began after it
        return (WORD, STARTS_BEFORE) if letter else (
            _after_boundary(kind), STARTS_BEFORE | STARTS_HERE)
    if state == WORD and letter or state == SYMBOLS and kind in (SYMBOL, QUOTE) \
            or state == number_run and kind == NUMBER:
        return state, 0
    return _after_boundary(kind), STARTS_HERE


class Splitter:
    """A splitting rule as tables of next states and of piece starts."""

    def __init__(self, rule: Callable[[int, int], tuple[int, int]], any_case: bool):
        moves = [rule(state, kind) for state in range(12) for kind in range(11)]
        self.next = np.array([m[0] * 11 for m in moves], np.uint8)
        self.emits = np.array([m[1] for m in moves], np.uint8)
        self.classes = character_classes(any_case)

    def starts(self, points: np.ndarray) -> np.ndarray:
        """Where pieces start among code points that end with ``GAP``.

        Every ``GAP`` is a piece of its own.
        """
        n = -(-len(points) // CHUNK)
        kinds = np.zeros(n * CHUNK, np.uint8)
        kinds[:len(points)] = self.classes[points]
        steps = np.ascontiguousarray(kinds.reshape(n, CHUNK).T)
        maps = np.repeat(np.arange(12, dtype=np.uint8)[:, None] * np.uint8(11), n, axis=1)
        for step in steps:
            maps = self.next[maps + step]
        maps = np.ascontiguousarray(maps.T)
        reach = 1
        while reach < n:  # prefix scan: each map follows the one ``reach`` chunks before
            maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach] // 11, axis=1)
            reach *= 2
        state = np.zeros(n, np.uint8)
        state[1:] = maps[:-1, FRESH]
        out = np.empty((CHUNK, n), np.uint8)
        for k, step in enumerate(steps):
            at = state + step
            out[k] = self.emits[at]
            state = self.next[at]
        emitted = out.T.reshape(-1)[:len(points)]
        here = emitted & STARTS_HERE
        here[:-1] |= emitted[1:] >> 1
        return np.flatnonzero(here)


def code_points(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' code points with a ``GAP`` after each, and where each begins."""
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    lead = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=lead[1:])
    ends = lead[offsets]
    return np.insert(points, ends[1:], GAP), ends + np.arange(len(ends))


class PieceTable:
    """Values of pieces seen so far, by the pieces' hashes.

    ``encode`` gets the new pieces as strings and returns one integer array
    each, held end to end.  The table starts afresh beyond ``most`` pieces.
    """

    def __init__(self, encode: Callable[[list[str]], list[np.ndarray]], most: int = 3_000_000):
        self.encode, self.most = encode, most
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.at = np.zeros(0, np.int64)
        self.size = np.zeros(0, np.int32)
        self.values = np.zeros(0, np.int32)

    def look_up(self, points: np.ndarray, starts: np.ndarray,
                ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place and length in ``values`` of each piece ``points[start:end]``."""
        keys, where, back = np.unique(hashes(points, starts, ends),
                                      return_index=True, return_inverse=True)
        if len(self.keys) > self.most:
            self._clear()
        slot = np.searchsorted(self.keys, keys)
        known = slot < len(self.keys)
        known[known] = self.keys[slot[known]] == keys[known]
        new = np.flatnonzero(~known)
        if len(new):
            raw = points.astype("<u4", copy=False)
            got = self.encode([raw[a:b].tobytes().decode("utf-32-le")
                               for a, b in zip(starts[where[new]], ends[where[new]])])
            size = np.fromiter(map(len, got), np.int32, len(got))
            at = len(self.values) + np.cumsum(size, dtype=np.int64) - size
            self.values = np.concatenate([self.values, *got]).astype(np.int32, copy=False)
            self.at = np.insert(self.at, slot[new], at)
            self.size = np.insert(self.size, slot[new], size)
            self.keys = np.insert(self.keys, slot[new], keys[new])
            slot = np.searchsorted(self.keys, keys)
        return self.at[slot][back], self.size[slot][back]
