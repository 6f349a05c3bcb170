"""Whole texts as byte arrays: bounded slices, words and 64-bit hashes.

Arrow hands a batch of strings over as one UTF-8 buffer.  The operators work
on that buffer with numpy, a few megabytes at a time, so memory follows the
longest single text and not the number of rows.  Nulls read as empty texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SLICE_BYTES = 4 << 20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_MULTIPLIER), -1, 1 << 64))

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

#: Bytes of words that are split at white space, and of alphanumeric words.
#: Bytes from 0x80 on belong to non-ASCII characters and count as word bytes.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def slices(batch: pa.RecordBatch, column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield (rows, their bytes, offsets) with about ``limit`` bytes of text.

    A text longer than the limit stands alone, whole.
    """
    texts = batch.column(column).cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, ends, body = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(body, np.uint8) if body is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield (batch.slice(first, last - first), data[offsets[first]:offsets[last]],
               offsets[first:last + 1] - offsets[first])
        first = last


def keep_texts(docs: DataFrame, text: str, judge: Callable[[], Callable[[np.ndarray, np.ndarray], np.ndarray]]) -> DataFrame:
    """The rows whose text a judge keeps, with all their columns.

    ``judge()`` is called once per task; what it returns gets bytes and offsets of
    many texts and says which to keep.  Each row is judged by itself, so nulls and
    repeats in other columns don't matter.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keeps = judge()
        for batch in batches:
            for rows, data, offsets in slices(batch, text):
                yield rows.filter(pa.array(keeps(data, offsets)))

    return docs.mapInArrow(run, docs.schema)


def words(data: np.ndarray, offsets: np.ndarray,
          of_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and ``first``: text i has the words
    ``first[i]`` to ``first[i + 1]``.  Words never cross texts."""
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = of_word[data]
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = inside[:-1]
    starts, ends = inside & ~before, before & ~inside
    cuts = offsets[1:-1]
    cuts = cuts[inside[cuts] & before[cuts]]
    starts[cuts] = True
    ends[cuts] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    return starts, ends, np.searchsorted(starts, offsets)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_POWERS: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the multiplier and of its inverse."""
    if not _POWERS or len(_POWERS["up"]) < n:
        size = max(n, 1 << 16)
        for name, base in (("up", _MULTIPLIER), ("down", _INVERSE)):
            run = np.full(size, base, dtype=np.uint64)
            run[0] = 1
            _POWERS[name] = np.multiply.accumulate(run)
    return _POWERS["up"][:n], _POWERS["down"][:n]


def hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray,
           block: int = 1 << 20) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for each span; spans are in order.

    Prefix sums of a polynomial give any span's hash in constant time; they
    are built over blocks, so their size is bounded unless one span is longer.
    """
    out = np.empty(len(starts), dtype=np.uint64)
    seeds = mixed(np.arange(1, 257, dtype=np.uint64)) if values.dtype == np.uint8 else None
    at = 0
    while at < len(starts):
        low = int(starts[at])
        to = max(at + 1, int(np.searchsorted(ends, low + block, "right")))
        part = values[low:int(ends[to - 1])]
        up, down = _powers(len(part) + 1)
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        terms = seeds[part] if seeds is not None else mixed(part.astype(np.uint64) + np.uint64(1))
        np.cumsum(terms * up[:-1], out=sums[1:])
        s, e = starts[at:to] - low, ends[at:to] - low
        out[at:to] = mixed((sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64))
        at = to
    return out


def shingles(word_hashes: np.ndarray, first: np.ndarray,
             size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and each run's text number.

    A text with fewer words, but not none, is one run of all its words.
    """
    n = np.diff(first)
    count = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    text = np.repeat(np.arange(len(n)), count)
    at = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count) + first[text]
    out = np.zeros(len(text), dtype=np.uint64)
    for k in range(size):
        there = at + k < first[text + 1]
        word = word_hashes[np.minimum(at + k, max(len(word_hashes) - 1, 0))]
        out = np.where(there, mixed(out * _MULTIPLIER + word + np.uint64(k + 1)), out)
    return out, text
