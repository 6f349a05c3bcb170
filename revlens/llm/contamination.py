"""Find benchmark text in training documents with suffix arrays.

Each shard of documents gets a suffix array over its words.  Every suffix of
every benchmark item is looked up in it by binary search, which gives all
places where a window of its words occurs verbatim.  Windows that follow each
other in both texts join to the longest match.  The benchmark is a query set that
travels to the shards, in parts of bounded size; the documents are not shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.stored import stored
from revlens.llm.suffixes import sort_suffixes
from revlens.llm.texts import ALPHANUMERIC, LOWER, hashes, slices, words

WINDOW = 13
#: Bytes of benchmark text whose windows are sent to every task at once.
PART_BYTES = 4 << 20

_MATCH = "struct<item: string, place: bigint, item_place: bigint, words: bigint>"
_MATCHES = pa.list_(pa.struct([("item", pa.string()), ("place", pa.int64()), ("item_place", pa.int64()),
                               ("words", pa.int64())]))


@dataclass
class Queries:
    """Windows of the benchmark's items as rows of word numbers from 1 on."""

    vocabulary: np.ndarray
    windows: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray
    places: np.ndarray
    names: pa.Array


def read_queries(items: DataFrame, window: int) -> Queries:
    """All windows of ``items``, which have a name in ``item`` and a ``text``."""
    table = items.select("item", "text").toArrow().combine_chunks()
    rows, lengths, owners, places, done = [np.zeros((0, window), np.uint64)], [], [], [], 0
    for batch in table.to_batches():
        for _, data, offsets in slices(batch):
            data = LOWER[data]
            starts, ends, first = words(data, offsets, ALPHANUMERIC)
            n = np.diff(first)
            count = np.where(n >= window, n - window + 1, np.minimum(n, 1))
            owner = np.repeat(np.arange(len(n)), count)
            place = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
            at = (first[owner] + place)[:, None] + np.arange(window)
            found = np.append(hashes(data, starts, ends), np.uint64(0))
            rows.append(np.where(at < first[owner + 1][:, None], found[np.minimum(at, len(found) - 1)], np.uint64(0)))
            lengths.append(np.minimum(n[owner], window))
            owners.append(owner + done)
            places.append(place)
            done += len(n)
    windows = np.concatenate(rows)
    lengths, owners, places = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (lengths, owners, places))
    there = np.arange(window) < lengths[:, None]
    vocabulary = np.unique(windows[there])
    return Queries(vocabulary, np.where(there, np.searchsorted(vocabulary, windows) + 1, 0).astype(np.int64),
                   lengths, owners, places, table.column("item").combine_chunks())


def _bound(text: np.ndarray, order: np.ndarray, queries: Queries, after: bool) -> np.ndarray:
    """Binary search of all windows at once: the first suffix that is not less
    than the window or, with ``after``, that does not begin with it either."""
    low = np.zeros(len(queries.lengths), np.int64)
    high = np.full(len(queries.lengths), len(order))
    there = np.arange(queries.windows.shape[1]) < queries.lengths[:, None]
    steps = np.arange(queries.windows.shape[1])
    for _ in range(int(len(order)).bit_length()):
        open_ = low < high
        middle = (low + high) // 2
        found = text[order[np.minimum(middle, len(order) - 1)][:, None] + steps]
        differs = (found != queries.windows) & there
        at = differs.argmax(axis=1)[:, None]
        less = (np.take_along_axis(found, at, 1) < np.take_along_axis(queries.windows, at, 1))[:, 0]
        right = np.where(differs.any(axis=1), less, after)
        low = np.where(open_ & right, middle + 1, low)
        high = np.where(open_ & ~right, middle, high)
    return low


def search(queries: Queries, data: np.ndarray, offsets: np.ndarray):
    """The number of words of each text, and all longest matches: their text, item,
    place in the text, place in the item, and number of words."""
    data = LOWER[data]
    starts, ends, first = words(data, offsets, ALPHANUMERIC)
    none = (np.zeros(0, np.int64),) * 5
    if not len(queries.vocabulary) or not len(starts):
        return np.diff(first), none
    found = hashes(data, starts, ends)
    slot = np.minimum(np.searchsorted(queries.vocabulary, found), len(queries.vocabulary) - 1)
    number = np.where(queries.vocabulary[slot] == found, slot + 1, 0)
    width = queries.windows.shape[1]
    # A zero ends each text, as does each word that no item has.
    text = np.insert(number, first[1:], 0)
    order = sort_suffixes(text, width)
    if not len(order):
        return np.diff(first), none
    text = np.append(text, np.zeros(width, text.dtype))
    low, high = _bound(text, order, queries, False), _bound(text, order, queries, True)
    count = high - low
    window = np.repeat(np.arange(len(count)), count)
    at = order[np.arange(len(window)) - np.repeat(np.cumsum(count) - count - low, count)]
    if not len(at):
        return np.diff(first), none
    # Windows that go on by one word in both texts are one match.
    ahead = at - queries.places[window]
    along = np.lexsort((at, ahead, queries.owners[window]))
    at, window, ahead = at[along], window[along], ahead[along]
    new = np.ones(len(at), bool)
    new[1:] = (queries.owners[window[1:]] != queries.owners[window[:-1]]) | (ahead[1:] != ahead[:-1]) | (
        at[1:] != at[:-1] + 1)
    begin = np.flatnonzero(new)
    size = np.diff(np.append(begin, len(at))) - 1 + queries.lengths[window[begin]]
    at, window = at[begin], window[begin]
    begins = first + np.arange(len(first))
    row = np.searchsorted(begins, at, "right") - 1
    place = at - begins[row]
    along = np.lexsort((queries.owners[window], place, row))
    return np.diff(first), tuple(x[along] for x in (row, queries.owners[window], place, queries.places[window], size))


def _scan(queries: Queries):
    """Add the matches of one part of the benchmark to those found before."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch):
                n_words, (row, owner, place, item_place, size) = search(queries, data, offsets)
                before = rows.column("matches")
                own = np.repeat(np.arange(len(rows)), np.diff(before.offsets.to_numpy()))
                old = before.flatten()
                row = np.append(own, row)
                along = np.argsort(row, kind="stable")
                fields = [pa.concat_arrays([old.field(k), x]) for k, x in enumerate((
                    queries.names.take(pa.array(owner)), pa.array(place), pa.array(item_place), pa.array(size)))]
                flat = pa.StructArray.from_arrays(fields, fields=list(_MATCHES.value_type)).take(pa.array(along))
                ends = np.searchsorted(row[along], np.arange(len(rows) + 1)).astype(np.int32)
                matches = pa.ListArray.from_arrays(pa.array(ends), flat)
                # Words that any match covers, each once.
                first = np.append(0, np.cumsum(n_words))
                cover = np.zeros(first[-1] + 1, np.int64)
                start = first[row] + np.append(old.field(1).to_numpy(), place)
                np.add.at(cover, start, 1)
                np.add.at(cover, start + np.append(old.field(3).to_numpy(), size), -1)
                total = np.append(0, np.cumsum(np.cumsum(cover[:-1]) > 0))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("kept"), rows.column("text"), pa.array(n_words),
                     pa.array(total[first[1:]] - total[first[:-1]]), matches],
                    ["kept", "text", "n_words", "n_hit", "matches"])

    return run


def _with_matches(docs: DataFrame, benchmark: DataFrame, window: int, keep: list[str], text: str, item: str,
                  item_text: str) -> DataFrame:
    """The columns of ``keep`` as ``kept``, and ``n_words``, ``n_hit``, ``matches``."""
    items = benchmark.select(benchmark[item].cast("string").alias("item"),
                             benchmark[item_text].cast("string").alias("text")).dropna()
    parts = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES))
    rows = docs.select(F.struct(*[docs[c] for c in keep]).alias("kept"), docs[text].cast("string").alias("text"),
                       F.array().cast(f"array<{_MATCH}>").alias("matches"))
    kind = rows.schema["kept"].dataType.simpleString()
    for part in range(parts):
        if part:  # so that one part of the benchmark is held at a time
            rows = stored(rows, "contamination")
        queries = read_queries(items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part), window)
        rows = rows.select("kept", "text", "matches").mapInArrow(
            _scan(queries), f"kept {kind}, text string, n_words bigint, n_hit bigint, matches array<{_MATCH}>")
    return rows.drop("text")


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                       key: str = "doc_id", text: str = "text",
                       item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Per row: ``n_words``, ``n_hit``, ``longest_match``, ``items``, ``matches``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
    lower-cased.  A word is hit inside any occurrence of ``window`` consecutive
    words of an item, or of a whole shorter item.  ``matches`` lists the longest
    stretches of such words: the item, the number of words before them in the text
    and in the item, and their number.  ``items`` has the items found, sorted as
    strings.  Null texts have no words; items that lack a name or words are never
    found.
    """
    found = _with_matches(docs, benchmark, window, [key], text, item, item_text)
    return found.select(F.col("kept")[key].alias(key), "n_words", "n_hit",
                        F.coalesce(F.array_max("matches.words"), F.lit(0)).alias("longest_match"),
                        F.array_sort(F.array_distinct("matches.item")).alias("items"), "matches")


def contaminated(share_of: int = 20) -> Column:
    """At least one word in ``share_of`` is hit."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * share_of >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with all their columns."""
    found = _with_matches(docs, benchmark, WINDOW, docs.columns, text, "item_id", "text")
    return found.where(~contaminated()).select("kept.*")
