"""Pack tokenised documents into fixed-length training sequences.

``token_pieces`` encodes whole texts and cuts only documents longer than a
sequence.  ``pack`` then fills sequences with a grouping genetic algorithm:

* Pieces are dealt at random into groups of bounded size.  Each group is
  packed by several islands, each with a population of its own.
* A child takes the well-filled bins of one parent whole.  The other parent's
  bins that share pieces with them are dissolved, and the pieces left over go
  to the bins that they fit best.
* Between epochs each island sends its best packing to the next island.
* Bins that are still not full are dissolved, and their pieces are packed
  again with those of other groups, so the waste doesn't grow with the number
  of groups.
"""

from __future__ import annotations

import os
import unicodedata
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.pieces import (BLANK, END, GAP, SPACE, PieceTable, Splitter, code_points,
                                plain_pieces)
from revlens.llm.stored import stored
from revlens.llm.texts import slices

GROUP = 1000
ISLANDS = 2
EPOCHS = 2
GENERATIONS = 12
POPULATION = 4
#: Bins filled less than this are packed again with those of other groups.
WELL_FILLED = 0.998
LEVELS = 5


class TextEncoder:
    """Token ids of texts, each followed by ``end_id``."""

    def __init__(self, path: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.end_id = end_id
        self.splitter = Splitter(plain_pieces, any_case=True)
        self.table = PieceTable(self._encode)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.int32)
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _whole(self, text: str) -> bool:
        """Texts that pieces can't stand for: special strings, the one letter whose
        lower case is two characters of different kinds, and characters that are
        unknown here but may be letters to the library."""
        return ("İ" in text or any(s in text for s in self.special)
                or any(unicodedata.category(c) == "Cn" for c in set(text)))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and where each text begins."""
        joined = data.tobytes().decode("utf-8")
        if self._whole(joined) or not unicodedata.is_normalized("NFC", joined):
            raw = [data[a:b].tobytes().decode("utf-8") for a, b in zip(offsets, offsets[1:])]
            whole = {k: self._encode([t])[0] for k, t in enumerate(raw) if self._whole(t)}
            parts = [b"" if k in whole else unicodedata.normalize("NFC", t).encode("utf-8")
                     for k, t in enumerate(raw)]
            data = np.frombuffer(b"".join(parts), np.uint8)
            offsets = np.cumsum([0, *map(len, parts)])
        else:
            whole = {}
        points, first = code_points(data, offsets)
        starts = self.splitter.starts(points)
        ends = np.append(starts[1:], len(points))
        close = points[starts] == GAP
        word = ~np.isin(self.splitter.classes[points[starts]], (END, SPACE, BLANK))
        at = np.zeros(len(starts), np.int64)
        size = np.where(close, 1, 0)
        at[word], size[word] = self.table.look_up(points, starts[word], ends[word])
        where = np.cumsum(size) - size
        ids = self.table.values[np.arange(int(size.sum())) + np.repeat(at - where, size)] \
            if word.any() else np.zeros(int(size.sum()), np.int32)
        ids[where[close]] = self.end_id
        begins = np.append(0, where[close] + 1)
        if whole:
            each = [np.append(whole[k], self.end_id) if k in whole else ids[a:b]
                    for k, (a, b) in enumerate(zip(begins, begins[1:]))]
            ids, begins = np.concatenate(each), np.cumsum([0, *map(len, each)])
        return ids.astype("<u4"), begins


@cache
def _encoder(path: str, end_id: int) -> TextEncoder:
    return TextEncoder(path, end_id)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece: ``key``, ``piece``, ``start``, ``length``, ``ids``.

    ``ids`` holds little-endian unsigned 32-bit token ids.  A document is its
    text's tokens and then ``end_id``.  Only longer ones than ``capacity`` are
    cut, into pieces of that length; the last may be shorter.  A null or empty
    text is ``end_id`` alone.
    """
    kind = docs.select(key).schema[0].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer, end_id)
        for batch in batches:
            for rows, data, offsets in slices(batch):
                ids, begins = encoder.encode(data, offsets)
                total = np.diff(begins)
                count = -(-total // capacity)
                row = np.repeat(np.arange(len(total)), count)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                start = piece * capacity
                length = np.minimum(capacity, total[row] - start)
                cuts = np.append(begins[row] + start, len(ids)) * 4
                packed = pa.Array.from_buffers(
                    pa.large_binary(), len(row),
                    [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [rows.column("key").take(pa.array(row)), pa.array(piece, pa.int32()),
                     pa.array(start), pa.array(length), packed.cast(pa.binary())],
                    ["key", "piece", "start", "length", "ids"])

    return (docs.select(docs[key].alias("key"), docs[text].cast("string").alias("text"))
            .mapInArrow(encode, f"key {kind}, piece int, start bigint, length bigint, ids binary")
            .withColumnRenamed("key", key))


def best_fit(lengths: np.ndarray, loose: np.ndarray, bins: np.ndarray,
             fill: list[int], capacity: int) -> None:
    """Put each loose piece, longest first, where it leaves the least room."""
    room = sorted((capacity - f, b) for b, f in enumerate(fill) if f < capacity)
    for k, length in zip(loose.tolist(), lengths[loose].tolist()):
        at = bisect_left(room, (length, -1))
        if at < len(room):
            left, b = room.pop(at)
        else:
            left, b = capacity, len(fill)
            fill.append(0)
        bins[k] = b
        fill[b] += length
        if left > length:
            insort(room, (left - length, b))


def first_packing(lengths: np.ndarray, order: np.ndarray, capacity: int) -> np.ndarray:
    bins = np.zeros(len(lengths), np.int32)
    best_fit(lengths, order, bins, [], capacity)
    return bins


def cross(lengths: np.ndarray, giver: np.ndarray, taker: np.ndarray, capacity: int,
          rng: np.random.Generator) -> np.ndarray:
    """The taker's packing with well-filled bins of the giver put in whole.

    ``lengths`` fall, so displaced pieces come longest first.
    """
    fill = np.bincount(giver, lengths)
    chosen = (fill >= WELL_FILLED * capacity) & (rng.random(len(fill)) < 0.5)
    given = chosen[giver]
    broken = np.zeros(taker.max() + 1, bool)
    broken[taker[given]] = True
    full = np.bincount(taker, lengths) >= capacity
    broken |= ~full & (rng.random(len(broken)) < 0.5)
    loose = broken[taker] & ~given
    bins = np.where(given, giver + len(broken), taker)
    bins[loose] = -1
    kept, renamed = np.unique(bins[~loose], return_inverse=True)
    bins[~loose] = renamed
    filled = np.bincount(renamed, lengths[~loose], len(kept)).astype(np.int64).tolist()
    bins = bins.astype(np.int32)
    best_fit(lengths, np.flatnonzero(loose), bins, filled, capacity)
    return bins


def fitness(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> float:
    """Mean squared fill: fewer bins first, then the waste in as few as can be."""
    fill = np.bincount(bins, lengths) / capacity
    return float(np.square(fill).sum() / len(fill))


def evolve(lengths: np.ndarray, arrived: list[np.ndarray], capacity: int,
           seed: int) -> tuple[np.ndarray, float]:
    """The best packing that one island finds in an epoch, and its fitness."""
    rng = np.random.default_rng(seed)
    order = np.arange(len(lengths))
    people = [first_packing(lengths, order, capacity), *arrived]
    least = np.ceil(lengths.sum() / capacity)
    while len(people) < POPULATION:
        noisy = np.argsort(-lengths * rng.uniform(0.7, 1.3, len(lengths)), kind="stable")
        people.append(first_packing(lengths, noisy, capacity))
    scored = sorted(((fitness(lengths, p, capacity), k, p) for k, p in enumerate(people)),
                    reverse=True)
    born = len(scored)
    for _ in range(GENERATIONS):
        fill = np.bincount(scored[0][2], lengths)
        if len(fill) <= least and (fill < WELL_FILLED * capacity).sum() <= 1:
            break  # nothing that a smaller number of bins could hold is left over
        for _ in range(POPULATION // 2):
            a, b = rng.choice(len(scored), 2, replace=False)
            child = cross(lengths, scored[a][2], scored[b][2], capacity, rng)
            scored.append((fitness(lengths, child, capacity), born, child))
            born += 1
        scored = sorted(scored, reverse=True)[:POPULATION]
    return scored[0][2], scored[0][0]


def _epoch(capacity: int, epoch: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [evolve(np.asarray(r.lengths, np.int64),
                            [] if r.arrived is None else [np.asarray(r.arrived, np.int32)],
                            capacity, seed=int(r.group) * 101 + int(r.island) * 11 + epoch)
                     for r in rows.itertuples()]
            yield pd.DataFrame({"group": rows.group, "island": rows.island,
                                "lengths": rows.lengths, "bins": [b for b, _ in found],
                                "fit": [f for _, f in found]})
    return run


def _pack_groups(pieces: DataFrame, groups: int, level: int, capacity: int) -> DataFrame:
    """Pack each of ``groups`` random groups; adds ``bin``, ``fill``, ``offset``."""
    item = F.struct(F.col("length"), F.col("id"))
    dealt = stored(
        pieces.groupBy(F.pmod(F.xxhash64("id", F.lit(level)), F.lit(groups)).alias("group"))
        .agg(F.sort_array(F.collect_list(item), asc=False).alias("items")), "packing-groups")
    islands = dealt.select("group", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
                           F.col("items.length").alias("lengths"),
                           F.lit(None).cast("array<int>").alias("arrived"))
    ring = Window.partitionBy("group").orderBy("island")
    for epoch in range(EPOCHS):
        evolved = islands.repartition("group", "island").mapInPandas(
            _epoch(capacity, epoch), "group bigint, island int, lengths array<bigint>, "
                                     "bins array<int>, fit double")
        islands = evolved.select(
            "group", "island", "lengths", "fit", "bins",
            F.coalesce(F.lag("bins").over(ring),
                       F.last("bins").over(ring.rowsBetween(0, Window.unboundedFollowing)))
            .alias("arrived"))
    best = evolved.groupBy("group").agg(F.max_by("bins", "fit").alias("bins"))
    in_bin = Window.partitionBy("group", "bin")
    return (dealt.join(best, "group")
            .select("group", F.explode(F.arrays_zip("items", "bins")).alias("placed"))
            .select("group", F.col("placed.items.id").alias("id"),
                    F.col("placed.items.length").alias("length"),
                    F.col("placed.bins").alias("bin"))
            .withColumn("fill", F.sum("length").over(in_bin))
            .withColumn("offset", F.sum("length").over(
                in_bin.orderBy(F.desc("length"), "id").rowsBetween(
                    Window.unboundedPreceding, Window.currentRow)) - F.col("length"))
            .withColumn("sequence_id", (F.lit(level).cast("bigint") * (1 << 56)
                                        + F.col("group") * (1 << 16) + F.col("bin"))))


def pack(pieces: DataFrame, capacity: int, keys: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """``keys``, ``sequence_id`` and ``offset`` of every piece of ``pieces``.

    ``pieces`` has distinct ``keys`` and a ``length`` of 1 to ``capacity``.
    Sequences are gapless from offset 0 and never longer than ``capacity``.
    An empty table gives no rows.
    """
    left = pieces.select(F.struct(*keys).alias("id"), F.col("length").cast("bigint").alias("length"))
    done = []
    for level in range(LEVELS):
        count = left.count()
        groups = max(1, -(-count // GROUP))
        placed = stored(_pack_groups(left, groups, level, capacity), "packing")
        last = groups == 1 or level == LEVELS - 1
        done.append(placed if last else placed.where(F.col("fill") >= WELL_FILLED * capacity))
        if last:
            break
        left = placed.where(F.col("fill") < WELL_FILLED * capacity).select("id", "length")
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out.select(*[F.col(f"id.{k}").alias(k) for k in keys], "sequence_id", "offset")
