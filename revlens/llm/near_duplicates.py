"""Near duplicates from bottom-k sketches.

A text is the set of hashes of its word shingles; its sketch is the ``SKETCH``
smallest of them, all from one hash function.

1. Texts with equal sets become one class, so copies cost nothing further.
2. Sketch values lead to inverted lists of classes.  Two similar sets share
   most of their sketches.  It therefore suffices to list a class under its
   rarest values, as many as it can't all lack in common with a similar one.
   Passages that many documents share fill no lists that way.
3. Within a list, the sketch of the union estimates the similarity.  Classes
   that may be similar are joined to clusters, by one link each.
4. Within a cluster, similarity is computed exactly on the full sets.

Large lists and clusters are split into blocks, and each pair of blocks is a
task of its own.  What leaves a task is one link per member, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.components import connected_components
from revlens.llm.stored import keep_keys, stored
from revlens.llm.texts import LOWER, NOT_SPACE, hashes, mixed, shingles, slices, words

SKETCH = 32
#: Chance that a similar pair agrees in fewer sketch values than is asked for.
MISSED = 1e-7
#: Members of a list, and shingles of a cluster, that one task compares.
LIST_BLOCK = 4096
CLUSTER_BLOCK = 2 << 20
#: In lists up to this size all members are compared at once.
SMALL_LIST = 12


def least_overlap(percent: int, size: int = SKETCH) -> int:
    """Values of ``size`` in which sets with that similarity agree at least."""
    p, chance = percent / 100, 0.0
    for agree in range(size + 1):
        chance += math.comb(size, agree) * p ** agree * (1 - p) ** (size - agree)
        if chance > MISSED:
            return max(agree, 1)
    return size


def sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, rising, and where each text begins."""
    data = LOWER[data]
    starts, ends, first = words(data, offsets, NOT_SPACE)
    values, text = shingles(hashes(data, starts, ends), first, size)
    order = np.lexsort((values, text))
    values, text = values[order], text[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    values, text = values[new], text[new]
    return values, np.searchsorted(text, np.arange(len(offsets)))


def _sketches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch):
                values, first = sets(data, offsets, size)
                n = np.diff(first)
                total = [np.append(np.uint64(0), np.cumsum(v)) for v in (values, mixed(values))]
                one, two = ((t[first[1:]] - t[first[:-1]]).view(np.int64) for t in total)
                kept = np.minimum(n, SKETCH)
                ends = np.append(0, np.cumsum(kept))
                at = np.arange(ends[-1]) - np.repeat(ends[:-1] - first[:-1], kept)
                sketch = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)),
                                                  pa.array(values[at].view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("key"), rows.column("name"), pa.array(n), pa.array(one), pa.array(two), sketch],
                    ["key", "name", "n", "one", "two", "sketch"])
    return run


def agreement(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Values common to two sketches among the smallest of their union.

    Rows are padded with the largest integer, which counts for nothing.
    """
    both = np.sort(np.concatenate([a, b], axis=1), axis=1)
    same = (both[:, 1:] == both[:, :-1]) & (both[:, 1:] != np.iinfo(np.uint64).max)
    rank = np.arange(1, both.shape[1]) - np.cumsum(same, axis=1)  # of each pair's value in the union
    return (same & (rank < SKETCH)).sum(axis=1)


def spanning(count: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each of ``count`` members the first member of its component.

    ``linked(member, others)`` says which others it links to.  Every member is
    compared only with those that no component has yet, so dense groups take
    few comparisons.
    """
    root = np.arange(count)
    free = np.arange(count)
    while len(free):
        first, free = free[0], free[1:]
        queue = [first]
        while queue and len(free):
            found = linked(queue.pop(), free)
            root[free[found]] = first
            queue.extend(free[found])
            free = free[~found]
    return root


def whole_groups(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[pa.Table]:
    """Whole groups of rows, many at a time, from rows sorted by ``columns``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = [batch.column(c).to_numpy(zero_copy_only=False) for c in columns]
        last = np.logical_and.reduce([k == k[-1] for k in keys])
        cut = len(batch) - int(last.sum())
        same = held and all(held[-1].column(c)[-1].as_py() == batch.column(c)[0].as_py() for c in columns)
        if held and (cut or not same):
            yield pa.Table.from_batches(held + [batch.slice(0, cut)] * same)
            held = []
            if not same and cut:
                yield pa.Table.from_batches([batch.slice(0, cut)])
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _bounds(table: pa.Table, columns: list[str]) -> np.ndarray:
    changes = np.zeros(len(table) - 1, bool)
    for c in columns:
        k = table.column(c).to_numpy()
        changes |= k[1:] != k[:-1]
    return np.concatenate([[0], np.flatnonzero(changes) + 1, [len(table)]])


def _links(keys: pa.ChunkedArray, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    keys = keys.combine_chunks()
    return pa.RecordBatch.from_arrays([keys.take(pa.array(a)), keys.take(pa.array(b))], ["a", "b"])


UNIT = ["list", "i", "j"]


def _similar_sketches(least: int):
    """Links between members of a list whose sketches say they may be similar."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, UNIT):
            bounds = _bounds(table, UNIT)
            lists = table.column("sketch").combine_chunks()
            sizes = np.diff(lists.offsets.to_numpy())
            values = np.full((len(table), SKETCH), np.iinfo(np.uint64).max, np.uint64)
            values[np.arange(SKETCH) < sizes[:, None]] = lists.flatten().to_numpy().view(np.uint64)
            # Sets smaller than a sketch are known whole and agree in a like share.
            need = np.minimum(least, np.maximum(1, sizes * least // SKETCH))
            count = np.diff(bounds)
            small = np.flatnonzero((count > 1) & (count <= SMALL_LIST))
            a, b = [], []
            for size in np.unique(count[small]):
                one, two = np.triu_indices(size, 1)
                begin = bounds[:-1][small[count[small] == size]]
                a.append((begin[:, None] + one).ravel())
                b.append((begin[:, None] + two).ravel())
            if a:
                a, b = np.concatenate(a), np.concatenate(b)
                for k in range(0, len(a), 1 << 16):
                    one, two = a[k:k + (1 << 16)], b[k:k + (1 << 16)]
                    near = agreement(values[one], values[two]) >= np.minimum(need[one], need[two])
                    yield _links(table.column("key"), one[near], two[near])
            for k in np.flatnonzero(count > SMALL_LIST):
                own, asked = values[bounds[k]:bounds[k + 1]], need[bounds[k]:bounds[k + 1]]
                root = spanning(len(own), lambda hub, others: agreement(
                    np.repeat(own[hub][None], len(others), axis=0), own[others])
                    >= np.minimum(asked[hub], asked[others]))
                moved = np.flatnonzero(root != np.arange(len(root)))
                yield _links(table.column("key"), bounds[k] + moved, bounds[k] + root[moved])

    return run


def _similar_sets(size: int, percent: int):
    """Links between members of a cluster whose full sets are similar."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, UNIT):
            bounds = _bounds(table, UNIT)
            for low, high in zip(bounds, bounds[1:]):
                if high - low < 2:
                    continue
                part = table.slice(low, high - low).combine_chunks()
                values, n = [], []
                for batch in part.to_batches():
                    for _, data, offsets in slices(batch):
                        found, first = sets(data, offsets, size)
                        values.append(found)
                        n.append(np.diff(first))
                n = np.concatenate(n)
                first = np.append(0, np.cumsum(n))
                known, number = np.unique(np.concatenate(values), return_inverse=True)
                marked = np.zeros(len(known), bool)

                def linked(hub: int, others: np.ndarray) -> np.ndarray:
                    fits = (100 * np.minimum(n[others], n[hub]) >= percent * np.maximum(n[others], n[hub]))
                    tried = others[fits]
                    if len(tried):
                        marked[number[first[hub]:first[hub + 1]]] = True
                        ends = np.cumsum(n[tried])
                        at = np.arange(ends[-1]) + np.repeat(first[tried] - ends + n[tried], n[tried])
                        common = np.add.reduceat(marked[number[at]].astype(np.int64), ends - n[tried])
                        marked[number[first[hub]:first[hub + 1]]] = False
                        fits[fits] = 100 * common >= percent * (n[tried] + n[hub] - common)
                    return fits

                root = spanning(len(n), linked)
                moved = np.flatnonzero(root != np.arange(len(root)))
                yield _links(part.column("key"), moved, root[moved])

    return run


def in_blocks(members: DataFrame, weight: Column, most: int) -> DataFrame:
    """Deal the members of each ``list`` to units ``i``, ``j`` of two blocks.

    A list whose weights add up to ``most`` at most is one unit.
    """
    # A table of its own, so that Spark splits the join at a large list.
    large = stored(members.groupBy("list").agg(F.ceil(F.sum(weight) / most).cast("int").alias("blocks"))
                   .where("blocks > 1"), "near-copies")
    own = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    return (members.join(large, "list", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
            .withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")})
            .drop("own", "other", "blocks"))


def _linked(units: DataFrame, compare) -> DataFrame:
    return (units.repartition(*UNIT).sortWithinPartitions(*UNIT)
            .mapInArrow(compare, "a bigint, b bigint"))


def find_near_copies(docs: DataFrame, shingle: int = 5, percent: int = 80, key: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """``key``, ``n_shingles``, ``component_id`` and ``kept``, per row.

    Two texts are linked if the shingles that they share are at least
    ``percent`` of all that either has.  ``component_id`` is the smallest key
    that links lead to, the row's own included; a null key comes last.  Words stand
    between ASCII white space, with A-Z lower-cased; a text with fewer words than a
    shingle is one shingle.  Null texts and those without words have no shingles
    and are linked with nothing.  Each row is judged by its own text, also where
    keys repeat or are null, and one row of every group is kept.
    """
    rows = stored(docs.select(docs[key].alias("name"), docs[text].cast("string").alias("text"),
                              F.monotonically_increasing_id().alias("key")), "near-copies")
    return _grouped(rows, shingle, percent).select(
        F.col("name").alias(key), F.col("n").alias("n_shingles"), "component_id", "kept")


def _grouped(rows: DataFrame, shingle: int, percent: int) -> DataFrame:
    """``key``, ``name``, ``n``, ``component_id`` and ``kept`` of rows with a number
    of their own in ``key``, a ``name`` and a ``text``."""
    kind = rows.schema["name"].dataType.simpleString()
    sketched = stored(rows.select("key", "name", "text").mapInArrow(
        _sketches(shingle), f"key bigint, name {kind}, n bigint, one bigint, two bigint, sketch array<bigint>"),
        "near-copies")
    classes = stored(sketched.where("n > 0").groupBy("one", "two").agg(
        F.min(F.struct("key", "n", "sketch")).alias("first"),
        F.min(F.struct(F.col("name").isNull().alias("unknown"), "name", "key")).alias("named"))
        .select("one", "two", "named", "first.*"), "near-copies")

    least = least_overlap(percent)
    values = classes.select("key", F.explode("sketch").alias("value"))
    shared = values.groupBy("value").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    size = F.size("sketch")
    # Of so many values, those that are in no other sketch count as the rarest.
    prefix = F.when(F.col("n") * 100 <= SKETCH * percent,
                    F.col("n") - F.ceil(F.col("n") * percent / 100) + 1).otherwise(size - least + 1)
    listed = (values.join(shared, "value").groupBy("key")
              .agg(F.array_sort(F.collect_list(F.struct("times", "value"))).alias("common"))
              .join(classes.drop("named"), "key")
              .withColumn("take", F.greatest(F.lit(0), prefix - size + F.size("common")).cast("int"))
              .select("key", "sketch", F.explode(F.slice("common", F.lit(1), F.col("take"))).alias("at"))
              .select(F.col("at.value").alias("list"), "key", "sketch"))
    listed = stored(listed, "near-copies")
    clusters = connected_components(_linked(in_blocks(listed, F.lit(1), LIST_BLOCK), _similar_sketches(least)))

    members = clusters.select(F.col("root").alias("list"), F.col("node").alias("key")).join(
        classes.select("key", "n"), "key")
    texts = in_blocks(members, F.col("n"), CLUSTER_BLOCK).join(rows.select("key", "text"), "key")
    found = connected_components(_linked(texts.select(*UNIT, "key", "text"), _similar_sets(shingle, percent)))
    parts = stored(classes.select("one", "two", "named", F.col("key").alias("first")).join(
        found, F.col("first") == found["node"], "left").select(
        "one", "two", "named", F.coalesce("root", "first").alias("root")), "near-copies")
    # The smallest name of each group, and the row that has it.
    heads = stored(parts.groupBy("root").agg(F.min("named").alias("head")), "near-copies")
    parts = stored(parts.drop("named").join(heads, "root").select("one", "two", "head"), "near-copies")
    out = sketched.select("key", "name", "n", "one", "two").join(parts, ["one", "two"], "left")
    alone = F.col("n") == 0
    return out.select("key", "name", "n",
                      F.when(alone, F.col("name")).otherwise(F.col("head.name")).alias("component_id"),
                      (alone | (F.col("head.key") == F.col("key"))).alias("kept"))


def drop_near_copies(docs: DataFrame, shingle: int = 5, percent: int = 80, key: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay of each group, with all their columns."""
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "near-copies")
    found = _grouped(rows.select(rows[key].alias("name"), rows[text].cast("string").alias("text"),
                                 F.col("_row").alias("key")), shingle, percent)
    return keep_keys(rows, found.where("kept").select(F.col("key").alias("_row")), "_row").drop("_row")
