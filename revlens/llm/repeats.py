"""Remove passages that occurred before, with suffix arrays.

Every byte goes that a string of ``WINDOW`` bytes covers which also starts
earlier: in a document with a smaller key, or earlier in the same one.

1. Each such string has an anchor, its stretch of ``ANCHOR`` bytes with the
   smallest hash.  Neighbouring strings mostly share theirs, and equal strings
   always have equal anchors.  Only strings whose anchor occurs again can
   repeat, so a narrow table of anchors tells which few contexts to look at.
2. Contexts are dealt to shards by their anchors, so equal strings meet.  Each
   shard sorts its suffixes by Larsson and Sadakane's refinement and gets their
   common prefixes by Kasai's method; neighbours that agree in ``WINDOW`` bytes
   are equal strings, of which the earliest stays.
3. A very common anchor spans several shards.  They pass on only the earliest
   of each string, and a sorted merge finds the first of all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.near_duplicates import whole_groups
from revlens.llm.running import running
from revlens.llm.stored import stored, stored_by
from revlens.llm.suffixes import common_prefixes, sort_suffixes
from revlens.llm.texts import hashes, slices

WINDOW = 100
ANCHOR = 24
_PLACE_BITS = np.uint64(26)


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(after[:n], before[width - 1:width - 1 + n])


def anchored_runs(data: np.ndarray, offsets: np.ndarray):
    """Runs of string starts that share an anchor.

    Returns each run's text, first start, number of starts and anchor hash.
    """
    if len(data) < WINDOW:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    at = np.arange(len(data) - ANCHOR + 1)
    found = hashes(data, at, at + ANCHOR)
    place = at.astype(np.uint64) & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))
    least = sliding_least((found >> _PLACE_BITS) << _PLACE_BITS | place, WINDOW - ANCHOR + 1)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(least)]
    inside = np.arange(len(least)) + WINDOW <= offsets[text + 1]
    new = np.ones(len(least), bool)
    new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new & inside)
    whole = np.append(0, np.cumsum(inside))
    ends = np.append(np.flatnonzero(new)[1:], len(least))[np.cumsum(new)[first] - 1]
    window = (np.uint64(1) << _PLACE_BITS) - np.uint64(1)
    anchor = first + ((least[first] - first.astype(np.uint64)) & window).astype(np.int64)
    return text[first], first - offsets[text[first]], whole[ends] - whole[first], found[anchor]


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, offsets in slices(batch):
            text, _, _, anchor = anchored_runs(data, offsets)
            ends = np.searchsorted(text, np.arange(len(offsets))).astype(np.int32)
            raw = data.tobytes()
            yield pa.RecordBatch.from_arrays(
                [rows.column("key"), pa.array(np.diff(offsets)),
                 pa.array([hashlib.sha256(raw[a:b]).hexdigest() for a, b in zip(offsets, offsets[1:])]),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(anchor.view(np.int64)))],
                ["key", "n", "sha256", "anchors"])


def _repeated_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows, sorted by anchor, whose anchor occurs again.

    Those at a partition's edges may go on in the next, and always pass.
    """
    held, first = None, True

    def chosen(batch: pa.RecordBatch, last: bool) -> pa.RecordBatch:
        anchor = batch.column("anchor").to_numpy()
        same = anchor[1:] == anchor[:-1]
        again = np.append(first or before == anchor[0], same) | np.append(same, last or after == anchor[-1])
        return batch.filter(pa.array(again))

    before = after = None
    for batch in batches:
        if not len(batch):
            continue
        if held is not None:
            after = batch.column("anchor")[0].as_py()
            yield chosen(held, False)
            before, first = held.column("anchor")[-1].as_py(), False
        held = batch
    if held is not None:
        yield chosen(held, True)


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each run.  Of contexts that repeat in a slice only the
    earliest carries its bytes; the others are known to be repeats."""
    for batch in batches:
        for rows, data, offsets in slices(batch):
            text, start, count, anchor = anchored_runs(data, offsets)
            found = np.isin(anchor.view(np.int64), rows.column("anchors").flatten().to_numpy())
            text, start, count, anchor = text[found], start[found], count[found], anchor[found]
            low = offsets[text] + start
            high = low + count + WINDOW - 1
            same = np.empty(len(low), np.uint64)
            for part in range(0, len(low), 1 << 14):
                k = slice(part, part + (1 << 14))
                same[k] = hashes(data, low[k], high[k])
            _, age = np.unique(rows.column("key").to_numpy(zero_copy_only=False), return_inverse=True)
            order = np.lexsort((start, age[text], same, anchor))
            again = np.zeros(len(order), bool)
            again[order[1:]] = (same[order[1:]] == same[order[:-1]]) & (anchor[order[1:]] == anchor[order[:-1]])
            raw = data.tobytes()
            yield pa.RecordBatch.from_arrays(
                [rows.column("key").take(pa.array(text)), pa.array(start.astype(np.int32)),
                 pa.array(count.astype(np.int32)), pa.array(anchor.view(np.int64)),
                 pa.array(same.view(np.int64)),
                 pa.array([None if r else raw[a:b] for a, b, r in zip(low, high, again)], pa.binary())],
                ["key", "start", "count", "anchor", "same", "bytes"])


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats within a shard, and the earliest strings of its outer anchors."""
    tables = whole_groups(batches, ["anchor"])
    table, outer = next(tables, None), set()
    if table is not None:
        outer.add(table.column("anchor")[0].as_py())
    while table is not None:
        following = next(tables, None)
        if following is None:
            outer.add(table.column("anchor")[-1].as_py())
        yield from _repeats(table.combine_chunks(), outer)
        table = following


def _repeats(table: pa.Table, outer: set[int]) -> Iterator[pa.RecordBatch]:
    anchor, same, start, count = (table.column(c).to_numpy() for c in ("anchor", "same", "start", "count"))
    keys = table.column("key").combine_chunks()

    def rows(context, low, high, digest=None) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [keys.take(pa.array(context)), pa.array(low.astype(np.int64)), pa.array(high.astype(np.int64)),
             pa.nulls(len(low), pa.int64()) if digest is None else pa.array(digest.view(np.int64))],
            ["key", "low", "high", "digest"])

    again = np.zeros(len(table), bool)
    again[1:] = (same[1:] == same[:-1]) & (anchor[1:] == anchor[:-1])
    again |= table.column("bytes").is_null().to_numpy()
    k = np.flatnonzero(again)  # contexts are sorted, the earliest of equal ones first
    yield rows(k, start[k], start[k] + count[k] + WINDOW - 1)
    own = np.flatnonzero(~again)
    body = table.column("bytes").combine_chunks().take(pa.array(own)).cast(pa.large_binary())
    ends = np.frombuffer(body.buffers()[1], np.int64)[body.offset:body.offset + len(own) + 1]
    data = np.frombuffer(body.buffers()[2], np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    text = np.insert(data.astype(np.int16) + 1, ends[1:], 0)
    begins = ends[:-1] + np.arange(len(own))
    context = np.repeat(np.arange(len(own)), count[own])
    inner = np.arange(len(context)) - np.repeat(np.cumsum(count[own]) - count[own], count[own])
    places = begins[context] + inner
    order = sort_suffixes(text, 2 * WINDOW)
    # Suffixes after a context's last start are shorter than a window and repeat none.
    common = common_prefixes(text, order, begins, count[own])
    group = np.empty(len(text), np.int64)
    group[order] = np.cumsum(common < WINDOW)
    group = group[places]
    _, age = np.unique(keys.to_numpy(zero_copy_only=False), return_inverse=True)
    at = start[own][context] + inner
    order = np.lexsort((at, age[own][context], group))
    first = np.ones(len(order), bool)
    first[1:] = group[order[1:]] != group[order[:-1]]
    repeat = np.ones(len(order) + 1, bool)
    repeat[order[first]] = False
    repeat[-1] = False
    edge = np.diff(np.concatenate([[0], (repeat[:-1]).astype(int), [0]]))
    cut = np.append(context[1:] != context[:-1], False)
    low = np.flatnonzero((edge[:-1] == 1) | np.append(False, cut[:-1]) & repeat[:-1])
    high = np.flatnonzero((edge[1:] == -1) | cut & repeat[:-1])
    yield rows(own[context[low]], at[low], at[high] + WINDOW)
    out = np.flatnonzero(~repeat[:-1] & np.isin(anchor[own][context], list(outer)))
    if len(out):
        digest = np.empty(len(out), np.uint64)
        for part in range(0, len(out), 1 << 16):
            k = places[out[part:part + (1 << 16)]]
            digest[part:part + (1 << 16)] = hashes(text.astype(np.uint16), k, k + WINDOW)
        yield rows(own[context[out]], at[out], at[out] + WINDOW, digest)


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the spans out of each text."""
    for batch in batches:
        for rows, data, offsets in slices(batch):
            spans = rows.column("spans")
            text = np.repeat(np.arange(len(rows)), np.diff(spans.offsets.to_numpy()))
            low, high = (spans.flatten().field(k).to_numpy() for k in range(2))
            cover = np.zeros(len(data) + 1, np.int64)
            np.add.at(cover, offsets[text] + low, 1)
            np.add.at(cover, np.minimum(offsets[text] + high, offsets[text + 1]), -1)
            gone = np.cumsum(cover[:-1]) > 0
            out = []
            for a, b in zip(offsets, offsets[1:]):
                cut = gone[a:b]
                out.append((int(cut.sum()), int(np.count_nonzero(np.diff(cut, prepend=False) & cut)),
                            data[a:b][~cut].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [rows.column("key"), pa.array([x[0] for x in out], pa.int64()),
                 pa.array([x[1] for x in out], pa.int64()), pa.array([x[2] for x in out], pa.binary())],
                ["key", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256``, ``kept``.

    Texts are UTF-8 bytes, null texts empty.  ``n_spans`` counts the runs of
    removed bytes, ``kept_sha256`` is the digest of what is left.  ``kept`` holds
    the remaining bytes where some were removed but not all; elsewhere it is
    null.  A null key comes last; of rows that repeat a key, any is the earlier one.
    """
    names = docs.select(docs[key].alias("key"))
    if not names.groupBy("key").count().where("count > 1 or key is null").isEmpty():
        # Without keys of their own, rows get numbers in the order of their keys.
        rows = stored(docs.select(docs[key].alias("name"), docs[text].cast("string").alias("text"),
                                  F.monotonically_increasing_id().alias("row")), "repeats")
        placed = running(rows.select(F.lit(0).alias("all"), F.col("name").isNull().alias("unknown"), "name", "row"),
                         "all", ["unknown", "name", "row"]).select("row", F.col("at").alias("key"), "name")
        placed = stored(placed, "repeats")
        return _remove(rows.join(placed.select("row", "key"), "row").select("key", "text"), "key").join(
            placed.select("key", "name"), "key").withColumn("key", F.col("name")).drop("name").withColumnRenamed("key", key)
    return _remove(docs.select(docs[key].alias("key"), docs[text].alias("text")), key)


def _remove(docs: DataFrame, key: str) -> DataFrame:
    """What ``remove_repeats`` returns, for unique keys in the order of age."""
    kind = docs.schema["key"].dataType.simpleString()
    rows = docs.select("key", F.col("text").cast("string").alias("text"))
    anchors = stored(rows.mapInArrow(
        _anchors, f"key {kind}, n bigint, sha256 string, anchors array<bigint>"), "repeats")
    # Only digests that repeat, in a table of their own: Spark splits the join at a hot one.
    firsts = stored(anchors.where(F.col("n") >= WINDOW).groupBy("sha256").agg(
        F.min("key").alias("first"), F.count(F.lit(1)).alias("times")).where("times > 1"), "repeats")
    whole = anchors.select("key", "n", "sha256").join(firsts, "sha256", "left").withColumn(
        "copy", F.coalesce(F.col("key") != F.col("first"), F.lit(False))).drop("first", "times")
    whole = stored(whole, "repeats")

    again = (anchors.where("key is not null").select("key", F.explode("anchors").alias("anchor"))
             .repartitionByRange("anchor", "key").sortWithinPartitions("anchor")
             .mapInArrow(_repeated_anchors, f"key {kind}, anchor bigint"))
    found = (again.groupBy("key").agg(F.collect_set("anchor").alias("anchors"))
             .join(whole.where("copy").select("key"), "key", "left_anti"))
    texts = stored_by(rows.join(found, "key"), "key", "repeats")
    order = ["anchor", "same", "key", "start"]
    # Stored, as dealing rows out by range reads them twice.
    contexts = stored(texts.mapInArrow(
        _contexts, f"key {kind}, start int, count int, anchor bigint, same bigint, bytes binary"), "repeats")
    spans = stored(
        contexts.repartitionByRange(*order).sortWithinPartitions(*order)
        .mapInArrow(_shards, f"key {kind}, low bigint, high bigint, digest bigint"), "repeats")
    merged = spans.where("digest is not null").withColumn(
        "place", F.row_number().over(Window.partitionBy("digest").orderBy("key", "low"))).where("place > 1")
    spans = (spans.where("digest is null").select("key", "low", "high")
             .unionByName(merged.select("key", "low", "high"))
             .groupBy("key").agg(F.collect_list(F.struct("low", "high")).alias("spans")))
    cut = texts.drop("anchors").join(spans, "key").mapInArrow(
        _without, f"key {kind}, n_removed bigint, n_spans bigint, kept binary")
    copy = F.col("copy")
    return whole.join(cut, "key", "left").select(
        F.col("key").alias(key), F.col("n").alias("n_bytes"),
        F.when(copy, F.col("n")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(copy, F.lit(1)).otherwise(F.coalesce("n_spans", F.lit(0))).cast("bigint").alias("n_spans"),
        F.when(copy, F.sha2(F.lit(b""), 256)).when(F.col("n_removed") > 0, F.sha2("kept", 256))
        .otherwise(F.col("sha256")).alias("kept_sha256"),
        F.when(~copy & (F.col("n_removed") > 0), F.col("kept")).alias("kept"))
