"""Exact duplicates by sorting contents.

Texts are equal when they are the same after each run of ASCII white space is
replaced by one space.  Sampled splitters deal the normalised texts out by
range, and each partition is sorted, so equal texts lie side by side and
comparing whole neighbours finds them.  The identifier is part of the sort
key: a text repeated very often is spread over several partitions, and the
runs at their edges are joined afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.stored import keep_keys, stored

#: Characters of a text in the keys that choose splitters.  Equal texts agree
#: in them and in the hash that follows, whatever their length.
SPLITTER_CHARS = 48


def normalised(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each text with the one before it; a row per document.

    ``head`` is the run's first identifier in this partition and ``size`` its
    length.  ``edge`` is 1 for the partition's first run, 2 for its last.  The
    first row of such a run carries the text, to compare it with the runs of
    neighbouring partitions.
    """
    part = TaskContext.get().partitionId()
    held: list[pa.Array] = []
    text: pa.Scalar | None = None
    first = True

    def run(edge: int) -> pa.RecordBatch:
        ids = pa.concat_arrays(held)
        return emit(ids, np.array([len(ids)]), [text.as_py()], np.array([edge]), bool(edge))

    def emit(ids, sizes, texts, edges, with_text=False) -> pa.RecordBatch:
        starts = np.cumsum(sizes) - sizes
        rows = np.repeat(np.arange(len(sizes)), sizes)
        digests = pa.array([hashlib.sha256(t.encode("utf-8")).hexdigest() for t in texts])
        shown = [None] * len(ids)
        if with_text:
            shown[0] = texts[0]
        leads = np.zeros(len(ids), bool)
        leads[starts] = True
        return pa.RecordBatch.from_arrays(
            [ids, ids.take(pa.array(starts[rows])), pa.array(sizes[rows]), digests.take(pa.array(rows)),
             pa.array(leads), pa.array(np.full(len(ids), part, np.int32)),
             pa.array(edges[rows].astype(np.int32)), pa.array(shown, pa.string())],
            ["key", "head", "size", "text_sha256", "leads", "part", "edge", "edge_text"])

    for batch in batches:
        if not len(batch):
            continue
        ids, texts = batch.column("key"), batch.column("text")
        changes = np.ones(len(batch), bool)
        changes[1:] = pc.not_equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)
        changes[0] = text is None or text.as_py() != texts[0].as_py()
        at = np.flatnonzero(changes)
        if not len(at):
            held.append(ids)
            continue
        if at[0] > 0:
            held.append(ids[:at[0]])
        if text is not None:
            yield run(1 if first else 0)
            first = False
        if len(at) > 1:
            inner, sizes = at[:-1], np.diff(at)
            if first:  # the partition's first run is over within this batch
                text, held = texts[int(inner[0])], [ids[int(inner[0]):int(at[1])]]
                yield run(1)
                first = False
                inner, sizes = inner[1:], sizes[1:]
            if len(inner):
                yield emit(ids[int(inner[0]):int(at[-1])], sizes,
                           texts.take(pa.array(inner)).to_pylist(), np.zeros(len(inner), int))
        text, held = texts[int(at[-1])], [ids[int(at[-1]):]]
    if text is not None:
        yield run(2)


def find_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``, per row.

    Of equal texts the row with the smallest ``key`` stays; a null key comes
    last.  Null texts count as empty, and empty texts equal each other.  Rows
    that repeat a key and its text are copies like any others, and one stays.
    """
    kind = docs.select(key).schema[0].dataType.simpleString()
    rows = docs.select(docs[key].alias("key"), normalised(docs[text]).alias("text"))
    order = [F.substring("text", 1, SPLITTER_CHARS), F.xxhash64("text")]
    last = F.asc_nulls_last("key")
    runs = stored(
        rows.repartitionByRange(*order, last).sortWithinPartitions(*order, "text", last)
        .mapInArrow(_runs, f"key {kind}, head {kind}, size bigint, text_sha256 string, leads boolean, "
                           "part int, edge int, edge_text string"), "exact-copies")
    # At most two rows per partition: the runs that may go on in the next one.
    line = Window.orderBy("part", "edge")
    edges = (runs.where(F.col("edge_text").isNotNull())
             .withColumn("again", F.coalesce(F.lag("edge_text").over(line) == F.col("edge_text"),
                                             F.lit(False)))
             .drop("edge_text")
             .withColumn("chain", F.sum((~F.col("again")).cast("int")).over(line)))
    chain = Window.partitionBy("chain")
    joined = edges.select("part", "edge", F.min("head").over(chain).alias("keep"),
                          F.sum("size").over(chain).alias("total"), "again")
    return (runs.join(F.broadcast(joined), ["part", "edge"], "left")
            .select(F.col("key").alias(key),
                    F.when(F.col("total").isNull(), F.col("head")).otherwise(F.col("keep")).alias("keep_id"),
                    F.coalesce("total", "size").alias("group_size"),
                    (F.col("leads") & ~F.coalesce("again", F.lit(False))).alias("kept"),
                    "text_sha256"))


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, one per text, with all their columns."""
    # Rows go by a number of their own: a key can be null or repeated.
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "exact-copies-rows")
    place = F.struct(rows[key].isNull().alias("unknown"), rows[key].alias("key"), F.col("_row").alias("row"))
    found = find_copies(rows.select(place.alias("place"), rows[text].alias("text")), "place", "text")
    return keep_keys(rows, found.where("kept").select(F.col("place.row").alias("_row")), "_row").drop("_row")
