"""Approximate nearest neighbours by multi-index hashing.

A rotation learned from a sample turns vectors into binary codes that keep
neighbours similar.  Codes are split into substrings of 16 bits, and each
substring has an index of its own.  Two codes within the search radius must be
close in at least one substring, so probing the indexes for close substrings
finds every code within the radius.  Those vectors are compared in full.

The radius is learned too: on the sample, it covers nearly all true neighbours.
Queries come in blocks of bounded size, and each block visits all vectors where
they lie; only the nearest of each visit travel on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.stored import stored

#: About so many vectors, drawn by a hash, teach the rotation and the radius.
SAMPLE = 8192
#: Share of the sample's true neighbours that the radius has to cover.
COVERED = 0.985
#: Bytes of queries that are sent to all tasks at once, of vectors that one index
#: holds, and of differences that are computed at once.
QUERY_BYTES = 16 << 20
INDEX_BYTES = 32 << 20
COMPARED_BYTES = 4 << 20
ROUNDS = 30

_BITS = np.array([bin(k).count("1") for k in range(1 << 16)], np.uint8)


@dataclass(frozen=True)
class Coder:
    """Turns vectors into binary codes, as rows of 16-bit substrings."""

    mean: np.ndarray
    rotation: np.ndarray
    radius: int

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        bits = (vectors - self.mean) @ self.rotation > 0
        bits = np.pad(bits, ((0, 0), (0, -bits.shape[1] % 16)))
        return np.packbits(bits, axis=1).view(np.uint16)


def learn_coder(sample: np.ndarray, k: int) -> Coder:
    """Rotate the principal axes so that the signs lose as little as possible."""
    mean = sample.mean(axis=0)
    centred = sample - mean
    axes = np.linalg.svd(centred.T @ centred)[0]
    rotation = np.linalg.qr(np.random.default_rng(0).normal(size=axes.shape))[0]
    for _ in range(ROUNDS):
        u, _, v = np.linalg.svd(np.where(centred @ axes @ rotation > 0, 1.0, -1.0).T @ (centred @ axes))
        rotation = (u @ v).T
    coder = Coder(mean, axes @ rotation, 0)
    codes, squares = coder.codes(sample), (sample ** 2).sum(axis=1)
    apart = []
    for low in range(0, len(sample), 256):
        own = np.arange(low, min(low + 256, len(sample)))
        far = squares - 2 * sample[own] @ sample.T
        far[np.arange(len(own)), own] = np.inf
        near = np.argsort(far, axis=1)[:, :min(k, len(sample) - 1)]
        apart.append(_BITS[codes[own][:, None] ^ codes[near]].sum(axis=2).ravel())
    apart = np.concatenate(apart)
    return Coder(mean, axes @ rotation, int(np.quantile(apart, COVERED, method="higher")) if len(apart) else 0)


class MultiIndex:
    """An index of codes for each of their substrings."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.lists = []
        for part in codes.T:
            order = np.argsort(part, kind="stable")
            values, first = np.unique(part[order], return_index=True)
            self.lists.append((values, np.append(first, len(part)), order))

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose code differs from ``code`` in at most ``radius`` bits."""
        parts = len(self.lists)
        # If no substring were this close, the differences would exceed the radius.
        spare = radius - parts + 1
        reach = [spare // parts + (k < spare % parts) for k in range(parts)]
        found = np.zeros(len(self.codes), bool)
        for (values, first, order), own, close in zip(self.lists, code, reach):
            if close < 0:
                continue
            hit = np.flatnonzero(_BITS[values ^ own] <= close)
            sizes = first[hit + 1] - first[hit]
            at = np.arange(sizes.sum()) + np.repeat(first[hit] - np.cumsum(sizes) + sizes, sizes)
            found[order[at]] = True
        found = np.flatnonzero(found)
        return found[_BITS[self.codes[found] ^ code].sum(axis=1) <= radius]


def _matrix(column: pa.Array, dim: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)


def _visit(coder: Coder, rows: np.ndarray, queries: np.ndarray, k: int):
    """For each query its ``k`` nearest vectors in each index of a task."""
    asked = coder.codes(queries)
    dim = queries.shape[1]
    step = max(1, COMPARED_BYTES // (8 * dim))

    def search(table: pa.Table) -> pa.RecordBatch:
        own, ids = table.column("row").to_numpy(), table.column("id").combine_chunks()
        rank = np.empty(len(own), np.int64)  # of the ids, to settle ties
        rank[table.select(["id", "row"]).append_column("at", pa.array(np.arange(len(own)))).sort_by(
            [("id", "ascending"), ("row", "ascending")]).column("at").to_numpy()] = np.arange(len(own))
        vectors = _matrix(table.column("vector").combine_chunks(), dim)
        index = MultiIndex(coder.codes(vectors))
        out = []
        for q, (query, code) in enumerate(zip(queries, asked)):
            found = index.within(code, coder.radius)
            found = found[own[found] != rows[q]]
            if len(found) < k:  # an outlier: nothing is near, so all are compared
                found = np.flatnonzero(own != rows[q])
            apart = np.concatenate([np.zeros(0)] + [
                np.sqrt(((vectors[found[low:low + step]] - query) ** 2).sum(axis=1))
                for low in range(0, len(found), step)])
            if len(found) > k:
                near = apart <= np.partition(apart, k - 1)[k - 1]
                found, apart = found[near], apart[near]
            best = np.lexsort((rank[found], apart))[:k]
            out.append((np.full(len(best), rows[q]), found[best], apart[best]))
        query, found, apart = (np.concatenate(x) for x in zip(*out))
        return pa.RecordBatch.from_arrays(
            [pa.array(query), ids.take(pa.array(found)), pa.array(own[found]), pa.array(apart)],
            ["query", "id", "row", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += 8 * dim * len(batch)
            if size >= INDEX_BYTES:
                yield search(pa.Table.from_batches(held))
                held, size = [], 0
        if size:
            yield search(pa.Table.from_batches(held))

    return run


def nearest(vectors: DataFrame, queries: Column, k: int = 10, key: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's nearest rows.

    ``queries`` says which rows ask; all rows but the query's own can answer.
    ``score`` is the Euclidean distance of the original vectors; ties go to the
    smaller key, a null key last.  Vectors that are null, zero or hold a null or
    non-finite component take no part, nor do those whose length isn't the usual
    one.  Rows that repeat a key ask and answer for themselves.
    """
    value = vectors[vector].cast("array<double>")
    sound = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(
        value, lambda x: x != 0)
    rows = stored(vectors.where(sound).select(
        vectors[key].alias("id"), value.alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks"),
        F.monotonically_increasing_id().alias("row")), "neighbours")
    kind = rows.schema["id"].dataType.simpleString()
    usual = rows.groupBy(F.size("vector").alias("dim")).count().orderBy(F.desc("count"), "dim").first()
    found = f"query bigint, id {kind}, row bigint, score double"
    if usual is None:
        near = rows.sparkSession.createDataFrame([], found)
    else:
        rows = rows.where(F.size("vector") == usual["dim"])
        dim, chance = usual["dim"], F.pmod(F.xxhash64("row"), F.lit(1 << 40))
        sample = rows.where(chance < int(SAMPLE / usual["count"] * (1 << 40))).select("vector").toArrow()
        coder = learn_coder(_matrix(sample.column("vector").combine_chunks(), dim), k)
        asking = rows.where("asks")
        blocks = -(-asking.count() * 8 * dim // QUERY_BYTES)
        near = None
        for block in range(blocks):
            part = asking.where(chance % blocks == block).select("row", "vector").toArrow()
            visit = _visit(coder, part.column("row").to_numpy(),
                           _matrix(part.column("vector").combine_chunks(), dim), k)
            hits = rows.select("id", "row", "vector").mapInArrow(visit, found)
            near = hits if near is None else near.unionByName(hits)
        if near is None:
            near = rows.sparkSession.createDataFrame([], found)
    best = Window.partitionBy("query").orderBy("score", F.asc_nulls_last("id"), "row")
    ranked = near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    asked = rows.where("asks").select(F.col("row").alias("query"), F.col("id").alias("query_id"))
    return ranked.join(asked, "query").select("query_id", "rank", F.col("id").alias(key), "score")
