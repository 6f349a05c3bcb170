"""The trie of all beginnings that conversations share.

A node is a distinct sequence of first turns.  A conversation is known by running
digests, so each of its beginnings is one short row, and equal beginnings meet in
a grouping.

Sums over subtrees are taken in fragments.  Nodes with about equally many
conversations that hang together are one fragment, whose size is bounded, however
many conversations share a beginning.  A task gives the nodes of its fragments
slots in flat arrays, by a minimal perfect hash of their digests, and adds counts
up from the deepest nodes to their parents' slots.  Tops of fragments hand their
sums on to the fragments above.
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
from revlens.llm.stored import stored
from revlens.llm.texts import mixed

#: A node's class grows by one each time that its conversations double so often.
CLASS_BITS = 6
#: Levels of the trie that a fragment can span.
BAND = 1024


class SlotTable:
    """A minimal perfect hash: n distinct digests of 128 bits get slots 0 to n - 1.

    Each level gives a place to the digests that hash to one alone; the others go
    on to the next level.
    """

    def __init__(self, high: np.ndarray, low: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0
        self.high, self.low = np.empty_like(high), np.empty_like(low)
        rest = np.arange(len(high))
        while len(rest):
            place = self._place(high[rest], low[rest], len(self.levels), 2 * len(rest))
            alone = np.bincount(place, minlength=2 * len(rest)) == 1
            slots = self.size + np.cumsum(alone) - 1
            self.levels.append((alone, slots))
            put = alone[place]
            self.high[slots[place[put]]] = high[rest[put]]
            self.low[slots[place[put]]] = low[rest[put]]
            self.size += int(alone.sum())
            rest = rest[~put]

    @staticmethod
    def _place(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(high ^ mixed(low + np.uint64(level))) % np.uint64(size)).astype(np.int64)

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """The slot of each digest, or -1: what stands there has to be the digest itself."""
        out = np.full(len(high), -1)
        rest = np.arange(len(high))
        for level, (alone, slots) in enumerate(self.levels):
            place = self._place(high[rest], low[rest], level, len(alone))
            put = alone[place]
            at = slots[place[put]]
            same = (self.high[at] == high[rest[put]]) & (self.low[at] == low[rest[put]])
            out[rest[put][same]] = at[same]
            rest = rest[~put]
        return out


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``n_children``, ``n_leaves`` and ``saved`` of the nodes of whole fragments
    up to their tops, on top of what came from the fragments below."""
    for shard in whole_groups(batches, ["top_a", "top_b"]):
        if not len(shard):
            continue
        column = lambda name: shard.column(name).to_numpy()
        digest = lambda a, b: (column(a).view(np.uint64), column(b).view(np.uint64))
        table = SlotTable(*digest("a", "b"))
        slot = table.slots(*digest("a", "b"))
        flat = {name: np.zeros(table.size, np.int64)
                for name in ("depth", "parent", "n_convs", "n_bytes", "n_children", "n_leaves", "saved")}
        for name, values in flat.items():
            values[slot] = table.slots(*digest("up_a", "up_b")) if name == "parent" else column(name)
        parent, children, leaves, saved = (flat[n] for n in ("parent", "n_children", "n_leaves", "saved"))
        np.add.at(children, parent[parent >= 0], 1)
        leaves += children == 0
        saved += (flat["n_convs"] - 1) * flat["n_bytes"]
        deepest = np.argsort(-flat["depth"], kind="stable")
        for nodes in np.split(deepest, np.flatnonzero(np.diff(flat["depth"][deepest])) + 1):
            nodes = nodes[parent[nodes] >= 0]
            np.add.at(leaves, parent[nodes], leaves[nodes])
            np.add.at(saved, parent[nodes], saved[nodes])
        for name in ("n_children", "n_leaves", "saved"):
            shard = shard.set_column(shard.schema.get_field_index(name), name, pa.array(flat[name][slot]))
        yield from shard.combine_chunks().to_batches()


def _join_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per node from its pieces of text, which come in order."""
    node, digest = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"a": node[0], "b": node[1], "ends_sha256": digest.hexdigest()}])

    for batch in batches:
        for a, b, text in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "text"))):
            if node == (a, b):
                digest.update(b"," + text.encode())
                continue
            if node:
                yield row()
            node, digest = (a, b), hashlib.sha256(text.encode())
    if node:
        yield row()


def _beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row for each first ``depth`` turns of each conversation, 0 included, with
    the digest (``a``, ``b``) and that of one turn less."""
    rows = running(turns, "conv", ["turn", "digest"])
    own = [F.xxhash64(*c).cast("decimal(20,0)") for c in (("at", "digest"), ("digest", "at"))]
    rows = running(rows.select("conv", "at", "n_bytes", own[0].alias("x"), own[1].alias("y"), own[0].alias("own_x"),
                               own[1].alias("own_y")).withColumnRenamed("at", "before"), "conv", ["before"], ("x", "y"))
    first = F.col("before") == 0
    up_x, up_y = F.col("x") - F.col("own_x"), F.col("y") - F.col("own_y")
    return rows.select(
        "conv", (F.col("before") + 1).alias("depth"), "n_bytes",
        F.xxhash64("x", "y").alias("a"), F.xxhash64("y", "x").alias("b"),
        F.when(first, 0).otherwise(F.xxhash64(up_x.cast(rows.schema["x"].dataType), up_y.cast(rows.schema["y"].dataType)))
        .alias("up_a"),
        F.when(first, 0).otherwise(F.xxhash64(up_y.cast(rows.schema["y"].dataType), up_x.cast(rows.schema["x"].dataType)))
        .alias("up_b")).unionByName(conversations.select(
            "conv", *[F.lit(0).cast("bigint").alias(c) for c in ("depth", "n_bytes", "a", "b")],
            *[F.lit(None).cast("bigint").alias(c) for c in ("up_a", "up_b")]))


def _ends(starts: DataFrame) -> DataFrame:
    """Per node a digest of the conversations that end there, in rising order."""
    last = starts.groupBy("conv").agg(F.max_by(F.struct("a", "b"), "depth").alias("at")).select("at.*", "conv")
    # A node where very many end is cut into pieces of its range.
    dealt = stored(last.where("conv is not null").repartitionByRange("a", "b", "conv")
                   .withColumn("part", F.spark_partition_id()), "prefix-trie")
    pieces = dealt.groupBy("a", "b", "part").agg(
        F.array_join(F.array_sort(F.collect_list("conv")).cast("array<string>"), ",").alias("text"))
    return (pieces.repartition("a", "b").sortWithinPartitions("a", "b", "part")
            .mapInArrow(_join_digests, "a bigint, b bigint, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conversation: str = "conv_id",
                turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    ``conv_id`` is the smallest conversation that begins so and ``parent_conv_id``
    that of one turn less; ``depth`` counts turns, ``n_convs`` conversations,
    ``n_children`` different next turns, and ``n_leaves`` the different whole
    conversations below that no other continues.  ``saved_tokens`` is how many bytes
    of text are spared if each shared turn is processed once, in all the subtree.
    ``ends_sha256`` is a digest of the conversations that end here.

    Turns come in the order of ``turn``, nulls first, then of a digest.  Null roles
    and texts count as empty.  ``conversations`` lists further ones, which may have no
    turns.  A null conversation counts, but is named nowhere.  Without any
    conversation there are no rows.
    """
    clean = [F.coalesce(turns[c].cast("string"), F.lit("")) for c in (role, text)]
    rows = turns.select(
        turns[conversation].alias("conv"), turns[turn].alias("turn"),
        F.sha2(F.concat(F.length(clean[0]).cast("string"), F.lit(":"), *clean), 256).alias("digest"),
        F.octet_length(clean[1]).cast("bigint").alias("n_bytes"))
    names = rows.select("conv")
    if conversations is not None:
        names = names.unionByName(conversations.select(conversations[conversation].alias("conv")))
    starts = stored(_beginnings(rows, names.distinct()), "prefix-trie")

    size = F.count(F.lit(1))
    crowded = stored(starts.groupBy("a", "b").agg(size.alias("size")).where(F.col("size") >= 1 << CLASS_BITS)
                     .select("a", "b", F.expr(f"(length(bin(size)) - 1) div {CLASS_BITS}").alias("kind")), "prefix-trie")
    fragment = Window.partitionBy("conv", "band", "kind")
    placed = (starts.join(crowded, ["a", "b"], "left")
              .withColumns({"kind": F.coalesce("kind", F.lit(0)), "band": F.expr(f"depth div {BAND}")})
              .withColumn("top", F.min(F.struct("depth", "a", "b")).over(fragment)))
    nodes = stored(placed.groupBy("a", "b").agg(
        F.min("conv").alias("conv"), size.alias("n_convs"),
        *[F.min(c).alias(c) for c in ("depth", "n_bytes", "up_a", "up_b", "kind", "band", "top")])
        .withColumns({"top_a": F.col("top.a"), "top_b": F.col("top.b")}).drop("top"), "prefix-trie")

    summed, handed = None, None
    sums = ("n_children", "n_leaves", "saved")
    for r in sorted(nodes.select("band", "kind").distinct().collect(), key=lambda r: (-r.band, r.kind)):
        part = nodes.where((F.col("band") == r.band) & (F.col("kind") == r.kind))
        if handed is None:
            part = part.withColumns({c: F.lit(0).cast("bigint") for c in sums})
        else:
            below = handed.groupBy("a", "b").agg(*[F.sum(c).alias(c) for c in sums])
            part = part.join(below, ["a", "b"], "left").fillna(0, list(sums))
        # No node has a parent with the digest of another, so a missing one can be anything.
        part = part.withColumns({c: F.coalesce(c, F.lit(-1)) for c in ("up_a", "up_b")})
        done = stored(part.repartition("top_a", "top_b").sortWithinPartitions("top_a", "top_b")
                      .mapInArrow(_sum_up, part.schema), "prefix-trie")
        tops = done.where("a = top_a and b = top_b and depth > 0").select(
            F.col("up_a").alias("a"), F.col("up_b").alias("b"), F.lit(1).cast("bigint").alias("n_children"), "n_leaves",
            "saved")
        summed = done if summed is None else summed.unionByName(done)
        handed = tops if handed is None else handed.unionByName(tops)
    if summed is None:
        summed = nodes.withColumns({c: F.lit(0).cast("bigint") for c in sums})
    parents = nodes.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv").alias("parent"))
    return (summed.join(parents, ["up_a", "up_b"], "left").join(_ends(starts), ["a", "b"], "left").select(
        F.col("conv").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
