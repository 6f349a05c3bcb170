"""A Merkle manifest of a dataset, with a proof for every row.

Each row is a leaf: a digest of its fields.  The leaves of a group form a tree in
which every two neighbours become their common digest, and the groups' tops form
one more tree.  Its root stands for the whole dataset.  A row's proof holds the
digests beside its way to the root; with them anyone who has the row alone can
recompute the root.

1. Leaves are numbered within their groups, and blocks of neighbours are folded
   level by level, so few rounds build trees of any size.
2. Every node links to its parent and holds the digest beside it.  In each round
   nodes are joined with the nodes that they lead to: the proofs are put together
   and the links reach twice as far, until all lead to the root.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.running import running
from revlens.llm.stored import stored

#: Levels of a tree that are built at once, from blocks of 2 ** LEVELS nodes.
LEVELS = 10
#: The tree over the tops of all groups.
TOP = -1
#: Up to so many nodes are sent to all tasks instead of being shuffled.
FEW_NODES = 4096

_STEP = "struct<before: string, after: string>"
_NODE = "struct<tree: bigint, level: int, at: bigint>"


def record_digest(*fields: Column) -> Column:
    """The digest of a row: each field's length in bytes and its text; ``-`` for nulls."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root to which a leaf and a proof lead."""
    return F.aggregate(proof, leaf, lambda at, step: F.sha2(F.concat(step.before, at, step.after), 256))


def proof_digest(proof: Column) -> Column:
    """One digest for all digests of a proof, from the leaf up."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step.before, step.after)), ""), 256)


def _node(tree: Column, level: Column, at: Column) -> Column:
    return F.struct(tree.alias("tree"), level.cast("int").alias("level"), at.cast("bigint").alias("at")).cast(_NODE)


def _height(count: Column) -> Column:
    """Levels above the leaves of a tree with ``count`` leaves."""
    return F.when(count < 2, 0).otherwise(F.length(F.bin(count - 1)))


def _levels(leaves: Column, most: Column) -> Column:
    """``leaves`` and, level by level, the digests of each two neighbours."""
    def above(below: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.ceil(F.size(below) / 2).cast("int") - 1), lambda k: F.sha2(
            F.concat(F.get(below, 2 * k), F.coalesce(F.get(below, 2 * k + 1), F.lit(""))), 256))

    return F.aggregate(F.sequence(F.lit(1), F.lit(LEVELS)), F.array(leaves),
                       lambda levels, k: F.when(k <= most, F.concat(levels, F.array(above(F.element_at(levels, -1)))))
                       .otherwise(levels))


def _grow(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links of all nodes below the tops of their trees, and the tops.

    ``leaves`` has ``tree``, ``height`` of the tree, ``at`` and ``digest``.
    """
    highest = leaves.agg(F.max("height")).first()[0] or 0
    links = [leaves.sparkSession.createDataFrame([], f"node {_NODE}, next {_NODE}, proof array<{_STEP}>")]
    tops, nodes = [leaves.where("height = 0")], leaves.where("height > 0")
    for base in range(0, highest, LEVELS):
        blocks = (nodes.groupBy("tree", "height", F.shiftright("at", LEVELS).alias("block"))
                  .agg(F.array_sort(F.collect_list(F.struct("at", "digest"))).alias("nodes"))
                  .select("tree", "height", "block",
                          _levels(F.col("nodes.digest"), F.least(F.lit(LEVELS), F.col("height") - base)).alias("levels")))
        blocks = stored(blocks, "manifest")
        beside = F.transform(F.slice("levels", F.lit(1), F.size("levels") - 1), lambda row, up: F.transform(
            row, lambda _, k: F.struct(up.alias("up"), k.alias("k"), F.coalesce(
                F.get(row, k.bitwiseXOR(F.lit(1))), F.lit("")).alias("digest"))))
        rows = blocks.select("tree", "block", F.explode(F.flatten(beside)).alias("side")).select("tree", "block", "side.*")
        at = F.col("block") * F.expr(f"shiftleft(1L, {LEVELS} - up)") + F.col("k")
        left = F.col("k") % 2 == 1
        links.append(rows.select(
            _node(F.col("tree"), F.col("up") + base, at).alias("node"),
            _node(F.col("tree"), F.col("up") + base + 1, F.shiftright(at, 1)).alias("next"),
            F.array(F.struct(F.when(left, F.col("digest")).otherwise("").alias("before"),
                             F.when(left, "").otherwise(F.col("digest")).alias("after")).cast(_STEP)).alias("proof")))
        ends = blocks.select("tree", "height", F.col("block").alias("at"),
                             F.element_at(F.element_at("levels", -1), 1).alias("digest"))
        tops.append(ends.where(F.col("height") <= base + LEVELS))
        nodes = ends.where(F.col("height") > base + LEVELS)
    return _all(links), _all(tops)


def _all(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def build_manifest(docs: DataFrame, leaf: Column, group: str, order: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns, ``leaf``, ``subroot``, ``root`` and ``proof``, per row.

    ``leaf`` is the digest of a row (see ``record_digest``).  Leaves follow
    ``order`` within their ``group``, nulls first, then their digests; rows that
    repeat each other are leaves of their own.  Groups follow the bytes of their
    names, the null group first.  An empty table has no root and gives no rows.
    """
    rows = docs.select(docs[group].cast("string").alias("group"), docs[order].alias("order"), leaf.alias("digest"),
                       F.struct(*[docs[c] for c in keep], F.lit(0).alias("_")).alias("kept"))
    rows = stored(running(stored(rows, "manifest"), "group", ["order", "digest"]).drop("order"), "manifest")

    sizes = rows.groupBy("group").agg(F.count(F.lit(1)).alias("leaves"))
    groups = stored(running(sizes.withColumn("all", F.lit(0)), "all", ["group"]).select(
        F.col("group").alias("name"), F.col("at").alias("tree"), _height(F.col("leaves")).alias("height")), "manifest")
    rows = rows.join(groups, F.col("group").eqNullSafe(F.col("name"))).drop("group", "name")
    links, tops = _grow(rows.select("tree", "height", "at", "digest"))

    tops = stored(tops.select(F.lit(TOP).cast("bigint").alias("tree"), F.col("tree").alias("at"), "digest"), "manifest")
    count = tops.count()
    upper, root = _grow(tops.withColumn("height", _height(F.lit(count))))
    root = (root.first() or {"digest": None})["digest"]
    height = max(count - 1, 0).bit_length()
    depth = height + (groups.agg(F.max("height")).first()[0] or 0)
    end = _node(F.lit(TOP), F.lit(height), F.lit(0))

    # The top of a group's tree is a leaf of the tree above.
    heights = groups.select(F.col("tree").alias("of"), "height")
    own = links.join(heights, F.col("next.tree") == F.col("of")).withColumn("next", F.when(
        F.col("next.level") == F.col("height"), _node(F.lit(TOP), F.lit(0), F.col("of"))).otherwise(F.col("next")))
    ways = own.select("node", "next", "proof").unionByName(upper)
    start = F.when(F.col("height") == 0, _node(F.lit(TOP), F.lit(0), F.col("tree"))).otherwise(
        _node(F.col("tree"), F.lit(0), F.col("at")))
    leaves = rows.select("kept", "digest", "tree", start.alias("next"), F.array().cast(f"array<{_STEP}>").alias("proof"))
    proved = _to_the_end(leaves, stored(ways, "manifest"), end, depth)
    names = tops.select(F.col("at").alias("of"), F.col("digest").alias("subroot"))
    return proved.join(names, F.col("tree") == F.col("of")).select(
        *[F.col("kept")[c].alias(c) for c in keep], F.col("digest").alias("leaf"), "subroot",
        F.lit(root).alias("root"), "proof")


def _to_the_end(leaves: DataFrame, ways: DataFrame, end: Column, depth: int) -> DataFrame:
    """``leaves`` with whole proofs, by links that double their reach each round."""
    done = [leaves.where(F.col("next") == end)]
    leaves = leaves.where(F.col("next") != end)
    for k in range(depth.bit_length()):
        far = ways.select(F.col("node").alias("from"), F.col("next").alias("to"), F.col("proof").alias("more"))
        # Near the root few nodes serve all leaves: those go to every task.
        if far.limit(FEW_NODES + 1).count() <= FEW_NODES:
            far = F.broadcast(far)
        leaves = stored(_longer(leaves, far), "manifest")
        done.append(leaves.where(F.col("next") == end))
        leaves = leaves.where(F.col("next") != end)
        # All leaves are past the lowest levels of their trees by now.
        ways = ways.where((F.col("node.tree") == TOP) | (F.col("node.level") >= (2 << k) - 1))
        ways = stored(_longer(ways.where(F.col("next") != end), far).unionByName(ways.where(F.col("next") == end)),
                      "manifest")
    return _all(done)


def _longer(rows: DataFrame, far: DataFrame) -> DataFrame:
    return rows.join(far, F.col("next") == F.col("from")).withColumns(
        {"next": F.col("to"), "proof": F.concat("proof", "more")}).drop("from", "to", "more")
