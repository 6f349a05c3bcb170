"""Places and running sums within groups of any size.

A window over a group brings all its rows into one task.  Here the rows are
dealt out by range first, so a large group is cut into pieces; each piece is
summed up by itself and then continues the pieces before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.stored import stored


def running(rows: DataFrame, group: str, order: list[str], sums: tuple[str, ...] = ()) -> DataFrame:
    """Add ``at``, a row's place in its group from 0, and make each column of
    ``sums`` the sum over the group's rows up to this one.

    Rows come in the order of ``order``, nulls first; those that agree in it take
    any order.  A null group is a group too.
    """
    dealt = stored(rows.repartitionByRange(group, *order).withColumn("_part", F.spark_partition_id()), "running")
    piece = Window.partitionBy("_part", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    counted = dealt.withColumns({"at": F.count(F.lit(1)).over(piece) - 1, **{c: F.sum(c).over(piece) for c in sums}})

    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = dealt.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_at"), *[F.sum(c).alias(f"_{c}") for c in sums])
    names = ["_at", *[f"_{c}" for c in sums]]
    # Only the first group of a part can have begun before it: one row per part at most.
    carried = pieces.select(F.col("_part").alias("_to"), F.col(group).alias("_of"),
                            *[F.sum(c).over(before).alias(c) for c in names]).where("_at > 0")
    joined = counted.join(F.broadcast(carried), (F.col("_part") == F.col("_to")) & F.col(group).eqNullSafe(F.col("_of")),
                          "left")
    return joined.select(
        *[c for c in rows.columns if c not in sums],
        *[(F.col(c) + F.coalesce(F.col(f"_{c}"), F.lit(0))).alias(c) for c in ("at", *sums)])
