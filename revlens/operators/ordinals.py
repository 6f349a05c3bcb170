"""Gap-free row numbering 0..n-1 in a total order, without one big task.

A global ``row_number()`` window moves every row into a single partition.
Instead the rows are range-partitioned on the sort keys and sorted within
each partition; ``monotonically_increasing_id`` then carries the partition
index (upper 31 bits) and the position inside it (lower 33 bits).  A
per-partition count, one row per partition, gives each partition its start
offset, which is broadcast back.  The numbered rows are checkpointed first
so that the counts and the positions come from the same materialisation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_POS_BITS = 33


def assign_order(df: DataFrame, sort_keys: Sequence[Column], order_col: str = "order",
                 num_partitions: int | None = None) -> DataFrame:
    """Adds ``order_col`` = 0..n-1 following ``sort_keys`` (ascending).

    Rows that tie on every key are interchangeable and take consecutive
    numbers in an unspecified order.  A tie-breaker on the input position
    spreads a heavily repeated key over several range partitions.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.select("*", *[k.alias(f"_k{i}") for i, k in enumerate(sort_keys)],
                      F.monotonically_increasing_id().alias("_tie"))
    key_names = [f"_k{i}" for i in range(len(sort_keys))] + ["_tie"]
    ranged = (keyed.repartitionByRange(parts, *key_names)
              .sortWithinPartitions(*key_names)
              .withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftright("_mid", _POS_BITS))
              .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1))))
    ranged = ranged.checkpoint(eager=True)
    # One row per non-empty partition: a size bounded by the partition count.
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")
                          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
         - F.col("_n")).alias("_start"))
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(order_col, (F.col("_start") + F.col("_pos")).cast("bigint"))
            .drop(*key_names, "_mid", "_part", "_pos", "_start"))
