"""Reproducible train / validation / test split.

The split of a row depends on its Id alone: the first eight hex digits of
md5("<seed>:<Id>") modulo 100 pick a bucket.  Unlike ``randomSplit`` this
never changes with partitioning, row order or added rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPLITS = ("train", "validation", "test")


def split_key(id_col: str = "Id", seed: int = 42) -> Column:
    """The lower-case hex md5 digest of "<seed>:<Id>"."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))


def split_bucket(id_col: str = "Id", seed: int = 42, buckets: int = 100) -> Column:
    """First 8 hex digits of the digest, unsigned, modulo ``buckets``."""
    head = F.conv(F.substring(split_key(id_col, seed), 1, 8), 16, 10).cast("bigint")
    return F.pmod(head, F.lit(buckets))


def split_name(id_col: str = "Id", seed: int = 42,
               weights: Sequence[int] = (80, 10, 10)) -> Column:
    """"train" / "validation" / "test" by cumulative percentage weights."""
    if sum(weights) != 100 or len(weights) != 3:
        raise ValueError("weights must be three whole percentages summing to 100")
    bucket = split_bucket(id_col, seed)
    train_end = weights[0]
    val_end = weights[0] + weights[1]
    return (F.when(bucket < train_end, F.lit("train"))
            .when(bucket < val_end, F.lit("validation"))
            .otherwise(F.lit("test")))


def tag_split(prepared: DataFrame, id_col: str = "Id", seed: int = 42,
              weights: Sequence[int] = (80, 10, 10)) -> DataFrame:
    """Adds the ``split`` column to prepared rows."""
    return prepared.withColumn("split", split_name(id_col, seed, weights))


def split_sizes(split: DataFrame) -> DataFrame:
    """Exactly one row per split name, 0 for an empty split.

    The three names come from a literal inline table and are joined to the
    (at most three-row) aggregate, so the data is scanned once.
    """
    spark = split.sparkSession
    names = spark.createDataFrame([(s, i) for i, s in enumerate(SPLITS)],
                                  "split string, pos int")
    counts = split.groupBy("split").agg(F.count(F.lit(1)).alias("rows"))
    return (names.join(F.broadcast(counts), "split", "left")
            .select("split", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "pos")
            .orderBy("pos").drop("pos"))


def split_label_counts(split: DataFrame) -> DataFrame:
    """Rows per split and class that occur together."""
    return split.groupBy("split", "label").agg(F.count(F.lit(1)).alias("rows"))


def split_leakage(split: DataFrame) -> DataFrame:
    """One row: how many held-out rows share their cleaned text with training.

    Reviews repeated under another product get a new Id, so the Id-based
    split can place copies on both sides and inflate held-out accuracy.
    Texts are compared by their SHA-256 after cleaning; the empty text counts
    too.  One partial aggregate finds all, so a very common text costs one
    partial row per task.
    """
    per_text = (split.groupBy(F.sha2("clean_text", 256).alias("digest"))
                .agg(F.count_if(F.col("split") == "train").alias("train_rows"),
                     F.count_if(F.col("split") == "validation").alias("validation_rows"),
                     F.count_if(F.col("split") == "test").alias("test_rows")))
    splits = sum((F.col(f"{name}_rows") > 0).cast("int") for name in SPLITS)
    in_train = F.col("train_rows") > 0
    return per_text.agg(
        F.count_if(splits >= 2).alias("shared_texts"),
        F.coalesce(F.sum("validation_rows"), F.lit(0)).cast("bigint").alias("validation_rows"),
        F.coalesce(F.sum(F.when(in_train, F.col("validation_rows"))), F.lit(0)).cast("bigint")
        .alias("validation_rows_in_train"),
        F.coalesce(F.sum("test_rows"), F.lit(0)).cast("bigint").alias("test_rows"),
        F.coalesce(F.sum(F.when(in_train, F.col("test_rows"))), F.lit(0)).cast("bigint")
        .alias("test_rows_in_train"))
