"""Intermediate tables in the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from revlens.session import new_run_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    Later steps then read files that survive lost executors, and do not
    repeat the work behind them.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_by(df: DataFrame, key: str, purpose: str) -> DataFrame:
    """Like ``stored``, with the rows in buckets of ``key``: joining them on it
    later doesn't shuffle them again."""
    spark = df.sparkSession
    name = f"bucketed_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (df.write.bucketBy(buckets, key).format("parquet").option("compression", "zstd")
     .option("path", new_run_dir(spark, purpose)).saveAsTable(name))
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # only the catalog's entry: the files are read by path
    return table


def keep_keys(docs: DataFrame, kept: DataFrame, key: str) -> DataFrame:
    """The rows of ``docs`` whose ``key``, null included, occurs in ``kept``."""
    keys = kept.select(kept[key].alias("_kept_key"))
    return docs.join(keys, docs[key].eqNullSafe(keys["_kept_key"]), "left_semi")
