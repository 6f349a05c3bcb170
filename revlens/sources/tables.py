"""Parquet tables: read by name with a fixed schema, replace, append."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.schemas import TABLE_SCHEMAS
from revlens.session import assert_replaceable


def table_path(source_dir: str, name: str) -> str:
    """``<source_dir>/<name>.parquet``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str,
               partitions: int | None = None) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet`` and bind it to the known schema.

    Columns are selected by name and cast to the declared types, so extra
    columns are dropped and Parquet column pruning still applies.
    ``partitions`` deals the rows out anew, for a small file with work for many
    cores; it costs a shuffle.
    """
    df = spark.read.parquet(table_path(source_dir, name))
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        df = df.select([F.col(f"`{f.name}`").cast(f.dataType).alias(f.name)
                        for f in schema.fields])
    return df.repartition(partitions) if partitions else df


def result_scan(spark: SparkSession, path: str,
                fields: list[str] | None = None) -> DataFrame:
    """Read a stored result table, optionally only some of its fields."""
    df = spark.read.parquet(path)
    return df.select(*[F.col(f"`{c}`") for c in fields]) if fields else df


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the table at ``path`` with ``df`` (drop, then insert).

    Only a folder that Spark wrote (it has ``_SUCCESS``) is replaced.
    """
    assert_replaceable(df.sparkSession, path, "_SUCCESS")
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def stream_glob(path: str) -> str:
    """A path form that Spark's file stream source accepts for a single file.

    The streaming file source needs a folder or a glob; a glob that matches
    exactly the given path works for both a file and a folder.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"
