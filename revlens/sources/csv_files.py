"""Review CSV files read with Spark's own CSV reader.

Columns are selected by header name after reading with every column as a
string; a schema passed to the reader would bind by position instead.  The
default is RFC 4180 (doubled quotes escape a quote, quoted fields may span
lines); ``rfc4180=False`` gives Spark's backslash escape and one record per
line, which shifts columns when a quoted field holds doubled quotes and a
comma.

A multi-line CSV file cannot be split between tasks, so large exports are
best landed once as Parquet (see ``csv_exports``) and read from there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.schemas import REVIEW_COLUMNS


def read_review_csv(spark: SparkSession, path: str | Sequence[str], rfc4180: bool = True,
                    columns: Sequence[str] = REVIEW_COLUMNS) -> DataFrame:
    """Read CSV review files with a header; every column a string.

    All files of one call need the same header, in the same order; a file with
    another one fails the read.  Read folders that differ one by one.
    """
    reader = (spark.read.option("header", "true").option("inferSchema", "false")
              .option("mode", "PERMISSIVE").option("enforceSchema", "false"))
    if rfc4180:
        reader = reader.option("escape", '"').option("multiLine", "true")
    df = reader.csv(path if isinstance(path, str) else list(path))
    present = set(df.columns)
    return df.select(*[F.col(f"`{c}`").cast("string").alias(c) if c in present
                       else F.lit(None).cast("string").alias(c) for c in columns])
