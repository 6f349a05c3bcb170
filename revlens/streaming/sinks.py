"""Idempotent per-batch writes and readers of the resulting folders."""

from __future__ import annotations

import time
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COL = "batch_id"
#: Folder of merged batches beside the batches themselves.
MERGED = "_merged"
#: How long a replaced folder stays for readers that had begun.
KEEP_SECONDS = 900

#: Folders that this process wrote.  It deletes no others.
_MADE_HERE: set[str] = set()


def made_here(path: str) -> None:
    _MADE_HERE.add(path)


def delete_made_here(spark: SparkSession, path: str) -> None:
    """Delete a folder if this process wrote it; leave it otherwise."""
    if path in _MADE_HERE:
        jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)
        _MADE_HERE.discard(path)


def batch_path(output: str, batch_id: int) -> str:
    """The folder of one micro-batch's output."""
    return f"{output.rstrip('/')}/{BATCH_COL}={batch_id}"


def write_batch(df: DataFrame, output: str, batch_id: int, fmt: str = "parquet") -> None:
    """Replace the output of one micro-batch: a retry overwrites, never adds."""
    df.write.mode("overwrite").format(fmt).save(batch_path(output, batch_id))
    made_here(batch_path(output, batch_id))


class SnapshotRetention:
    """Deletes older snapshot folders that this process wrote itself.

    A snapshot stream writes one small folder per micro-batch; without
    pruning a long-running query accumulates them.  A snapshot stays for
    ``KEEP_SECONDS`` after the next one, so that slow readers can finish it, and
    the newest ``keep`` always stay.
    """

    def __init__(self, output: str, keep: int = 2):
        self.output = output
        self.keep = max(keep, 2)
        self.written: dict[int, float] = {}

    def written_batch(self, spark: SparkSession, batch_id: int) -> None:
        self.written[batch_id] = time.time()
        ids = sorted(self.written)
        for old, following in list(zip(ids, ids[1:]))[:len(ids) - self.keep]:
            if time.time() - self.written[following] < KEEP_SECONDS:
                break
            delete_made_here(spark, batch_path(self.output, old))
            del self.written[old]


class Segment(NamedTuple):
    """A folder that holds the rows of batches ``first`` to ``last``."""
    first: int
    last: int
    path: str


def _finished(spark: SparkSession, pattern: str) -> list[str]:
    """Folders that match ``pattern`` and were written to the end."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    fs = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getParent().getName() for status in fs.globStatus(done) or []]


def segments(spark: SparkSession, output: str) -> list[Segment]:
    """The folders that together hold each row of all finished batches once.

    A merged folder stands for its whole range of batches from the moment that it
    is finished; of merged folders within each other, the widest counts.
    """
    output = output.rstrip("/")
    merged = [Segment(*map(int, name.split("-")[:2]), f"{output}/{MERGED}/{name}")
              for name in _finished(spark, f"{output}/{MERGED}/*")]
    single = [Segment(i, i, batch_path(output, i)) for i in batch_ids(spark, output)]
    out: list[Segment] = []
    for segment in sorted(merged + single, key=lambda s: (s.first, -s.last, MERGED not in s.path)):
        if not out or segment.first > out[-1].last:
            out.append(segment)
    return out


def data_files(spark: SparkSession, path: str) -> tuple[int, int]:
    """Number and total bytes of a folder's data files."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    sizes = [status.getLen() for status in fs.listStatus(jpath) if status.getPath().getName().startswith("part-")]
    return len(sizes), sum(sizes)


def read_segments(spark: SparkSession, output: str, parts: list[Segment], schema=None) -> DataFrame:
    """The rows of some segments, with ``batch_id`` as the first column."""
    merged = [s.path for s in parts if MERGED in s.path]
    single = [s.path for s in parts if MERGED not in s.path]
    found = None
    for paths, reader in ((single, spark.read.option("basePath", output)), (merged, spark.read)):
        if not paths:
            continue
        if schema is not None:
            full = schema if isinstance(schema, str) else ", ".join(
                f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
            reader = reader.schema(f"{full}, {BATCH_COL} bigint")
        rows = reader.parquet(*paths)
        rows = rows.select(F.col(BATCH_COL).cast("bigint").alias(BATCH_COL), *[c for c in rows.columns if c != BATCH_COL])
        found = rows if found is None else found.unionByName(rows)
    return found


def batch_ids(spark: SparkSession, output: str) -> list[int]:
    """Committed batch ids under ``output`` (folders with a _SUCCESS marker)."""
    return sorted(int(name.split("=", 1)[1]) for name in _finished(spark, f"{output.rstrip('/')}/{BATCH_COL}=*"))


def read_appended(spark: SparkSession, output: str, schema=None,
                  keep_batch_id: bool = False) -> DataFrame:
    """All committed rows of an append-style output folder.

    The ``batch_id`` partition column is dropped unless ``keep_batch_id``.
    """
    parts = segments(spark, output)
    if parts:
        rows = read_segments(spark, output, parts, schema)
    elif schema is None:
        raise FileNotFoundError(f"no committed batches under {output}")
    else:
        rows = spark.createDataFrame([], schema).select(F.lit(None).cast("bigint").alias(BATCH_COL), "*")
    return rows if keep_batch_id else rows.drop(BATCH_COL)


def is_committed(spark: SparkSession, output: str, batch_id: int) -> bool:
    """True when batch ``batch_id`` finished writing (``_SUCCESS``)."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(batch_path(output, batch_id) + "/_SUCCESS")
    return bool(marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker))


def read_latest_snapshot(spark: SparkSession, output: str, below: int | None = None,
                         schema=None) -> DataFrame | None:
    """The newest snapshot folder (optionally with batch id below ``below``).

    Batch N runs only after batch N-1 committed, so the snapshot below N is
    normally N-1 and is found without listing the folder.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    if below is not None and below > 0 and is_committed(spark, output, below - 1):
        return reader.parquet(batch_path(output, below - 1))
    ids = [i for i in batch_ids(spark, output) if below is None or i < below]
    if not ids:
        return None
    return reader.parquet(batch_path(output, ids[-1]))


def read_upserts(spark: SparkSession, output: str, keys: list[str]) -> DataFrame:
    """Latest value per key of an update-mode output written batch by batch."""
    df = read_appended(spark, output, keep_batch_id=True)
    values = [c for c in df.columns if c not in keys and c != BATCH_COL]
    return (df.groupBy(*keys)
            .agg(F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("_v"))
            .select(*keys, "_v.*"))
