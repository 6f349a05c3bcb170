"""Where jobs keep derived tables, saved models and stream state.

Derived data for one source table lives under
``<spark.checkpoint.dir>/revlens/<key>/``.  The key is a digest of the table's
path, a signature of its data (bytes, file count, newest change) and the format
of what is derived.  New reviews therefore never meet a model of older ones,
while changes of other tables leave it in use.
"""

from __future__ import annotations

import threading
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import SparkSession

from revlens.session import ensure_checkpoint_dir, new_run_dir, source_key, work_dir
from revlens.sources.tables import table_path

#: Raise this when derived tables or models change their form or meaning.
FORMAT = 2


@dataclass(frozen=True)
class Workspace:
    root: str

    @property
    def runs(self) -> str:
        """One folder per training run."""
        return f"{self.root}/training_runs"

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"


def data_signature(spark: SparkSession, path: str) -> str:
    """Total bytes, file count and newest modification time of a table.

    One summary call plus one listing of the top-level entries; no file is
    read.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return "missing"
    summary = fs.getContentSummary(root)
    newest = max([int(st.getModificationTime()) for st in fs.listStatus(root)] or [0])
    return f"{summary.getLength()}:{summary.getFileCount()}:{newest}"


def workspace(spark: SparkSession, source_dir: str, table: str = "reviews") -> Workspace:
    """The workspace of what is derived from ``table`` as it is now."""
    ensure_checkpoint_dir(spark)
    path = table_path(source_dir, table)
    key = source_key(f"{path}|{data_signature(spark, path)}|{FORMAT}")
    return Workspace(f"{work_dir(spark)}/revlens/{key}")


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder for one run of a stream or a landing job."""
    ensure_checkpoint_dir(spark)
    return new_run_dir(spark, purpose)


_BUILD_LOCKS: defaultdict[str, threading.Lock] = defaultdict(threading.Lock)
_LOCKS_GUARD = threading.Lock()


def build_lock(path: str) -> threading.Lock:
    """One lock per derived output, so threads of one process build it once."""
    with _LOCKS_GUARD:
        return _BUILD_LOCKS[path]
