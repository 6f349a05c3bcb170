"""Session helpers: sensible defaults and the shared working folder."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "revlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the defaults the jobs rely on.

    The master is left to the caller (``spark-submit`` on a cluster); pass
    one only for local runs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, models and stream state.

    It is the folder the cluster names in ``spark.checkpoint.dir``, which
    every executor can reach.  Jobs never fall back to a machine-local
    folder: when the setting is missing they fail.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder")
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` use the shared working folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(work_dir(spark) + "/rdd")
    return spark.sparkContext.getCheckpointDir()


def source_key(path: str) -> str:
    """A short stable key for a source folder, used to name derived data."""
    norm = os.path.normpath(path)
    return hashlib.sha1(norm.encode("utf-8")).hexdigest()[:12]


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the working folder for one run."""
    return f"{work_dir(spark)}/revlens/{purpose}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, S3...)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none if it doesn't exist."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath) if status.isDirectory()]


_WRITE_ARTIFACTS = ("part-", "_", ".")
_MODEL_PARTS = ("metadata", "stages", "data")


def assert_replaceable(spark: SparkSession, path: str, marker: str) -> None:
    """Refuse to replace an existing folder that this kind of write did not make.

    A table written by Spark holds a ``_SUCCESS`` file and a saved model a
    ``metadata`` folder.  A write that died half way leaves only Spark's
    own artifacts (``part-*``, ``_temporary``, hidden checksum files, model
    parts), and such a folder may be replaced by the re-run.  Any other
    existing, non-empty folder is left alone so that a mistaken output
    argument cannot wipe unrelated data.
    """
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return
    if not fs.getFileStatus(jpath).isDirectory():
        raise FileExistsError(f"{path} is a file; refusing to replace it")
    if fs.exists(jvm.org.apache.hadoop.fs.Path(jpath, marker)):
        return
    names = [st.getPath().getName() for st in fs.listStatus(jpath)]
    foreign = [n for n in names
               if not n.startswith(_WRITE_ARTIFACTS) and n not in _MODEL_PARTS]
    if foreign:
        raise FileExistsError(
            f"{path} holds {foreign[:3]} and no {marker}; refusing to replace it")
