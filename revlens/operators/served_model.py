"""Which of several saved models is in use.

A folder of served models holds ``models/<run>`` and, for each model that was put
to use, a record ``promotions/<run>``.  The newest finished record decides.  A
record appears all at once, so readers see the old model or the new one, and a run
that fails before it leaves the old model in use.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from revlens.session import folder_names, path_exists


def model_path(folder: str, run: str) -> str:
    """Where the model of a run is kept."""
    return f"{folder.rstrip('/')}/models/{run}"


def promote(spark: SparkSession, folder: str, run: str, model: str) -> None:
    """Put ``model`` to use; ``run`` ids sort by time."""
    (spark.createDataFrame([(model,)], "model string").coalesce(1)
     .write.parquet(f"{folder.rstrip('/')}/promotions/{run}"))


def model_in_use(spark: SparkSession, folder: str) -> str | None:
    """The path of the model put to use last, or None."""
    records = f"{folder.rstrip('/')}/promotions"
    for run in sorted(folder_names(spark, records), reverse=True):
        if path_exists(spark, f"{records}/{run}/_SUCCESS"):
            return spark.read.parquet(f"{records}/{run}").first().model
    return None
