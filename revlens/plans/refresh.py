"""Retrain on a corpus grown by new exports, and switch models only for the better."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import model as mdl
from revlens.operators import prepare as prep
from revlens.operators import served_model as served
from revlens.plans.exports import exports_table, land
from revlens.plans.training import TrainingOutputs, fit_and_score, record_run, run_id, trained
from revlens.plans.workspace import run_dir
from revlens.sources.tables import read_table, replace_table

RESULT_DDL = ("export_rows bigint, train_size bigint, test_size bigint, current_accuracy double, "
              "new_accuracy double, promoted boolean")


def refresh_sentiment_model(spark: SparkSession, source_dir: str, serving: str | None = None,
                            output_dir: str | None = None, exports_dir: str | None = None) -> DataFrame:
    """Add export files to the reviews, retrain, and use the new model if it is as good.

    ``source_dir`` holds ``reviews`` and ``exports_dir``, by default the same
    folder, ``review_exports``.  ``serving`` is the folder of served models: the one
    in use there is compared with the new one on the test rows of the grown corpus.
    Where none is in use yet, the model trained on ``reviews`` is put to use first.
    ``output_dir`` gets a folder per run (landed exports, quarantine, corpus, splits,
    metrics) and the history of runs.  A failed run changes neither the model in use
    nor the history.
    """
    run = run_id()
    serving = serving or run_dir(spark, "served_models")
    output_dir = (output_dir or run_dir(spark, "refresh")).rstrip("/")
    current = served.model_in_use(spark, serving)
    if current is None:
        current = trained(spark, source_dir).model
        served.promote(spark, serving, run_id(), current)

    folder = f"{output_dir}/{run}"
    landed = land(spark, exports_table(spark, exports_dir or source_dir), f"{folder}/landing").drop("export_id")
    replace_table(read_table(spark, source_dir, "reviews").unionByName(landed), f"{folder}/corpus")

    new = served.model_path(serving, run)
    out = TrainingOutputs.in_folders(new, folder, f"{output_dir}/model_runs")
    split_rows, scored = fit_and_score(spark, spark.read.parquet(f"{folder}/corpus"), out)
    right = F.avg((F.col("prediction") == F.col("label")).cast("int"))
    before = mdl.predict(mdl.load(current), split_rows.where("split = 'test'"), "clean_text", keep=["label"])
    current_accuracy, new_accuracy = (rows.agg(right).first()[0] for rows in (before, scored.where("split = 'test'")))
    promoted = new_accuracy is not None and current_accuracy is not None and new_accuracy >= current_accuracy
    sizes = spark.read.parquet(out.metrics).first()
    record_run(spark, out)
    if promoted:
        served.promote(spark, serving, run, new)
    return spark.createDataFrame([(landed.where(prep.is_prepared()).count(), sizes.train_size, sizes.test_size,
                                   current_accuracy, new_accuracy, promoted)], RESULT_DDL)
