"""The training job and the jobs that use its saved model.

``train`` runs the whole flow: prepare -> split (persisted) -> fit on the
training split -> save the model -> score validation and test rows once
(persisted) -> metrics, held-out predictions and replay set, all written
as tables.  No review row passes through the driver.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass, replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import model as mdl
from revlens.operators import prepare as prep
from revlens.operators import results as res
from revlens.operators import split as sp
from revlens.plans.workspace import Workspace, build_lock, run_dir, workspace
from revlens.session import folder_names, path_exists
from revlens.sources.tables import read_table, replace_table, result_scan

REPLAY_CAP = 5000


def run_id() -> str:
    """24 hex digits that sort by creation time (milliseconds, then random)."""
    return f"{int(time.time() * 1000):012x}{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class TrainingOutputs:
    """Where one training run puts its model and tables."""
    model: str
    split: str
    heldout_scored: str
    metrics: str
    holdout_predictions: str
    replay_set: str
    ready: str
    model_runs: str = ""

    @staticmethod
    def of_run(ws: Workspace, run: str) -> "TrainingOutputs":
        """A run's own folder: no run changes what another has written."""
        out = f"{ws.runs}/{run}"
        return replace(TrainingOutputs.in_folders(f"{out}/model", out),
                       model_runs=ws.table("model_runs"))

    @staticmethod
    def in_folders(model_path: str, output_dir: str, model_runs: str | None = None) -> "TrainingOutputs":
        out = output_dir.rstrip("/")
        return TrainingOutputs(model=model_path, split=f"{out}/split_reviews",
                               heldout_scored=f"{out}/heldout_scored",
                               metrics=f"{out}/model_metrics",
                               holdout_predictions=f"{out}/test_predictions",
                               replay_set=f"{out}/test_set",
                               ready=f"{out}/_model_ready", model_runs=model_runs or f"{out}/model_runs")


def fit_and_score(spark: SparkSession, reviews: DataFrame, out: TrainingOutputs,
                  max_iter: int = 10) -> tuple[DataFrame, DataFrame]:
    """Split, fit, save the model and measure it; the split and held-out tables."""
    replace_table(sp.tag_split(prep.prepare(reviews)), out.split, partition_by=["split"])
    split_rows = spark.read.parquet(out.split)

    model = mdl.fit(split_rows.where(F.col("split") == "train"), max_iter=max_iter)
    mdl.save(model, out.model)

    heldout = split_rows.where(F.col("split") != "train")
    scored = mdl.predict(model, heldout, text_col="clean_text",
                         keep=["Id", "clean_text", "label", "ProductId", "Time", "split"])
    replace_table(scored, out.heldout_scored)
    scored = spark.read.parquet(out.heldout_scored)

    replace_table(res.model_metrics(split_rows, scored).coalesce(1), out.metrics)
    return split_rows, scored


def record_run(spark: SparkSession, out: TrainingOutputs) -> None:
    """Add a finished run to the history; ids sort by run time."""
    (spark.read.parquet(out.metrics).select(F.lit(run_id()).alias("_id"), "*")
     .coalesce(1).write.mode("append").parquet(out.model_runs))


def train(spark: SparkSession, reviews: DataFrame, out: TrainingOutputs,
          replay_cap: int = REPLAY_CAP, max_iter: int = 10) -> DataFrame:
    """Train, evaluate, save and publish; returns the one-row metrics table."""
    _, scored = fit_and_score(spark, reviews, out, max_iter)
    numbered = res.numbered_test_rows(scored)
    replace_table(res.holdout_predictions(numbered), out.holdout_predictions)
    replace_table(res.capped(res.replay_set(numbered), replay_cap), out.replay_set)

    replace_table(spark.createDataFrame([(out.model,)], "model string"), out.ready)
    if out.model_runs:
        record_run(spark, out)
    return spark.read.parquet(out.metrics)


def train_sentiment_model(spark: SparkSession, source_dir: str,
                          model_path: str | None = None,
                          output_dir: str | None = None) -> DataFrame:
    """Train from ``<source_dir>/reviews.parquet``; returns the metrics row."""
    out = (TrainingOutputs.in_folders(model_path, output_dir)
           if model_path and output_dir
           else TrainingOutputs.of_run(workspace(spark, source_dir), run_id()))
    return train(spark, read_table(spark, source_dir, "reviews"), out)


def latest_run(spark: SparkSession, ws: Workspace) -> TrainingOutputs | None:
    """The newest run that finished.  A run marks itself ready as its last step,
    so one that failed leaves the model before it in use."""
    for run in sorted(folder_names(spark, ws.runs), reverse=True):
        out = TrainingOutputs.of_run(ws, run)
        if path_exists(spark, out.ready + "/_SUCCESS"):
            return out
    return None


def trained(spark: SparkSession, source_dir: str) -> TrainingOutputs:
    """The outputs of the newest training run on these reviews; trains if none
    has finished yet."""
    ws = workspace(spark, source_dir)
    with build_lock(ws.runs):
        found = latest_run(spark, ws)
        if found is None:
            train_sentiment_model(spark, source_dir)
            found = latest_run(spark, ws)
    return found


def saved_model(spark: SparkSession, source_dir: str) -> PipelineModel:
    """The saved model for ``source_dir``, training it first if needed."""
    return mdl.load(trained(spark, source_dir).model)


def fit_sentiment_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit on the training split; one row per class with weights and intercept."""
    from revlens.plans.preparation import split_table
    train_rows = split_table(spark, source_dir).where(F.col("split") == "train")
    return mdl.coefficients(mdl.fit(train_rows))


def tune_sentiment_model(spark: SparkSession, source_dir: str,
                         strengths: tuple[float, ...] = (0.0, 0.001, 0.01, 0.1),
                         model_path: str | None = None) -> DataFrame:
    """Choose the regularisation strength with the best validation accuracy.

    One row per strength; ties go to the smallest.  Only the chosen model is
    measured on the test rows.  It is saved to ``model_path``, by default to a
    new folder, and doesn't replace the model in use.
    """
    from revlens.plans.preparation import split_prepared_reviews
    strengths = sorted(set(map(float, strengths)))
    split_rows = split_prepared_reviews(spark, source_dir)
    models = mdl.fit_each(split_rows.where(F.col("split") == "train"), strengths)
    found = mdl.accuracies(models, split_rows.where(F.col("split") == "validation"))
    best = max(range(len(models)), key=lambda k: (found[k] or 0.0, -k))
    mdl.save(models[best], model_path or run_dir(spark, "tuned_model"))
    test = mdl.accuracies([models[best]], split_rows.where(F.col("split") == "test"))[0]
    return spark.createDataFrame(
        [(strength, found[k], k == best, test if k == best else None)
         for k, strength in enumerate(strengths)],
        "strength double, val_accuracy double, chosen boolean, test_accuracy double")


def score_prepared_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Class probabilities and prediction of every prepared review."""
    out = trained(spark, source_dir)
    split_rows = result_scan(spark, out.split, ["Id", "split", "label", "clean_text"])
    return mdl.score(mdl.load(out.model), split_rows, "clean_text",
                     keep=["Id", "split", "label"])


def evaluate_split_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, correct predictions and accuracy per split."""
    return mdl.split_accuracy(score_prepared_reviews(spark, source_dir))


def build_holdout_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every test row with true and predicted class, as stored by training."""
    return result_scan(spark, trained(spark, source_dir).holdout_predictions)


def build_replay_set(spark: SparkSession, source_dir: str,
                     output_path: str | None = None) -> DataFrame:
    """Number all held-out test rows in replay order; replace the replay table."""
    out = trained(spark, source_dir)
    path = output_path or run_dir(spark, "replay_set")
    replace_table(res.replay_set(res.numbered_test_rows(spark.read.parquet(out.split))), path)
    return spark.read.parquet(path)


def capped_replay_set(spark: SparkSession, source_dir: str, n: int = REPLAY_CAP,
                      output_path: str | None = None) -> DataFrame:
    """The first n numbered test rows, stored as a replay table of their own."""
    out = trained(spark, source_dir)
    path = output_path or (out.replay_set if n == REPLAY_CAP else run_dir(spark, "replay_set"))
    if path != out.replay_set:
        numbered = res.numbered_test_rows(spark.read.parquet(out.split))
        replace_table(res.capped(res.replay_set(numbered), n), path)
    return spark.read.parquet(path)


def score_replay_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score the stored replay reviews in one batch with the saved model."""
    model = saved_model(spark, source_dir)
    replay = read_table(spark, source_dir, "replay_reviews")
    scored = mdl.predict(model, replay, text_col="text", keep=["order", "label"])
    return scored.select("order", "label", "prediction",
                         (F.col("label") == F.col("prediction")).alias("correct"))


def suspect_star_ratings(spark: SparkSession, source_dir: str, folds: int = 5,
                         output_path: str | None = None) -> DataFrame:
    """Reviews whose stars contradict their text, by models that never saw the text.

    Each fold of texts is scored by a model fitted on the others.  A review is
    suspect if another class than its own is predicted, with at least the mean
    probability that this class has among the reviews labelled with it.  Suspects
    are written to a table with stars, summary and original text.  The model in
    use stays as it is.
    """
    folder = run_dir(spark, "suspect_ratings")
    rows = prep.prepare(read_table(spark, source_dir, "reviews"), keep=("Score", "Summary", "Text"))
    fold = (F.conv(F.substring(F.md5("clean_text"), 1, 8), 16, 10).cast("bigint") % folds).cast("int")
    replace_table(rows.withColumn("fold", fold), f"{folder}/rows", partition_by=["fold"])
    rows = spark.read.parquet(f"{folder}/rows")
    for k in range(folds):
        held_out = rows.where(F.col("fold") == k)
        if not held_out.isEmpty():
            model = mdl.fit(rows.where(F.col("fold") != k))
            mdl.score(model, held_out).write.mode("append").parquet(f"{folder}/scored")
    names = ["p_negatif", "p_neutre", "p_positif"]
    if not path_exists(spark, f"{folder}/scored"):
        scored = rows.select("*", *[F.lit(None).cast("double").alias(c) for c in (*names, "prediction")])
    else:
        scored = spark.read.parquet(f"{folder}/scored")
    usual = scored.agg(*[F.avg(F.when(F.col("label") == k, F.col(c))).alias(f"_{c}") for k, c in enumerate(names)])
    of_predicted = lambda prefix: F.element_at(F.array(*[prefix + c for c in names]), F.col("prediction").cast("int") + 1)
    suspect = (F.col("prediction") != F.col("label")) & (of_predicted("") >= of_predicted("_"))
    judged = scored.crossJoin(F.broadcast(usual)).withColumn("suspect", F.coalesce(suspect, F.lit(False)))
    replace_table(judged.where("suspect").select("Id", "Score", "Summary", "Text", "fold", *names, "prediction"),
                  output_path or f"{folder}/suspects")
    return judged.select("Id", "label", "fold", *names, "prediction", "suspect")
