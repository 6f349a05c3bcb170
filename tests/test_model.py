"""Model invariants: shapes, probabilities, argmax, reload, class checks, accuracy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from revlens.operators import model as mdl
from revlens.plans import features, preparation, training
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def trained(spark, tmp_path_factory):
    split_rows = preparation.split_table(spark, data_dir("sf0.01")).persist()
    model = mdl.fit(split_rows.where(F.col("split") == "train"))
    path = str(tmp_path_factory.mktemp("model") / "sentiment_model")
    mdl.save(model, path)
    return split_rows, model, path


def test_weights_shape(trained):
    _, model, _ = trained
    lr = model.stages[-1]
    assert lr.coefficientMatrix.numRows == 3
    assert lr.coefficientMatrix.numCols == 10_000
    assert len(lr.interceptVector) == 3


def test_probabilities_and_argmax(spark, trained):
    split_rows, model, _ = trained
    sample = split_rows.where(F.col("split") == "test").limit(200)
    scored = model.transform(sample.select(F.col("clean_text").alias(mdl.TEXT_COL), "label"))
    rows = scored.select(vector_to_array("rv_features").alias("x"),
                         vector_to_array("rv_probability").alias("p"), "prediction").collect()
    lr = model.stages[-1]
    w = lr.coefficientMatrix.toArray()
    b = lr.interceptVector.toArray()
    for r in rows:
        p = np.array(r["p"])
        assert abs(p.sum() - 1.0) < 1e-9 and (p >= 0).all() and (p <= 1).all()
        assert r["prediction"] == float(np.argmax(w @ np.array(r["x"]) + b))


def test_reloaded_model_scores_the_same(spark, trained):
    split_rows, model, path = trained
    sample = split_rows.where(F.col("split") == "validation")
    a = mdl.score(model, sample, keep=["Id", "label"]).orderBy("Id").collect()
    b = mdl.score(mdl.load(path), sample, keep=["Id", "label"]).orderBy("Id").collect()
    assert a == b


def test_raw_text_is_cleaned_inside_the_model(spark, trained):
    # Review text made up for the test.
    _, model, _ = trained
    df = spark.createDataFrame([("1", "Great TASTE!! <br />Would buy."),
                                ("2", "great taste br would buy")], "Id string, text string")
    preds = {r["Id"]: r["prediction"] for r in mdl.predict(model, df, "text", ["Id"]).collect()}
    assert preds["1"] == preds["2"]


def test_accuracy_beats_majority_class(spark, trained):
    split_rows, model, _ = trained
    held = split_rows.where(F.col("split") != "train")
    acc = mdl.split_accuracy(mdl.score(model, held, keep=["split", "label"]).withColumn(
        "split", F.lit("heldout"))).first()
    majority = held.groupBy("label").count().agg(F.max("count")).first()[0] / held.count()
    assert acc["rows"] >= 1000 and acc["accuracy"] > majority


def test_missing_class_fails_early(spark):
    df = spark.createDataFrame([("a b", 0.0), ("c d", 2.0)], "clean_text string, label double")
    with pytest.raises(ValueError, match="lack class"):
        mdl.fit(df)


def test_training_job_outputs_agree(spark, scratch_dir):
    source = data_dir("sf0.001")
    metrics = training.train_sentiment_model(spark, source, f"{scratch_dir}/model",
                                             f"{scratch_dir}/out").first()
    split_rows = spark.read.parquet(f"{scratch_dir}/out/split_reviews")
    sizes = {r["split"]: r["count"] for r in split_rows.groupBy("split").count().collect()}
    assert (metrics["train_size"], metrics["val_size"], metrics["test_size"]) == \
        (sizes["train"], sizes.get("validation", 0), sizes.get("test", 0))
    rescored = mdl.split_accuracy(mdl.score(mdl.load(f"{scratch_dir}/model"), split_rows,
                                            keep=["split", "label"]))
    acc = {r["split"]: r["accuracy"] for r in rescored.collect()}
    assert metrics["val_accuracy"] == round(acc["validation"], 4)
    assert metrics["test_accuracy"] == round(acc["test"], 4)
    holdout = spark.read.parquet(f"{scratch_dir}/out/test_predictions")
    replay = spark.read.parquet(f"{scratch_dir}/out/test_set")
    assert holdout.count() == sizes["test"]
    assert sorted(r["order"] for r in holdout.collect()) == list(range(sizes["test"]))
    joined = holdout.join(replay.withColumnRenamed("text", "full_text"), "order")
    assert joined.where(F.col("text") != F.substring("full_text", 1, 100)).count() == 0


def test_each_training_run_is_recorded(spark, scratch_dir):
    source = data_dir("sf0.001")
    for _ in range(2):
        training.train_sentiment_model(spark, source, f"{scratch_dir}/model", f"{scratch_dir}/out")
    runs = spark.read.parquet(f"{scratch_dir}/out/model_runs").orderBy("_id").collect()
    assert len(runs) == 2 and runs[0]["_id"] < runs[1]["_id"]
    assert runs[0]["test_accuracy"] == runs[1]["test_accuracy"]


def test_outputs_never_replace_foreign_folders(spark, scratch_dir, trained):
    import os
    from revlens.sources.tables import replace_table
    foreign = os.path.join(scratch_dir, "notes")
    os.makedirs(foreign)
    # A made-up file standing for someone else's data in the output folder.
    with open(os.path.join(foreign, "keep.txt"), "w") as f:
        f.write("x")
    _, model, _ = trained
    with pytest.raises(FileExistsError):
        mdl.save(model, foreign)
    with pytest.raises(FileExistsError):
        replace_table(spark.range(1), foreign)
    assert os.path.exists(os.path.join(foreign, "keep.txt"))


def test_staged_fit_equals_plain_pipeline_fit(spark, trained):
    split_rows, model, _ = trained
    train = split_rows.where(F.col("split") == "train").select(
        F.col("clean_text").alias(mdl.TEXT_COL), "label")
    plain = mdl.build_pipeline().fit(train)
    a = model.stages[-1]
    b = plain.stages[-1]
    assert np.allclose(a.coefficientMatrix.toArray(), b.coefficientMatrix.toArray(), atol=1e-9)
    assert np.allclose(a.interceptVector.toArray(), b.interceptVector.toArray(), atol=1e-9)
    assert np.array_equal(model.stages[4].idf.toArray(), plain.stages[4].idf.toArray())


def test_split_accuracy_equals_mllib_evaluator(spark, trained):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator
    split_rows, model, _ = trained
    scored = mdl.score(model, split_rows, keep=["split", "label"]).persist()
    ours = {r["split"]: r["accuracy"] for r in mdl.split_accuracy(scored).collect()}
    evaluator = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction",
                                                  metricName="accuracy")
    for name, value in ours.items():
        assert value == pytest.approx(evaluator.evaluate(scored.where(F.col("split") == name)),
                                      abs=1e-12)
    scored.unpersist()


def test_half_written_output_can_be_replaced(spark, scratch_dir):
    import os
    from revlens.sources.tables import replace_table
    broken = os.path.join(scratch_dir, "table")
    os.makedirs(os.path.join(broken, "_temporary", "0"))
    # A made-up leftover part file standing for a write that died half way.
    with open(os.path.join(broken, "part-00000-x.parquet"), "w") as f:
        f.write("partial")
    replace_table(spark.range(3), broken)
    assert spark.read.parquet(broken).count() == 3


def test_skipping_the_cleaner_on_clean_text_changes_nothing(spark, trained):
    split_rows, model, _ = trained
    sample = split_rows.where(F.col("split") != "train")
    fast = mdl.score(model, sample, keep=["Id", "split"])
    full = mdl.score(model, sample, keep=["Id", "split"], text_is_clean=False)
    assert sorted(fast.collect()) == sorted(full.collect())


def test_term_weights_explain_the_probabilities(spark):
    source = data_dir("sf0.001")
    weights = {r.token: r for r in features.term_sentiment_weights(spark, source).collect()}
    assert all(abs(r.w_negatif + r.w_neutre + r.w_positif) < 1e-9 for r in weights.values())
    lists = {r.Id: r.filtered for r in features.tokenize_reviews(spark, source).collect()}
    assert sum(r.occurrences for r in weights.values()) == sum(
        len(r.filtered) for r in features.tokenize_reviews(spark, source).collect())
    constants = [np.log(r.p_positif / r.p_negatif)
                 - sum(weights[t].w_positif - weights[t].w_negatif for t in lists[r.Id])
                 for r in training.score_prepared_reviews(spark, source).collect()
                 if r.p_positif > 1e-12 and r.p_negatif > 1e-12]
    assert len(constants) > 100 and np.ptp(constants) < 1e-3


def test_tuning_chooses_on_validation_rows_and_saves_that_model(spark, scratch_dir):
    source = data_dir("sf0.001")
    path = f"{scratch_dir}/tuned"
    rows = training.tune_sentiment_model(spark, source, (0.1, 0.0), path).collect()
    assert [r.strength for r in rows] == [0.0, 0.1]
    chosen, = [r for r in rows if r.chosen]
    assert chosen.val_accuracy == max(r.val_accuracy for r in rows)
    assert [r.test_accuracy is None for r in rows] == [not r.chosen for r in rows]
    scored = mdl.score(mdl.load(path), preparation.split_table(spark, source), keep=["split", "label"])
    again = {r.split: r.accuracy for r in mdl.split_accuracy(scored).collect()}
    assert again["validation"] == pytest.approx(chosen.val_accuracy)
    assert again["test"] == pytest.approx(chosen.test_accuracy)
    plain = {r.split: r.accuracy for r in training.evaluate_split_accuracy(spark, source).collect()}
    assert plain["validation"] == pytest.approx(rows[0].val_accuracy)
