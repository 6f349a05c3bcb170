"""Refreshing the model: promotion, refusal, failed runs."""

from __future__ import annotations

import pytest

from revlens.operators import model as mdl
from revlens.operators import served_model as served
from revlens.plans import preparation, training
from revlens.plans.exports import exports_table
from revlens.plans.refresh import refresh_sentiment_model
from revlens.sources import csv_exports as cx
from revlens.sources.tables import read_table
from tests.conftest import data_dir


def test_a_better_model_is_promoted_and_a_worse_one_refused(spark, scratch_dir, monkeypatch):
    source, serving, output = data_dir("sf0.001"), f"{scratch_dir}/serving", f"{scratch_dir}/out"
    row = refresh_sentiment_model(spark, source, serving, output).first()

    landed = cx.landed(cx.parse_exports(exports_table(spark, source))).drop("export_id")
    corpus = read_table(spark, source, "reviews").unionByName(landed)
    sizes = {r.split: r["count"] for r in
             training.sp.tag_split(preparation.prep.prepare(corpus)).groupBy("split").count().collect()}
    assert row.export_rows == preparation.prep.prepare(landed).count()
    assert (row.train_size, row.test_size) == (sizes["train"], sizes["test"])
    assert row.promoted == (row.new_accuracy >= row.current_accuracy)

    before = served.model_in_use(spark, serving)
    fit = mdl.fit
    with monkeypatch.context() as patched:  # made up for the test: a model that learned almost nothing
        patched.setattr(mdl, "fit", lambda rows, max_iter: fit(rows.withColumn(
            "label", (rows.label + 1) % 3), max_iter=max_iter))
        worse = refresh_sentiment_model(spark, source, serving, output).first()
    assert not worse.promoted and worse.new_accuracy < worse.current_accuracy
    assert served.model_in_use(spark, serving) == before
    assert spark.read.parquet(f"{output}/model_runs").count() == 2


def test_a_failed_refresh_leaves_the_model_and_the_history(spark, scratch_dir, monkeypatch):
    source, serving, output = data_dir("sf0.001"), f"{scratch_dir}/serving", f"{scratch_dir}/out"

    def fail(*_):
        raise OSError("made up for the test: the disk is full")

    monkeypatch.setattr(mdl, "save", fail)
    served.promote(spark, serving, "0", training.trained(spark, source).model)
    with pytest.raises(OSError):
        refresh_sentiment_model(spark, source, serving, output)
    assert served.model_in_use(spark, serving) == training.trained(spark, source).model
    assert mdl.load(served.model_in_use(spark, serving)).stages
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(f"{output}/model_runs")


def test_a_result_outlives_the_next_call(spark):
    source = data_dir("sf0.001")
    jobs = (preparation.prepare_reviews, preparation.review_rejects, training.build_replay_set,
            lambda *a: training.capped_replay_set(*a, n=3))
    for job in jobs:
        first = job(spark, source)
        rows = first.count()
        job(spark, source)
        assert first.count() == rows > 0
