"""Saved models and derived tables: reuse, failed runs, separate outputs."""

from __future__ import annotations

import os
import time

import pytest

from revlens.operators import model as mdl
from revlens.operators.messages import is_json_object
from revlens.plans import preparation, streams, training
from revlens.plans.workspace import workspace
from revlens.sources.tables import read_table
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("source"))
    for name in ("reviews", "review_messages", "prediction_log"):
        read_table(spark, data_dir("sf0.001"), name).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_a_smaller_replay_sample_leaves_the_stored_one(spark, source):
    full = training.capped_replay_set(spark, source).count()
    assert training.capped_replay_set(spark, source, 3).count() == 3
    assert training.capped_replay_set(spark, source).count() == full > 3


def test_new_messages_reuse_the_model(spark, source):
    before = training.trained(spark, source)
    messages = f"{source}/review_messages.parquet"
    spark.read.parquet(messages).limit(5).write.mode("append").parquet(messages)
    assert training.trained(spark, source) == before


def test_a_failed_run_leaves_the_model_before_it(spark, source, monkeypatch):
    before = training.trained(spark, source)
    earlier = training.score_prepared_reviews(spark, source)
    with monkeypatch.context() as patched:
        def fail(*_):
            raise OSError("made up for the test: the disk is full")
        patched.setattr(mdl, "save", fail)
        with pytest.raises(OSError):
            training.train_sentiment_model(spark, source)
    assert training.trained(spark, source) == before
    training.train_sentiment_model(spark, source)
    preparation.split_prepared_reviews(spark, source)
    assert training.trained(spark, source) != before
    assert earlier.count() > 0
    assert len(os.listdir(workspace(spark, source).runs.removeprefix("file:"))) >= 3


def test_training_reads_only_its_split(spark, source):
    rows = spark.read.parquet(training.trained(spark, source).split).where("split = 'train'")
    assert "PartitionFilters: [isnotnull(split" in rows._jdf.queryExecution().executedPlan().toString()


def test_only_whole_json_objects_are_messages(spark):
    # Made up: payloads that a lenient parser takes for objects.
    bad = [b'{"id":"1"} trailing', b'{"id":"1"}{"id":"2"}', b'{"id":"1"}}', b"{'id':'1'}", b'{"id":"\xff"}',
           b"[]", b"", b"null", b"{bad", b'{"id":"1"', None]
    good = [b'{"id":"1"}', b' {"a": {"b": [1, 2]}} ', b"{}", '{"é":"☃"}'.encode()]
    rows = spark.createDataFrame([(p,) for p in bad + good], "value binary")
    found = [r[0] for r in rows.select(is_json_object(rows.value.cast("string"))).collect()]
    assert found == [False] * len(bad) + [True] * len(good)


def test_timed_streams_refresh_the_live_report(spark, source, scratch_dir):
    table = f"{source}/prediction_log.parquet"
    queries = streams.start_running_tables(spark, source, scratch_dir, processing_time="1 second")
    names = [f"{scratch_dir}/{n}" for n in ("totals", "latest", "recent")]

    def total_reaches(n):
        for _ in range(120):
            if streams.live_report_from_running(spark, *names).first().total == n:
                return True
            time.sleep(0.5)
        return False

    try:
        rows = spark.read.parquet(table)
        n = rows.count()
        assert total_reaches(n)
        rows.limit(4).write.mode("append").parquet(table)
        assert total_reaches(n + 4)
    finally:
        for query in queries:
            query.stop()
    with pytest.raises(ValueError):
        streams.live_report_from_running(spark, *names, recent_n=101)


def test_the_scorer_feeds_each_prediction_on(spark, source, scratch_dir):
    from revlens.sources.tables import table_path
    from revlens.streaming import queries as sq
    from revlens.streaming.sources import message_stream
    stream = message_stream(spark, table_path(source, "review_messages"))
    model = mdl.load(training.trained(spark, source).model)
    out, feed = f"{scratch_dir}/out", f"{scratch_dir}/feed"
    sq.run_to_end(sq.start_scoring(stream, model, out, f"{scratch_dir}/checkpoint", feed=feed))
    assert spark.read.text(feed).count() == spark.read.parquet(out).count() > 0


def test_files_with_another_header_fail(spark, scratch_dir):
    from revlens.sources.csv_files import read_review_csv
    for name, text in (("a", "Id,Text\n1,one\n"), ("b", "Text,Id\ntwo,2\n")):
        with open(f"{scratch_dir}/{name}.csv", "w", encoding="utf-8") as file:
            file.write(text)
    with pytest.raises(Exception, match="(?i)header"):
        read_review_csv(spark, scratch_dir).collect()


def test_a_long_export_file_gives_several_frames(monkeypatch):
    import pandas as pd
    from revlens.sources import csv_exports
    monkeypatch.setattr(csv_exports, "FRAME_RECORDS", 10)
    body = "Id,Text\n" + "".join(f"{k},x\n" for k in range(25))
    frames = list(csv_exports._parse_batches(iter([pd.DataFrame({"export_id": [1], "body": [body]})])))
    assert [len(f) for f in frames] == [10, 10, 5]
