"""Queries without reference SQL, checked against independent computations."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
from pyspark.sql import functions as F

from revlens.operators import messages as msg
from revlens.operators import model as mdl
from revlens.plans import exports, streams, training
from revlens.schemas import REVIEW_COLUMNS
from revlens.sources.tables import read_table
from revlens.streaming.queries import score_messages
from tests.compare import rows_of_spark
from tests.conftest import data_dir


def test_landed_exports_match_duckdb_csv_reader(spark, scratch_dir):
    source = data_dir("sf0.01")
    landed = exports.land_review_exports(spark, source, f"{scratch_dir}/landed")
    got = Counter(tuple(r[c] for c in ("export_id", *REVIEW_COLUMNS)) for r in landed.collect())
    want = Counter()
    con = duckdb.connect()
    for r in read_table(spark, source, "review_exports").collect():
        path = os.path.join(scratch_dir, f"{r['export_id']}.csv")
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write(r["body"].removeprefix("\ufeff"))
        rows = con.execute(
            "SELECT * FROM read_csv(?, header=true, all_varchar=true, quote='\"', escape='\"', "
            "delim=',', strict_mode=true, ignore_errors=true, null_padding=false, "
            "allow_quoted_nulls=true)", [path]).fetchall()
        for row in rows:
            want[(r["export_id"], *[v if v != "" else None for v in row])] += 1
    assert got == want


def test_replay_stream_predictions_equal_batch(spark):
    source = data_dir("sf0.01")
    streamed = streams.replay_stream_scoring(spark, source)
    batch = training.score_replay_reviews(spark, source)
    got = {r["order"]: r["sentiment_value"] for r in streamed.collect()}
    want = {r["order"]: int(r["prediction"]) for r in batch.collect()}
    assert got == want and len(got) == read_table(spark, source, "replay_reviews").count()
    replay = read_table(spark, source, "replay_reviews").collect()
    texts = {r["order"]: (r["text"] or "")[:150] for r in replay}
    assert {r["order"]: r["text"] for r in streamed.collect()} == texts


def test_stream_sentiment_per_minute_equals_batch(spark):
    source = data_dir("sf0.01")
    streamed = streams.stream_sentiment_per_minute(spark, source)
    model = mdl.load(training.trained(spark, source).model)
    messages = read_table(spark, source, "review_messages")
    batch = (score_messages(model, messages, keep=["timestamp"])
             .groupBy(F.window("timestamp", "1 minute").start.alias("minute_start"),
                      "predicted_sentiment")
             .agg(F.count(F.lit(1)).alias("messages")))
    assert rows_of_spark(streamed) == rows_of_spark(batch)
    per_minute = rows_of_spark(streamed.groupBy("minute_start").agg(
        F.sum("messages").cast("bigint").alias("messages")))
    assert per_minute == rows_of_spark(msg.rate_per_minute(messages))


def test_training_from_files_equals_training_from_the_table(spark, scratch_dir):
    source = data_dir("sf0.01")
    table = read_table(spark, source, "review_exports")
    folder = os.path.join(scratch_dir, "incoming")
    os.makedirs(folder)
    for r in table.collect():
        with open(os.path.join(folder, f"export-{r['export_id']}.csv"), "w",
                  encoding="utf-8", newline="") as f:
            f.write(r["body"])
    from_files = exports.train_from_export_folder(
        spark, folder, f"{scratch_dir}/m1", f"{scratch_dir}/o1").first()
    from_table = exports.train_from_csv_exports(
        spark, source, f"{scratch_dir}/m2", f"{scratch_dir}/o2").first()
    assert from_files == from_table
    assert from_table["train_size"] + from_table["val_size"] + from_table["test_size"] == \
        spark.read.parquet(f"{scratch_dir}/o2/split_reviews").count()
