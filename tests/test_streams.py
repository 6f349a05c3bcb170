"""Streams equal their batch results across micro-batches, restarts and retries."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from revlens.operators import messages as msg
from revlens.operators import model as mdl
from revlens.operators import reports as rp
from revlens.plans import preparation, streams
from revlens.sources import csv_exports as cx
from revlens.sources.tables import read_table
from revlens.streaming import sinks, sources
from revlens.streaming.compaction import Compactor
from revlens.streaming.queries import score_messages
from revlens.streaming.sinks import read_appended
from tests.compare import rows_of_spark
from tests.conftest import data_dir


def _write_parts(df, folder, parts, key):
    """Write ``df`` as ``parts`` separate files, one append per part."""
    for i in range(parts):
        df.where(F.pmod(F.col(key), F.lit(parts)) == i).coalesce(1) \
            .write.mode("append").parquet(folder)


@pytest.fixture(scope="module")
def model_path(spark, tmp_path_factory):
    split_rows = preparation.split_table(spark, data_dir("sf0.001"))
    path = str(tmp_path_factory.mktemp("stream_model") / "model")
    mdl.save(mdl.fit(split_rows.where(F.col("split") == "train")), path)
    return path


def test_scoring_stream_equals_batch_and_survives_restart(spark, scratch_dir, model_path):
    source = os.path.join(scratch_dir, "src")
    table = os.path.join(source, "review_messages.parquet")
    messages = read_table(spark, data_dir("sf0.01"), "review_messages")
    first, second = messages.where(F.col("partition") < 2), messages.where(F.col("partition") >= 2)
    _write_parts(first, table, 3, "offset")
    out, ckpt, counts = (os.path.join(scratch_dir, n) for n in ("out", "ckpt", "counts"))
    streams.score_review_stream(spark, source, out, ckpt, counts, model_path,
                                max_files_per_trigger=1)
    _write_parts(second, table, 2, "offset")
    result = streams.score_review_stream(spark, source, out, ckpt, counts, model_path,
                                         max_files_per_trigger=1)
    batch = score_messages(mdl.load(model_path), messages)
    assert rows_of_spark(result) == rows_of_spark(batch)
    batch_rows = spark.read.parquet(counts).collect()
    assert len(batch_rows) >= 5
    assert sum(r["rows"] for r in batch_rows) == messages.count()
    assert all(r["rows"] > 0 for r in batch_rows)


def test_retried_batch_adds_no_rows(spark, scratch_dir, model_path):
    source = os.path.join(scratch_dir, "src")
    table = os.path.join(source, "review_messages.parquet")
    messages = read_table(spark, data_dir("sf0.001"), "review_messages")
    _write_parts(messages, table, 2, "offset")
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    streams.score_review_stream(spark, source, out, ckpt, model_path=model_path,
                                max_files_per_trigger=1)
    # Forget that the last batch was committed: Spark runs it again.
    commits = os.path.join(ckpt, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    result = streams.score_review_stream(spark, source, out, ckpt, model_path=model_path,
                                         max_files_per_trigger=1)
    assert result.count() == messages.count()


def test_empty_batch_writes_nothing(spark, scratch_dir, model_path):
    source = os.path.join(scratch_dir, "src")
    table = os.path.join(source, "review_messages.parquet")
    read_table(spark, data_dir("sf0.001"), "review_messages").limit(0) \
        .write.mode("append").parquet(table)
    out = os.path.join(scratch_dir, "out")
    result = streams.score_review_stream(spark, source, out, os.path.join(scratch_dir, "ckpt"),
                                         model_path=model_path)
    assert result.count() == 0
    assert not os.path.exists(out) or not [n for n in os.listdir(out) if n.startswith("batch_id")]


def test_running_totals_and_latest_over_restarts(spark, scratch_dir):
    source = os.path.join(scratch_dir, "src")
    table = os.path.join(source, "prediction_log.parquet")
    log = read_table(spark, data_dir("sf0.01"), "prediction_log").withColumn(
        "_k", F.xxhash64("_id"))
    _write_parts(log.where(F.col("order") < 600000400).drop("_k"), table, 2, "order")
    t_out, t_ck = os.path.join(scratch_dir, "t_out"), os.path.join(scratch_dir, "t_ck")
    l_out, l_ck = os.path.join(scratch_dir, "l_out"), os.path.join(scratch_dir, "l_ck")
    streams.running_sentiment_totals(spark, source, t_out, t_ck)
    streams.running_latest_predictions(spark, source, 100, l_out, l_ck)
    _write_parts(log.where(F.col("order") >= 600000400).drop("_k"), table, 3, "order")
    totals = streams.running_sentiment_totals(spark, source, t_out, t_ck)
    latest = streams.running_latest_predictions(spark, source, 100, l_out, l_ck)
    full = log.drop("_k")
    assert rows_of_spark(totals) == rows_of_spark(rp.sentiment_totals(full))
    want = full.orderBy(F.desc("order"), F.desc("_id")).limit(100)
    assert rows_of_spark(latest.select(*full.columns)) == rows_of_spark(want)


def test_minute_counts_keep_late_rows(spark, scratch_dir):
    source = os.path.join(scratch_dir, "src")
    table = os.path.join(source, "review_messages.parquet")
    messages = read_table(spark, data_dir("sf0.01"), "review_messages")
    # Later producer times first, earlier ones in a later file.
    cut = messages.approxQuantile("offset", [0.5], 0.0)[0]
    messages.where(F.col("offset") >= cut).coalesce(1).write.mode("append").parquet(table)
    messages.where(F.col("offset") < cut).coalesce(1).write.mode("append").parquet(table)
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    got = streams.message_rate_per_minute(spark, source, out, ck)
    assert rows_of_spark(got) == rows_of_spark(msg.rate_per_minute(messages))


def test_landing_stream_restart_lands_each_file_once(spark, scratch_dir):
    source = os.path.join(scratch_dir, "src")
    table = os.path.join(source, "review_exports.parquet")
    exports = read_table(spark, data_dir("sf0.01"), "review_exports")
    _write_parts(exports.where(F.col("export_id") <= 2), table, 2, "export_id")
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    streams.stream_land_review_exports(spark, source, out, ck, max_files_per_trigger=1)
    _write_parts(exports.where(F.col("export_id") > 2), table, 2, "export_id")
    landed = streams.stream_land_review_exports(spark, source, out, ck, max_files_per_trigger=1)
    assert rows_of_spark(landed) == rows_of_spark(cx.landed(cx.parse_exports(exports)))


def test_live_report_from_running_tables(spark, scratch_dir):
    source = os.path.join(scratch_dir, "src")
    table = os.path.join(source, "prediction_log.parquet")
    log = read_table(spark, data_dir("sf0.01"), "prediction_log")
    _write_parts(log, table, 3, "order")
    t_out, l_out = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "l")
    r_out = os.path.join(scratch_dir, "r")
    streams.running_sentiment_totals(spark, source, t_out, os.path.join(scratch_dir, "tc"))
    streams.running_latest_predictions(spark, source, 100, l_out, os.path.join(scratch_dir, "lc"),
                                       recent_output=r_out)
    got = streams.live_report_from_running(spark, t_out, l_out, r_out).first()
    want = rp.live_report(log).first()
    assert tuple(got) == tuple(want)


def test_prediction_feed_text_sink_emits_each_row_once(spark, scratch_dir):
    import json
    from revlens.schemas import PREDICTION_LOG
    from revlens.streaming.queries import run_to_end, start_prediction_feed
    from revlens.streaming.sources import file_stream
    source = os.path.join(scratch_dir, "log")
    log = read_table(spark, data_dir("sf0.001"), "prediction_log")
    _write_parts(log, source, 2, "order")
    out, ck = os.path.join(scratch_dir, "feed"), os.path.join(scratch_dir, "ck")
    for _ in range(2):  # a second run over the same checkpoint emits nothing new
        run_to_end(start_prediction_feed(file_stream(spark, source, PREDICTION_LOG), out, ck,
                                         fmt="text"))
    values = [json.loads(r["value"]) for r in spark.read.text(out).collect()]
    assert len(values) == log.count()
    assert sorted(v["order"] for v in values) == sorted(r["order"] for r in log.collect())


def test_snapshot_streams_prune_their_own_old_snapshots(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(sinks, "KEEP_SECONDS", 0)
    source = os.path.join(scratch_dir, "src")
    table = os.path.join(source, "prediction_log.parquet")
    log = read_table(spark, data_dir("sf0.001"), "prediction_log")
    _write_parts(log, table, 4, "order")
    out = os.path.join(scratch_dir, "t")
    from revlens.streaming.queries import run_to_end, start_running_totals
    from revlens.streaming.sources import file_stream
    from revlens.schemas import PREDICTION_LOG
    stream = file_stream(spark, table, PREDICTION_LOG, max_files_per_trigger=1)
    run_to_end(start_running_totals(stream, out, os.path.join(scratch_dir, "ck")))
    kept = sorted(n for n in os.listdir(out) if n.startswith("batch_id="))
    assert kept == ["batch_id=2", "batch_id=3"]
    got = streams.running_sentiment_totals(spark, source, out, os.path.join(scratch_dir, "ck"))
    assert rows_of_spark(got) == rows_of_spark(rp.sentiment_totals(log))


def test_live_lists_exact_when_ties_straddle_the_cut_off(spark, scratch_dir):
    from revlens.schemas import PREDICTION_LOG
    # Made-up predictions: three rows share the top ordinal, so the two
    # rankings pick different rows for a cut-off of two.
    rows = [("a", 5, "x", "2", "positif", 2), ("c", 5, "y", "0", "negatif", 0),
            ("b", 5, "z", "1", "neutre", 1), ("d", 4, "w", "2", "positif", 2)]
    source = os.path.join(scratch_dir, "src")
    table = os.path.join(source, "prediction_log.parquet")
    for row in rows:
        spark.createDataFrame([row], PREDICTION_LOG).write.mode("append").parquet(table)
    outs = {k: os.path.join(scratch_dir, k) for k in ("t", "l", "r", "tc", "lc")}
    streams.running_sentiment_totals(spark, source, outs["t"], outs["tc"])
    streams.running_latest_predictions(spark, source, 2, outs["l"], outs["lc"],
                                       recent_output=outs["r"])
    got = streams.live_report_from_running(spark, outs["t"], outs["l"], outs["r"],
                                           recent_n=2, latest_n=2).first()
    want = rp.live_report(spark.createDataFrame(rows, PREDICTION_LOG), 2, 2).first()
    assert tuple(got) == tuple(want)
    assert [r["sentiment_value"] for r in got["recent"]] == [0, 1]


def test_live_scoring_keeps_the_report_current_over_stops_and_a_broken_feed(spark, scratch_dir, model_path):
    source, folder = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "live")
    table = os.path.join(source, "review_messages.parquet")
    messages = read_table(spark, data_dir("sf0.001"), "review_messages")
    _write_parts(messages.where("partition = 0"), table, 2, "offset")

    def check(report, expected):
        stored = read_appended(spark, f"{folder}/predictions", schema=streams.PREDICTION_DDL)
        assert stored.count() == expected.count()
        fresh = rp.live_report(stored.withColumn("_id", F.lit(""))).first()
        row = report.first()
        assert row[:4] == fresh[:4] and row.recent == fresh.recent
        assert [r.order for r in row.latest] == [r.order for r in fresh.latest]

    query = streams.start_live_scoring(spark, source, folder, model_path, processing_time="1 second",
                                       max_files_per_trigger=1)
    query.processAllAvailable()
    check(streams.live_report_from_running(spark, *(f"{folder}/running/{t}" for t in ("totals", "latest", "recent"))),
          messages.where("partition = 0"))
    query.stop()
    assert spark.read.text(f"{folder}/feed").count() == messages.where("partition = 0").count()

    os.rename(f"{folder}/feed", f"{folder}/earlier_feed")
    with open(f"{folder}/feed", "w") as blocked:  # a file where the feed's folder should be
        blocked.write("")
    _write_parts(messages.where("partition != 0"), table, 2, "offset")
    check(streams.live_scoring_run(spark, source, folder, model_path), messages)

    os.rename(f"{folder}/feed", f"{folder}/block")
    os.rename(f"{folder}/earlier_feed", f"{folder}/feed")
    streams.live_scoring_run(spark, source, folder, model_path)  # no new messages: only the feed has to catch up
    sent = [r.value for r in spark.read.text(f"{folder}/feed").collect()]
    stored = read_appended(spark, f"{folder}/predictions", schema=streams.PREDICTION_DDL)
    assert sorted(sent) == sorted(r[0] for r in stored.select(
        F.to_json(F.struct("*"), {"ignoreNullFields": "false"})).collect())


def test_a_backlog_is_worked_off_in_bounded_batches(spark, scratch_dir, monkeypatch):
    log = read_table(spark, data_dir("sf0.001"), "prediction_log")
    _write_parts(log, f"{scratch_dir}/prediction_log.parquet", 5, "order")
    monkeypatch.setattr(sources, "BATCH_BYTES", 1)
    out = f"{scratch_dir}/out"
    streams.compact_prediction_batches(spark, scratch_dir, out, f"{scratch_dir}/ckpt")
    assert len(sinks.batch_ids(spark, out)) == 5


def test_a_slow_reader_finishes_its_snapshot(spark, scratch_dir):
    log = read_table(spark, data_dir("sf0.001"), "prediction_log")
    table, out, ckpt = (f"{scratch_dir}/{n}" for n in ("prediction_log.parquet", "out", "ckpt"))
    _write_parts(log, table, 1, "order")
    begun = streams.running_sentiment_totals(spark, scratch_dir, out, ckpt)
    for _ in range(3):
        _write_parts(log.limit(2), table, 1, "order")
        streams.running_sentiment_totals(spark, scratch_dir, out, ckpt)
    assert begun.first().total == log.count()


def test_compaction_keeps_every_row_once_for_all_readers(spark, scratch_dir, monkeypatch):
    log = read_table(spark, data_dir("sf0.001"), "prediction_log")
    want, out = rows_of_spark(log), f"{scratch_dir}/out"
    for k in range(12):
        sinks.write_batch(log.where(F.pmod(F.xxhash64("_id"), F.lit(12)) == k).repartition(3), out, k)
    read = lambda: read_appended(spark, out, schema=log.schema)
    early, compactor = read(), Compactor(out)

    def fail(*_):
        raise OSError("made up for the test: the disk is full")

    with monkeypatch.context() as patched:  # the merged files are there, but never finished
        patched.setattr(Compactor, "_merge", fail)
        with pytest.raises(OSError):
            compactor.run(spark)
    os.makedirs(f"{out}/{sinks.MERGED}/0-10-unfinished")
    assert rows_of_spark(read()) == want
    assert compactor.run(spark) == 11  # all but the newest
    assert rows_of_spark(read()) == rows_of_spark(early) == want
    assert len(read().inputFiles()) == 4

    monkeypatch.setattr(sinks, "KEEP_SECONDS", 0)
    sinks.write_batch(log.limit(0), out, 12)
    assert compactor.run(spark) == 2 and compactor.run(spark) == 0
    assert sinks.batch_ids(spark, out) == [12]
    assert rows_of_spark(read()) == want and len(read().inputFiles()) <= 2
    upserts = sinks.read_upserts(spark, out, ["_id"])
    assert upserts.count() == log.count()


def test_merging_stops_at_full_files(spark, scratch_dir):
    out = f"{scratch_dir}/out"
    for k in range(9):
        sinks.write_batch(spark.range(1000 * k, 1000 * k + 1000).coalesce(1), out, k)
    size = sinks.data_files(spark, sinks.batch_path(out, 0))[1]
    compactor = Compactor(out, target_bytes=3 * size)
    assert compactor.run(spark) == 8 and compactor.run(spark) == 0
    assert read_appended(spark, out, schema="id bigint").distinct().count() == 9000
