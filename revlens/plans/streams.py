"""Streaming jobs: run a query over a source folder and return its result.

By default each job starts from the earliest data with a new checkpoint,
runs until everything available is processed (``availableNow``) and reads
back what the sink committed.  Passing the same ``checkpoint`` and
``output`` again resumes the stream: finished files and batches are not
processed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revlens.operators import messages as msg
from revlens.operators import model as mdl
from revlens.operators import reports as rp
from revlens.operators import results as res
from revlens.plans import training
from revlens.plans.workspace import run_dir
from revlens.schemas import PREDICTION_LOG, REVIEW_EXPORTS
from revlens.sources import csv_exports as cx
from revlens.sources.tables import read_table, replace_table, table_path
from revlens.streaming import queries as sq
from revlens.streaming.compaction import TARGET_BYTES, Compactor
from revlens.streaming.queries import PREDICTION_DDL
from revlens.streaming.sinks import (
    read_appended,
    read_latest_snapshot,
    read_upserts,
    write_batch,
)
from revlens.streaming.sources import file_stream, message_stream


def _folders(spark: SparkSession, purpose: str, output: str | None,
             checkpoint: str | None) -> tuple[str, str]:
    if output and checkpoint:
        return output, checkpoint
    base = run_dir(spark, purpose)
    return output or f"{base}/output", checkpoint or f"{base}/checkpoint"


def score_review_stream(spark: SparkSession, source_dir: str, output: str | None = None,
                        checkpoint: str | None = None, batch_counts: str | None = None,
                        model_path: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Score the review topic from the earliest offset; one row per message."""
    out, ckpt = _folders(spark, "score_review_stream", output, checkpoint)
    model = mdl.load(model_path or training.trained(spark, source_dir).model)
    stream = message_stream(spark, table_path(source_dir, "review_messages"),
                            max_files_per_trigger=max_files_per_trigger)
    sq.run_to_end(sq.start_scoring(stream, model, out, ckpt, batch_counts=batch_counts))
    return read_appended(spark, out, schema=PREDICTION_DDL)


def start_live_scoring(spark: SparkSession, source_dir: str, folder: str,
                       model_path: str | None = None, processing_time: str | None = None,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Score the review topic and keep the live report current, in one stream.

    ``folder`` gets ``predictions``, ``feed`` (each prediction as a JSON
    message), the report's tables under ``running`` and the checkpoint.
    Starting again with the same folder goes on where the stream stopped.
    """
    model = mdl.load(model_path or training.trained(spark, source_dir).model)
    stream = message_stream(spark, table_path(source_dir, "review_messages"),
                            max_files_per_trigger=max_files_per_trigger)
    return sq.start_scoring(stream, model, f"{folder}/predictions", f"{folder}/checkpoint",
                            processing_time=processing_time, feed=f"{folder}/feed",
                            running=f"{folder}/running")


def live_scoring_run(spark: SparkSession, source_dir: str, folder: str | None = None,
                     model_path: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Score all messages that are there; the live report over their predictions."""
    folder = folder or run_dir(spark, "live_scoring")
    sq.run_to_end(start_live_scoring(spark, source_dir, folder, model_path,
                                     max_files_per_trigger=max_files_per_trigger))
    return live_report_from_running(spark, *(f"{folder}/running/{t}" for t in ("totals", "latest", "recent")))


def stream_batch_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages handled per micro-batch of the scoring stream, from its table."""
    base = run_dir(spark, "stream_batch_counts")
    score_review_stream(spark, source_dir, f"{base}/output", f"{base}/checkpoint",
                        batch_counts=f"{base}/batch_counts")
    return read_appended(spark, f"{base}/batch_counts", schema="rows bigint",
                         keep_batch_id=True)


def replay_stream_scoring(spark: SparkSession, source_dir: str,
                          topic_dir: str | None = None) -> DataFrame:
    """Publish the replay reviews as messages, score them as a stream, store."""
    from revlens.plans.messages import publish_replay_messages
    base = run_dir(spark, "replay_stream_scoring")
    topic = topic_dir or f"{base}/topic"
    publish_replay_messages(spark, source_dir, topic)
    model = mdl.load(training.trained(spark, source_dir).model)
    stream = message_stream(spark, topic, fmt="text")
    sq.run_to_end(sq.start_scoring(stream, model, f"{base}/output", f"{base}/checkpoint"))
    return read_appended(spark, f"{base}/output", schema=PREDICTION_DDL)


def _log_stream(spark: SparkSession, source_dir: str, max_files_per_trigger=None):
    return file_stream(spark, table_path(source_dir, "prediction_log"), PREDICTION_LOG,
                       max_files_per_trigger=max_files_per_trigger)


def compact_prediction_batches(spark: SparkSession, source_dir: str, output: str | None = None,
                               checkpoint: str | None = None, target_bytes: int = TARGET_BYTES,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Append the prediction log to a table as a stream, and merge the small files
    of its finished batches meanwhile; the table as a reader sees it."""
    out, ckpt = _folders(spark, "compact_prediction_batches", output, checkpoint)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            write_batch(batch, out, batch_id)

    query = sq.start_foreach(_log_stream(spark, source_dir, max_files_per_trigger), handle, ckpt)
    compactor = Compactor(out, target_bytes)
    while not query.awaitTermination(2):
        compactor.run(spark)
    sq.run_to_end(query)
    compactor.run(spark)
    return read_appended(spark, out, schema=PREDICTION_LOG)


def running_sentiment_totals(spark: SparkSession, source_dir: str,
                             output: str | None = None,
                             checkpoint: str | None = None) -> DataFrame:
    """Class totals kept current by a checkpointed stream; the final snapshot."""
    out, ckpt = _folders(spark, "running_sentiment_totals", output, checkpoint)
    sq.run_to_end(sq.start_running_totals(_log_stream(spark, source_dir), out, ckpt))
    latest = read_latest_snapshot(spark, out)
    if latest is None:
        return spark.createDataFrame([(0, 0, 0, 0)],
                                     "total bigint, positif bigint, neutre bigint, negatif bigint")
    return latest


def running_latest_predictions(spark: SparkSession, source_dir: str, n: int = 100,
                               output: str | None = None,
                               checkpoint: str | None = None,
                               recent_output: str | None = None) -> DataFrame:
    """The n newest predictions kept current by a stream; the final snapshot."""
    out, ckpt = _folders(spark, "running_latest_predictions", output, checkpoint)
    sq.run_to_end(sq.start_running_latest(_log_stream(spark, source_dir), out, ckpt, n,
                                          recent_output=recent_output))
    latest = read_latest_snapshot(spark, out, schema=PREDICTION_LOG)
    return latest if latest is not None else spark.createDataFrame([], PREDICTION_LOG)


def prediction_feed_stream(spark: SparkSession, source_dir: str, output: str | None = None,
                           checkpoint: str | None = None) -> DataFrame:
    """Each stored prediction emitted once as a JSON message."""
    out, ckpt = _folders(spark, "prediction_feed_stream", output, checkpoint)
    sq.run_to_end(sq.start_prediction_feed(_log_stream(spark, source_dir), out, ckpt))
    return spark.read.parquet(out)


def message_rate_per_minute(spark: SparkSession, source_dir: str, output: str | None = None,
                            checkpoint: str | None = None) -> DataFrame:
    """Messages per UTC minute of producer time, late ones included."""
    out, ckpt = _folders(spark, "message_rate_per_minute", output, checkpoint)
    stream = message_stream(spark, table_path(source_dir, "review_messages"))
    sq.run_to_end(sq.start_minute_counts(stream.select("timestamp"), [], "messages", out, ckpt))
    return read_upserts(spark, out, ["minute_start"])


def stream_sentiment_per_minute(spark: SparkSession, source_dir: str,
                                output: str | None = None,
                                checkpoint: str | None = None) -> DataFrame:
    """Predicted classes per UTC minute of the scored message stream."""
    out, ckpt = _folders(spark, "stream_sentiment_per_minute", output, checkpoint)
    model = mdl.load(training.trained(spark, source_dir).model)
    stream = message_stream(spark, table_path(source_dir, "review_messages"))
    classes = sq.scored_classes(stream, model)
    sq.run_to_end(sq.start_minute_counts(classes, ["predicted_sentiment"], "messages",
                                         out, ckpt))
    return read_upserts(spark, out, ["minute_start", "predicted_sentiment"])


def stream_land_review_exports(spark: SparkSession, source_dir: str,
                               output: str | None = None, checkpoint: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Land export files as they arrive; each file's records exactly once.

    The file source's checkpoint records finished files; each micro-batch
    writes its landed rows and its quarantine under ``batch_id=N``.
    """
    out, ckpt = _folders(spark, "stream_land_review_exports", output, checkpoint)
    stream = file_stream(spark, table_path(source_dir, "review_exports"), REVIEW_EXPORTS,
                         max_files_per_trigger=max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = cx.parse_exports(batch).persist()
        try:
            write_batch(cx.landed(parsed), f"{out}/landed", batch_id)
            write_batch(cx.quarantined(parsed), f"{out}/quarantine", batch_id)
        finally:
            parsed.unpersist()

    query = sq.start_foreach(stream, handle, ckpt)
    sq.run_to_end(query)
    landed_ddl = ", ".join(["export_id bigint"] + [f"{c} string" for c in cx.REVIEW_COLUMNS])
    return read_appended(spark, f"{out}/landed", schema=landed_ddl)


def start_running_tables(spark: SparkSession, source_dir: str, folder: str, n: int = 100,
                         processing_time: str | None = None) -> list[StreamingQuery]:
    """Keep the tables of the live report current under ``folder``.

    Without ``processing_time`` the streams end once all that is there is done.
    Starting again with the same folder goes on where they stopped.
    """
    return [sq.start_running_totals(_log_stream(spark, source_dir), f"{folder}/totals",
                                    f"{folder}/checkpoints/totals", processing_time),
            sq.start_running_latest(_log_stream(spark, source_dir), f"{folder}/latest",
                                    f"{folder}/checkpoints/latest", n, processing_time,
                                    recent_output=f"{folder}/recent")]


def live_report(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Bring the running tables up to date and report from them."""
    folder = folder or run_dir(spark, "live_report")
    for query in start_running_tables(spark, source_dir, folder):
        sq.run_to_end(query)
    return live_report_from_running(spark, f"{folder}/totals", f"{folder}/latest", f"{folder}/recent")


def live_report_from_running(spark: SparkSession, totals_output: str, latest_output: str,
                             recent_output: str, recent_n: int = 100, latest_n: int = 10,
                             kept: int = 100) -> DataFrame:
    """The live report read from the running tables while the streams run.

    A refresh reads a few hundred rows, never the prediction log.  ``kept`` is
    the number of predictions that the streams keep; asking for more fails.
    """
    if max(recent_n, latest_n) > kept:
        raise ValueError(f"the running tables keep {kept} predictions; {max(recent_n, latest_n)} are asked for")
    totals = read_latest_snapshot(spark, totals_output)
    if totals is None:
        totals = spark.createDataFrame(
            [(0, 0, 0, 0)], "total bigint, positif bigint, neutre bigint, negatif bigint")
    latest = read_latest_snapshot(spark, latest_output, schema=PREDICTION_LOG)
    if latest is None:
        latest = spark.createDataFrame([], PREDICTION_LOG)
    recent = read_latest_snapshot(spark, recent_output, schema="order bigint, sentiment_value int")
    if recent is None:
        recent = spark.createDataFrame([], "order bigint, sentiment_value int")
    trace = (recent.orderBy(F.desc("order"), F.asc("sentiment_value")).limit(recent_n)
             .agg(F.sort_array(F.collect_list(F.struct("order", "sentiment_value"))).alias("recent")))
    lists = trace.crossJoin(rp.live_report(latest, recent_n, latest_n).select("latest"))
    return totals.select("total", "positif", "neutre", "negatif").crossJoin(lists)


def train_and_replay_run(spark: SparkSession, source_dir: str, model_path: str | None = None,
                         output_dir: str | None = None, messages: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Train, publish the held-out reviews, score them as a stream, compare with batch.

    ``output_dir`` gets the training tables and the live report's tables under
    ``running``; ``messages`` and the predictions go to a new folder per run, so a
    run counts only its own.  One row; its two accuracies agree and no prediction
    differs unless something is broken.
    """
    run = training.run_id()
    base = run_dir(spark, "train_and_replay")
    output_dir = (output_dir or f"{base}/training").rstrip("/")
    out = training.TrainingOutputs.in_folders(model_path or f"{base}/model", output_dir)
    training.train(spark, read_table(spark, source_dir, "reviews"), out)

    own = f"{output_dir}/replays/{run}"
    replace_table(res.numbered_test_rows(spark.read.parquet(out.heldout_scored)).select(
        "order", "clean_text", "label", "prediction", "ProductId", "Time"), f"{own}/batch")
    batch = spark.read.parquet(f"{own}/batch")
    topic = f"{messages.rstrip('/')}/{run}" if messages else f"{own}/messages"
    msg.encode_replay(res.replay_set(batch)).orderBy("order").select("value").write.text(topic)
    stream = message_stream(spark, topic, fmt="text", max_files_per_trigger=max_files_per_trigger)
    sq.run_to_end(sq.start_scoring(stream, mdl.load(out.model), f"{own}/predictions", f"{own}/checkpoint",
                                   running=f"{own}/running"))

    stored = read_appended(spark, f"{own}/predictions", schema=PREDICTION_DDL)
    share = lambda hit: F.avg(hit.cast("int"))
    streamed = stored.agg(F.count(F.lit(1)).alias("scored"), share(F.coalesce(
        F.col("sentiment_value") == F.col("score").try_cast("double"), F.lit(False))).alias("stream_accuracy"))
    tested = batch.agg(F.count(F.lit(1)).alias("test_size"), share(F.col("prediction") == F.col("label")).alias("test_accuracy"))
    differ = batch.join(stored.select("order", "sentiment_value"), "order", "left").agg(F.count_if(
        ~F.col("prediction").eqNullSafe(F.col("sentiment_value").cast("double"))).alias("disagreements"))
    published = spark.read.text(topic).agg(F.count(F.lit(1)).alias("published"))
    return tested.crossJoin(published).crossJoin(streamed).crossJoin(differ).select(
        "test_size", "published", "scored", "disagreements", "test_accuracy", "stream_accuracy")
