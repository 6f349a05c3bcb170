"""The streaming queries: scoring, running totals, snapshots, feeds, rates.

Each ``start_*`` function starts a query and returns its handle.  The
trigger defaults to one run over everything available (``availableNow``);
pass ``processing_time="5 seconds"`` to keep a query running.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revlens.operators import messages as msg
from revlens.operators import model as mdl
from revlens.operators import reports as rp
from revlens.schemas import PREDICTION_LOG
from revlens.streaming.outbox import Outbox
from revlens.streaming.sinks import SnapshotRetention, batch_path, read_latest_snapshot, write_batch

TOTALS_DDL = "total bigint, positif bigint, neutre bigint, negatif bigint"
TRACE_DDL = "order bigint, sentiment_value int"
PREDICTION_DDL = "order bigint, text string, score string, predicted_sentiment string, sentiment_value int"


def _start(writer, checkpoint: str, processing_time: str | None,
           name: str | None = None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    else:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_foreach(stream: DataFrame, handle, checkpoint: str,
                  processing_time: str | None = None) -> StreamingQuery:
    """Run ``handle(batch_df, batch_id)`` for each micro-batch, checkpointed."""
    return _start(stream.writeStream.foreachBatch(handle), checkpoint, processing_time)


def score_messages(model: PipelineModel, messages: DataFrame,
                   keep: list[str] | None = None) -> DataFrame:
    """Decode, clean and score each message: one prediction record per message.

    Works on batch and streaming DataFrames alike; a row never depends on
    other messages.
    """
    keep = keep or []
    decoded = msg.decode(messages, keep=keep)
    scored = mdl.predict(model, decoded, text_col="text",
                         keep=keep + ["score", "text", "order"])
    return msg.prediction_records(scored, keep)


def start_scoring(messages: DataFrame, model: PipelineModel, output: str, checkpoint: str,
                  batch_counts: str | None = None, processing_time: str | None = None,
                  feed: str | None = None, running: str | None = None) -> StreamingQuery:
    """Score each message and append one prediction per message.

    The model is loaded by the caller once, before the stream starts.  Each
    micro-batch is skipped when empty, else scored once, written to
    ``output/batch_id=N`` and counted on the way (``batch_counts``); a retried batch
    overwrites its own folder, so a restart adds no rows and loses none.
    ``feed`` optionally receives each prediction as a JSON message; what it can't
    take is sent once it works again, and scoring goes on.  ``running`` optionally
    names a folder whose live report tables follow every batch.
    """
    tables = RunningReport(running) if running else None
    outbox = Outbox(output, feed, PREDICTION_DDL) if feed else None
    if outbox:
        outbox.send(messages.sparkSession)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        spark = batch.sparkSession
        size = Observation()
        preds = score_messages(model, batch.select("value")).observe(
            size, F.count(F.lit(1)).alias("rows"))
        write_batch(preds, output, batch_id)
        # What follows reads the stored predictions, so that nothing is scored twice.
        stored = spark.read.schema(preds.schema).parquet(batch_path(output, batch_id))
        if tables:
            tables.update(stored, batch_id)
        if outbox:
            outbox.send(spark)
        if batch_counts:
            write_batch(spark.createDataFrame([(size.get["rows"],)], "rows bigint"),
                        batch_counts, batch_id)

    return _start(messages.writeStream.foreachBatch(handle), checkpoint, processing_time)


class NewestRows:
    """A snapshot table of the ``n`` first rows by ``ranking``.

    Snapshot N comes from the one before and the rows of batch N, so a retried
    batch gives the same snapshot.  Older ones written by this run are pruned.
    """

    def __init__(self, output: str, columns: list[str], ranking: list, schema, n: int):
        self.output, self.columns, self.ranking, self.schema, self.n = output, columns, ranking, schema, n
        self.retention = SnapshotRetention(output)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(*self.columns).orderBy(*self.ranking).limit(self.n)
        previous = read_latest_snapshot(spark, self.output, below=batch_id, schema=self.schema)
        if previous is not None:
            rows = previous.unionByName(rows).orderBy(*self.ranking).limit(self.n)
        write_batch(rows.coalesce(1), self.output, batch_id)
        self.retention.written_batch(spark, batch_id)


def _newest(output: str, columns: list[str], schema, n: int) -> NewestRows:
    return NewestRows(output, columns, [F.desc("order"), F.desc("_id")], schema, n)


def _trace(output: str, n: int) -> NewestRows:
    return NewestRows(output, ["order", "sentiment_value"],
                      [F.desc("order"), F.asc("sentiment_value")], TRACE_DDL, n)


class RunningReport:
    """The live report's ``totals``, ``latest`` and ``recent`` tables in a folder,
    brought up to date from each batch of new predictions."""

    def __init__(self, folder: str, n: int = 100):
        self.totals = f"{folder}/totals"
        self.retention = SnapshotRetention(self.totals)
        self.lists = [_newest(f"{folder}/latest", PREDICTION_LOG.fieldNames(), PREDICTION_LOG, n),
                      _trace(f"{folder}/recent", n)]

    def update(self, predictions: DataFrame, batch_id: int) -> None:
        # Predictions have no id yet; a digest of the whole row settles ties alike on every retry.
        rows = predictions.withColumn("_id", F.md5(F.to_json(F.struct(*predictions.columns))))
        for table in self.lists:
            table.update(rows, batch_id)
        counts = rp.sentiment_totals(predictions)
        previous = read_latest_snapshot(predictions.sparkSession, self.totals, below=batch_id, schema=TOTALS_DDL)
        if previous is not None:
            counts = previous.unionByName(counts).agg(*[F.sum(c).alias(c) for c in counts.columns])
        write_batch(counts.coalesce(1), self.totals, batch_id)
        self.retention.written_batch(predictions.sparkSession, batch_id)


def start_running_totals(log: DataFrame, output: str, checkpoint: str,
                         processing_time: str | None = None) -> StreamingQuery:
    """Keep (total, positif, neutre, negatif) current without recounting.

    A global streaming aggregate keeps one row of state in the checkpoint;
    each micro-batch writes the updated row as snapshot ``batch_id=N``.
    Older snapshots written by this run are pruned after a while.
    """
    totals = log.agg(F.count(F.lit(1)).alias("total"),
                     *[F.count_if(F.col("predicted_sentiment") == F.lit(c)).alias(c)
                       for c in ("positif", "neutre", "negatif")])

    retention = SnapshotRetention(output)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.coalesce(1), output, batch_id)
        retention.written_batch(batch.sparkSession, batch_id)

    return _start(totals.writeStream.outputMode("complete").foreachBatch(handle),
                  checkpoint, processing_time)


def start_running_latest(log: DataFrame, output: str, checkpoint: str, n: int = 100,
                         processing_time: str | None = None,
                         recent_output: str | None = None) -> StreamingQuery:
    """Keep the n highest-ordinal predictions as a small snapshot table.

    Snapshot N is built from the newest committed snapshot below N and the
    rows of batch N, so a retried batch produces the same snapshot.  Both
    inputs are cut to n rows by a top-k, so the work per batch is bounded
    by the batch size plus n.  Older snapshots written by this run are
    pruned after a while.

    ``output`` ranks ties on ``order`` by ``_id`` (the newest-predictions
    table).  ``recent_output`` optionally keeps a second snapshot of
    (order, sentiment_value) ranked with ties by class code, the recent
    trace's own order, so both live lists stay exact.
    """
    tables = [_newest(output, log.columns, log.schema, n)]
    if recent_output:
        tables.append(_trace(recent_output, n))

    def handle(batch: DataFrame, batch_id: int) -> None:
        for table in tables:
            table.update(batch, batch_id)

    return _start(log.writeStream.foreachBatch(handle), checkpoint, processing_time)


def start_prediction_feed(log: DataFrame, output: str, checkpoint: str, fmt: str = "parquet",
                          options: dict[str, str] | None = None,
                          processing_time: str | None = None) -> StreamingQuery:
    """Emit each stored prediction as a JSON message, exactly once.

    ``fmt="parquet"`` (or ``"json"``) uses the file sink, whose commit log in
    the output folder makes the output exactly-once across restarts;
    ``fmt="text"`` writes the JSON lines alone; ``fmt="kafka"`` writes
    ``_id`` as key and the JSON as value.
    """
    out = msg.prediction_json(log)
    if fmt == "kafka":
        writer = (out.select(F.col("_id").alias("key"), "value")
                  .writeStream.format("kafka").options(**(options or {})))
    elif fmt == "text":
        writer = out.select("value").writeStream.format("text").option("path", output)
    else:
        writer = out.writeStream.format(fmt).option("path", output)
    return _start(writer, checkpoint, processing_time)


def start_minute_counts(rows: DataFrame, group_cols: list[str], count_col: str,
                        output: str, checkpoint: str,
                        processing_time: str | None = None) -> StreamingQuery:
    """Counts per UTC minute of ``timestamp`` (and ``group_cols``), update mode.

    No watermark: late rows are still counted, so minute state is kept for
    the life of the checkpoint (one row per minute and group).  Each batch
    writes only the rows it changed; ``read_upserts`` resolves the latest.
    """
    counts = (rows.groupBy(F.window("timestamp", "1 minute").alias("w"), *group_cols)
              .agg(F.count(F.lit(1)).alias(count_col))
              .select(F.col("w.start").alias("minute_start"), *group_cols, count_col))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, output, batch_id)

    return _start(counts.writeStream.outputMode("update").foreachBatch(handle),
                  checkpoint, processing_time)


def scored_classes(messages: DataFrame, model: PipelineModel) -> DataFrame:
    """(timestamp, predicted_sentiment) for every message of a stream."""
    return score_messages(model, messages, keep=["timestamp"]).select(
        "timestamp", "predicted_sentiment")


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` query; raise its error if it failed."""
    finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    if finished is False:
        query.stop()
        raise TimeoutError(f"stream {query.id} did not finish in {timeout_s}s")
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))

