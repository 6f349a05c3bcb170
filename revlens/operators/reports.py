"""Report tables read by the live and offline dashboards.

Each report is one DataFrame -> DataFrame function.  Several counts that a
dashboard would fetch with separate queries are computed as one
conditional aggregate over a single scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.text import (
    CLASS_NAMES,
    format_percent,
    sentiment_badge,
    text_prefix,
)

# Display names of the offline bar chart, in chart order, with the stored
# class name each one counts.
DISTRIBUTION_NAMES = (("Positif", "positif"), ("Neutre", "neutre"),
                      ("Négatif", "negatif"))


def _class_counts(df: DataFrame, name_col: str, prefix: str = "") -> list:
    return [F.count_if(F.col(name_col) == F.lit(name)).alias(prefix + name)
            for name in ("positif", "neutre", "negatif")]


def match_filter(df: DataFrame, field: str, value) -> DataFrame:
    """Records whose ``field`` equals ``value`` (a class name, or a flag)."""
    return df.where(F.col(field) == F.lit(value))


# ---- live report: stream predictions -------------------------------------

def sentiment_totals(log: DataFrame) -> DataFrame:
    """One row: all predictions and the count of each class (zeros if empty)."""
    return log.agg(F.count(F.lit(1)).alias("total"),
                   *_class_counts(log, "predicted_sentiment"))


def recent_series(log: DataFrame, n: int = 100) -> DataFrame:
    """(order, sentiment_value) of the n highest ordinals, ascending."""
    top = (log.select("order", "sentiment_value")
           .orderBy(F.desc("order"), F.asc("sentiment_value")).limit(n))
    return top.orderBy("order", "sentiment_value")


def latest_reviews(log: DataFrame, n: int = 10) -> DataFrame:
    """The n highest ordinals (ties by _id descending), newest first."""
    top = log.orderBy(F.desc("order"), F.desc("_id")).limit(n)
    return top.select(
        "order",
        sentiment_badge("predicted_sentiment").alias("sentiment"),
        F.concat(text_prefix("text", 80), F.lit("...")).alias("preview"),
        "_id").orderBy(F.desc("order"), F.desc("_id")).drop("_id")


def live_report(log: DataFrame, recent_n: int = 100, latest_n: int = 10) -> DataFrame:
    """Totals, recent trace and newest predictions in one row.

    The two lists are built from top-n results (at most n rows each), so
    collecting them into arrays is bounded by n, not by the table.
    """
    totals = sentiment_totals(log)
    recent = (log.select("order", "sentiment_value")
              .orderBy(F.desc("order"), F.asc("sentiment_value")).limit(recent_n)
              .agg(F.sort_array(F.collect_list(F.struct("order", "sentiment_value")))
                   .alias("recent")))
    latest = (log.orderBy(F.desc("order"), F.desc("_id")).limit(latest_n)
              .agg(F.sort_array(F.collect_list(F.struct(
                  "order", "_id",
                  sentiment_badge("predicted_sentiment").alias("sentiment"),
                  F.concat(text_prefix("text", 80), F.lit("...")).alias("preview"))),
                  asc=False).alias("_latest")))
    latest = latest.select(F.transform("_latest", lambda e: F.struct(
        e["order"].alias("order"), e["sentiment"].alias("sentiment"),
        e["preview"].alias("preview"))).alias("latest"))
    return totals.crossJoin(recent).crossJoin(latest)


def stream_confusion(log: DataFrame) -> DataFrame:
    """Rows per pair of carried score and predicted class."""
    return log.groupBy("score", "predicted_sentiment").agg(F.count(F.lit(1)).alias("rows"))


def stream_accuracy(log: DataFrame) -> DataFrame:
    """Accuracy against the class code each message carried ("0"-"2")."""
    judged = F.coalesce(F.col("score").isin("0", "1", "2"), F.lit(False))
    hit = judged & (F.col("sentiment_value") == F.col("score").try_cast("int"))
    return (log.agg(F.count_if(judged).alias("judged"),
                    F.count_if(hit).alias("correct"),
                    F.count_if(~judged).alias("unjudged"))
            .select("judged", "correct",
                    F.try_divide(F.col("correct"), F.col("judged")).cast("double")
                    .alias("accuracy"),
                    "unjudged"))


def repeated_predictions(log: DataFrame) -> DataFrame:
    """Groups of rows equal in everything but _id, with two or more rows."""
    return (log.groupBy("order", "text", "score", "predicted_sentiment", "sentiment_value")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min("_id").alias("first_id"), F.max("_id").alias("last_id"))
            .where(F.col("copies") >= 2))


def class_share_drift(log: DataFrame, holdout: DataFrame) -> DataFrame:
    """Three rows: stream and held-out share of each class and their gap."""
    s = log.agg(F.count(F.lit(1)).alias("s_total"),
                *_class_counts(log, "predicted_sentiment", "s_"))
    h = holdout.agg(F.count(F.lit(1)).alias("h_total"),
                    *_class_counts(holdout, "predicted_label", "h_"))
    names = list(CLASS_NAMES.values())
    stacked = ", ".join(
        f"'{c}', try_divide(s_{c}, s_total), try_divide(h_{c}, h_total)" for c in names)
    return (s.crossJoin(h)
            .selectExpr(f"stack({len(names)}, {stacked}) AS (class, stream_share, holdout_share)")
            .select("class", F.col("stream_share").cast("double").alias("stream_share"),
                    F.col("holdout_share").cast("double").alias("holdout_share"),
                    (F.col("stream_share") - F.col("holdout_share")).cast("double")
                    .alias("difference")))


# ---- offline report: stored held-out predictions -------------------------

def sentiment_distribution(holdout: DataFrame) -> DataFrame:
    """Three rows (Positif, Neutre, Négatif), zeros kept; none when empty."""
    counts = holdout.agg(F.count(F.lit(1)).alias("total"),
                         *_class_counts(holdout, "predicted_label"))
    stacked = ", ".join(f"'{shown}', {stored}" for shown, stored in DISTRIBUTION_NAMES)
    return (counts.where(F.col("total") > 0)
            .selectExpr(f"stack({len(DISTRIBUTION_NAMES)}, {stacked}) AS (Sentiment, Count)")
            .select("Sentiment", F.col("Count").cast("bigint").alias("Count")))


def sample_accuracy(holdout: DataFrame) -> DataFrame:
    """One row (total, correct, accuracy_pct) from the stored flag; none when empty."""
    return (holdout.agg(F.count(F.lit(1)).alias("total"),
                        F.count_if(F.col("correct")).alias("correct"))
            .where(F.col("total") > 0)
            .select("total", "correct",
                    (F.col("correct") * 100.0 / F.col("total")).alias("accuracy_pct")))


def product_counts(holdout: DataFrame) -> DataFrame:
    """Rows per product."""
    return holdout.groupBy("ProductId").agg(F.count(F.lit(1)).alias("Count"))


def top_products(holdout: DataFrame, k: int = 10) -> DataFrame:
    """The k products with most rows, ties by ProductId; rank 1..k.

    ``orderBy + limit`` plans as a per-partition top-k, so the window that
    numbers the result sees at most k rows.
    """
    top = product_counts(holdout).orderBy(F.desc("Count"), F.asc("ProductId")).limit(k)
    w = Window.orderBy(F.desc("Count"), F.asc("ProductId"))
    return top.select(F.row_number().over(w).alias("rank"), "ProductId", "Count")


def misclassified(holdout: DataFrame) -> DataFrame:
    """Rows whose stored ``correct`` flag is false."""
    return match_filter(holdout, "correct", False)


def confusion_matrix(holdout: DataFrame) -> DataFrame:
    """Rows per pair of true and predicted class name."""
    return holdout.groupBy("true_label", "predicted_label").agg(F.count(F.lit(1)).alias("rows"))


def class_metrics(holdout: DataFrame) -> DataFrame:
    """Per class name: support, predicted, hits, precision, recall, F1.

    Each row contributes one record for its true class and one for its
    predicted class; a single aggregate then counts all three numbers.
    """
    hit = (F.col("true_label") == F.col("predicted_label")).cast("int")
    records = F.array(
        F.struct(F.col("true_label").alias("class"), F.lit(1).alias("s"),
                 F.lit(0).alias("p"), hit.alias("h")),
        F.struct(F.col("predicted_label").alias("class"), F.lit(0).alias("s"),
                 F.lit(1).alias("p"), F.lit(0).alias("h")))
    counts = (holdout.select(F.explode(records).alias("r"))
              .groupBy(F.col("r.class").alias("class"))
              .agg(F.sum("r.s").cast("bigint").alias("support"),
                   F.sum("r.p").cast("bigint").alias("predicted"),
                   F.sum("r.h").cast("bigint").alias("hits")))
    precision = F.try_divide(F.col("hits"), F.col("predicted")).cast("double")
    recall = F.try_divide(F.col("hits"), F.col("support")).cast("double")
    return (counts.select("class", "support", "predicted", "hits",
                          precision.alias("precision"), recall.alias("recall"))
            .withColumn("f1", F.try_divide(2 * F.col("precision") * F.col("recall"),
                                           F.col("precision") + F.col("recall"))
                        .cast("double")))


def product_accuracy(holdout: DataFrame) -> DataFrame:
    """Rows, correct rows and accuracy per product."""
    return (holdout.groupBy("ProductId")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("correct")).alias("correct"))
            .select("ProductId", "rows", "correct",
                    (F.col("correct") / F.col("rows")).alias("accuracy")))


def accuracy_by_year(holdout: DataFrame) -> DataFrame:
    """Per UTC year of the epoch-second timestamp; 0 (unknown) is a null year."""
    days = F.floor(F.col("timestamp") / 86400).cast("int")
    year = F.when(F.col("timestamp") != 0, F.year(F.date_from_unix_date(days)))
    return (holdout.groupBy(year.alias("year"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("correct")).alias("correct"))
            .select("year", "rows", "correct",
                    (F.col("correct") / F.col("rows")).alias("accuracy")))


def order_alignment(holdout: DataFrame, replay: DataFrame) -> DataFrame:
    """One row comparing the ordinals of stored predictions and the replay set."""
    yes, no = F.lit(True), F.lit(False)
    rows = (holdout.select("order", "text", yes.alias("h"), no.alias("r"))
            .unionByName(replay.select("order", text_prefix("text", 100, False).alias("text"),
                                       no.alias("h"), yes.alias("r"))))
    pairs = rows.groupBy("order", "text").agg(F.bool_or("h").alias("h"), F.bool_or("r").alias("r"))
    per_order = pairs.groupBy("order").agg(
        F.bool_or("h").alias("h"), F.bool_or("r").alias("r"),
        F.bool_or(F.col("h") & F.col("r") & F.col("text").isNotNull()).alias("m"))
    h, r = F.col("h"), F.col("r")
    return per_order.agg(F.count_if(h & r).alias("shared_orders"), F.count_if(F.col("m")).alias("matching"),
                         F.count_if(h & ~r).alias("holdout_only"), F.count_if(r & ~h).alias("replay_only"))


# ---- model runs ----------------------------------------------------------

def metrics_summary(runs: DataFrame) -> DataFrame:
    """The latest run (greatest _id) with accuracies as percentages."""
    latest = runs.orderBy(F.desc("_id")).limit(1)
    return latest.select("model",
                         format_percent("val_accuracy").alias("val_accuracy_pct"),
                         format_percent("test_accuracy").alias("test_accuracy_pct"))


def run_history(runs: DataFrame) -> DataFrame:
    """Every run numbered in _id order with the change from the previous one.

    One row per training run: the table grows with runs, not with data, so
    an unpartitioned window is fine here.
    """
    w = Window.orderBy("_id")
    return runs.select(
        F.row_number().over(w).alias("run"), "_id", "model", "val_accuracy",
        "test_accuracy", "train_size",
        (F.col("val_accuracy") - F.lag("val_accuracy").over(w)).alias("val_change"),
        (F.col("test_accuracy") - F.lag("test_accuracy").over(w)).alias("test_change"))


def offline_report(runs: DataFrame, holdout: DataFrame, k: int = 10) -> DataFrame:
    """Model accuracies, class counts, sample accuracy and top products in one row."""
    summary = metrics_summary(runs)
    counts = holdout.agg(F.count(F.lit(1)).alias("total"),
                         *_class_counts(holdout, "predicted_label"),
                         F.count_if(F.col("correct")).alias("_correct"))
    counts = counts.select(
        "total", "positif", "neutre", "negatif",
        F.when(F.col("total") > 0, F.col("_correct") * 100.0 / F.col("total"))
        .alias("accuracy_pct"))
    top = top_products(holdout, k).agg(
        F.sort_array(F.collect_list(F.struct("rank", "ProductId", "Count")))
        .alias("top_products"))
    row = counts.crossJoin(top).join(summary, F.lit(True), "left")
    return row.select("model", "val_accuracy_pct", "test_accuracy_pct", "total",
                      "positif", "neutre", "negatif", "accuracy_pct", "top_products")


def score_latency(scored: DataFrame) -> DataFrame:
    """Per UTC minute of producer time: messages, and seconds until each
    message's prediction was first stored."""
    seconds = (F.unix_micros("stored_at") - F.unix_micros("produced_at")) / 1e6
    first = (scored.where(F.col("produced_at").isNotNull())
             .groupBy("topic", "partition", "offset")
             .agg(F.min(F.struct("stored_at", "_id", "produced_at")).alias("first")).select("first.*"))
    return (first.groupBy(F.window("produced_at", "1 minute").alias("w"))
            .agg(F.count(F.lit(1)).alias("messages"), F.avg(seconds).alias("avg_seconds"),
                 F.median(seconds).alias("median_seconds"), F.max(seconds).alias("max_seconds"))
            .select(F.col("w.start").alias("minute_start"), "messages", "avg_seconds", "median_seconds",
                    "max_seconds"))


def moderation_backlog(quarantined: DataFrame, decisions: DataFrame) -> DataFrame:
    """Per hour: messages quarantined by kind, settled, and open at its end.

    A message counts once, by its first quarantine, and is settled by its first
    decision, but not before it was quarantined.  Only hours, whose number doesn't
    depend on that of the messages, are summed up in order.
    """
    message = ["topic", "partition", "offset"]
    first = quarantined.groupBy(*message).agg(
        F.min(F.struct("quarantined_at", "_id", "predicted_sentiment")).alias("q"))
    decided = decisions.groupBy(*message).agg(F.min("decided_at").alias("decided_at"))
    rows = first.join(decided, message, "left").select(
        F.col("q.quarantined_at").alias("came"), F.col("q.predicted_sentiment").isNull().alias("broken"),
        F.when(F.col("decided_at").isNotNull(), F.greatest("decided_at", "q.quarantined_at")).alias("went"))
    events = rows.select(F.explode(F.array(
        F.struct(F.col("came").alias("at"), (~F.col("broken")).cast("int").alias("unknown"),
                 F.col("broken").cast("int").alias("undecodable"), F.lit(0).alias("settled")),
        F.struct(F.col("went").alias("at"), F.lit(0).alias("unknown"), F.lit(0).alias("undecodable"),
                 F.lit(1).alias("settled")))).alias("e")).select("e.*").where("at is not null")
    kinds = ["unknown", "undecodable", "settled"]
    hours = (events.groupBy(F.window("at", "1 hour").start.alias("hour_start"))
             .agg(*[F.sum(c).alias(c) for c in kinds]))
    span = hours.agg(F.min("hour_start").alias("low"), F.max("hour_start").alias("high")).where("low is not null")
    every = span.select(F.explode(F.sequence("low", "high", F.expr("interval 1 hour"))).alias("hour_start"))
    so_far = Window.orderBy("hour_start").rowsBetween(Window.unboundedPreceding, 0)
    return every.join(hours, "hour_start", "left").fillna(0, kinds).withColumn(
        "open", F.sum(F.col("unknown") + F.col("undecodable") - F.col("settled")).over(so_far))
