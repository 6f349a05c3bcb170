"""Report jobs over the stored result tables (predictions, runs, replay set)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.operators import reports as rp
from revlens.plans import streams
from revlens.sources.tables import read_table


def _log(spark, d):
    return read_table(spark, d, "prediction_log")


def _holdout(spark, d):
    return read_table(spark, d, "holdout_predictions")


def _runs(spark, d):
    return read_table(spark, d, "model_runs")


def sentiment_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row: all stored stream predictions and the count of each class."""
    return rp.sentiment_totals(_log(spark, source_dir))


def recent_sentiment_series(spark: SparkSession, source_dir: str, n: int = 100) -> DataFrame:
    """(order, sentiment_value) of the n highest ordinals, ascending."""
    return rp.recent_series(_log(spark, source_dir), n)


def latest_scored_reviews(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The n newest predictions with a class badge and an 80-character preview."""
    return rp.latest_reviews(_log(spark, source_dir), n)


def live_dashboard_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Totals, recent trace and newest predictions in one row.

    Streams bring the running tables up to date, and the report reads those.
    """
    return streams.live_report(spark, source_dir)


def score_latency_per_minute(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seconds from a message's producer time to its stored prediction."""
    return rp.score_latency(read_table(spark, source_dir, "scored_messages"))


def stream_confusion_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per pair of carried score and predicted class."""
    return rp.stream_confusion(_log(spark, source_dir))


def stream_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accuracy against the class code each message carried."""
    return rp.stream_accuracy(_log(spark, source_dir))


def repeated_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predictions stored more than once (equal in all but _id)."""
    return rp.repeated_predictions(_log(spark, source_dir))


def class_share_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream versus held-out share of each predicted class."""
    return rp.class_share_drift(_log(spark, source_dir), _holdout(spark, source_dir))


def holdout_sentiment_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Positif / Neutre / Négatif counts of the stored held-out predictions."""
    return rp.sentiment_distribution(_holdout(spark, source_dir))


def holdout_sample_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total, correct and accuracy percentage of the stored held-out predictions."""
    return rp.sample_accuracy(_holdout(spark, source_dir))


def holdout_product_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored held-out predictions per product."""
    return rp.product_counts(_holdout(spark, source_dir))


def top_holdout_products(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The k products with most stored held-out predictions, ranked."""
    return rp.top_products(_holdout(spark, source_dir), k)


def misclassified_holdout_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored held-out predictions the model got wrong."""
    return rp.misclassified(_holdout(spark, source_dir))


def holdout_confusion_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per pair of true and predicted class name."""
    return rp.confusion_matrix(_holdout(spark, source_dir))


def holdout_class_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Precision, recall and F1 per class name."""
    return rp.class_metrics(_holdout(spark, source_dir))


def holdout_product_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accuracy of the stored held-out predictions per product."""
    return rp.product_accuracy(_holdout(spark, source_dir))


def holdout_accuracy_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accuracy per UTC review year; unknown time is its own row."""
    return rp.accuracy_by_year(_holdout(spark, source_dir))


def order_alignment_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether stored predictions and the replay set share ordinals and texts."""
    return rp.order_alignment(_holdout(spark, source_dir),
                              read_table(spark, source_dir, "replay_reviews"))


def metrics_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest run's model and accuracies as percentages."""
    return rp.metrics_summary(_runs(spark, source_dir))


def model_run_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every training run in order with the change from the previous run."""
    return rp.run_history(_runs(spark, source_dir))


def offline_dashboard_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Model accuracies, class counts, sample accuracy and top products in one row."""
    return rp.offline_report(_runs(spark, source_dir), _holdout(spark, source_dir))


def moderation_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Is the quarantine being worked off?  Messages in, settled and open per hour."""
    return rp.moderation_backlog(read_table(spark, source_dir, "quarantined_messages"),
                                 read_table(spark, source_dir, "quarantine_decisions"))
