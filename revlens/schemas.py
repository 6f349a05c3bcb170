"""Schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

REVIEW_COLUMNS = ("Id", "ProductId", "UserId", "ProfileName",
                  "HelpfulnessNumerator", "HelpfulnessDenominator", "Score",
                  "Time", "Summary", "Text")

# Landed review export: every column a string, as written in the CSV.
REVIEWS = T.StructType([T.StructField(c, T.StringType()) for c in REVIEW_COLUMNS])

PREPARED = T.StructType([
    T.StructField("Id", T.StringType()),
    T.StructField("clean_text", T.StringType()),
    T.StructField("label", T.DoubleType()),
    T.StructField("ProductId", T.StringType()),
    T.StructField("Time", T.StringType()),
])

REVIEW_EXPORTS = T.StructType([
    T.StructField("export_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

# A message topic as a broker delivers it (the Kafka source's columns).
MESSAGES = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# The JSON payload of one review message; every field a nullable string.
MESSAGE_PAYLOAD = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("score", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("order", T.StringType()),
])

REPLAY_REVIEWS = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("order", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("label", T.DoubleType()),
    T.StructField("ProductId", T.StringType()),
    T.StructField("Time", T.StringType()),
])

HOLDOUT_PREDICTIONS = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("order", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("true_label", T.StringType()),
    T.StructField("predicted_label", T.StringType()),
    T.StructField("correct", T.BooleanType()),
    T.StructField("ProductId", T.StringType()),
    T.StructField("timestamp", T.LongType()),
])

PREDICTION_LOG = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("order", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("score", T.StringType()),
    T.StructField("predicted_sentiment", T.StringType()),
    T.StructField("sentiment_value", T.IntegerType()),
])

MODEL_RUNS = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("val_accuracy", T.DoubleType()),
    T.StructField("test_accuracy", T.DoubleType()),
    T.StructField("train_size", T.LongType()),
    T.StructField("val_size", T.LongType()),
    T.StructField("test_size", T.LongType()),
])

TABLE_SCHEMAS = {
    "reviews": REVIEWS,
    "review_exports": REVIEW_EXPORTS,
    "review_messages": MESSAGES,
    "replay_reviews": REPLAY_REVIEWS,
    "holdout_predictions": HOLDOUT_PREDICTIONS,
    "prediction_log": PREDICTION_LOG,
    "model_runs": MODEL_RUNS,
}
