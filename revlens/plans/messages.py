"""Batch jobs over the landed review topic and the replay table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import messages as msg
from revlens.plans.workspace import run_dir
from revlens.session import assert_replaceable
from revlens.sources.tables import read_table, replace_table


def _messages(spark, d):
    return read_table(spark, d, "review_messages")


def decode_review_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every message of the topic decoded into five string fields."""
    return msg.decode(_messages(spark, source_dir))


def malformed_messages(spark: SparkSession, source_dir: str,
                       output_path: str | None = None) -> DataFrame:
    """Write and return the quarantine of payloads that are not JSON objects."""
    path = output_path or run_dir(spark, "malformed_messages")
    replace_table(msg.malformed(_messages(spark, source_dir)), path)
    return spark.read.parquet(path)


def message_binary_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """The scorer's legacy star flag of each message's score field."""
    return msg.binary_flags(decode_review_messages(spark, source_dir))


def resent_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payloads delivered more than once."""
    return msg.resent(_messages(spark, source_dir))


def message_offset_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per topic partition: count, offset range, gaps and time span."""
    return msg.offset_audit(_messages(spark, source_dir))


def publish_replay_messages(spark: SparkSession, source_dir: str,
                            destination: str | None = None,
                            fmt: str = "text", options: dict | None = None) -> DataFrame:
    """Publish every replay row as a JSON message in ``order`` sequence.

    ``fmt="text"`` writes a folder of JSON lines sorted by order (a range
    partitioned global sort); ``fmt="kafka"`` sends ``value`` to the topic
    named in ``options``.  Returns the published (order, value) rows.
    """
    encoded = msg.encode_replay(read_table(spark, source_dir, "replay_reviews"))
    path = destination or run_dir(spark, "published_messages")
    ordered = encoded.orderBy("order")
    if fmt == "kafka":
        ordered.select(F.col("order").cast("string").alias("key"), "value") \
            .write.format("kafka").options(**(options or {})).save()
        return encoded
    assert_replaceable(spark, path, "_SUCCESS")
    ordered.select("value").write.mode("overwrite").text(path)
    return encoded
