"""Streaming sources: a broker topic or a folder of landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from revlens.schemas import MESSAGES
from revlens.sources.tables import stream_glob


#: A micro-batch takes about so many bytes of files, unless the caller sets a number
#: of files, so that a long backlog is worked off in several batches.
BATCH_BYTES = 1 << 30


def _bounded(reader, max_files_per_trigger: int | None):
    if max_files_per_trigger:
        return reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.option("maxBytesPerTrigger", str(BATCH_BYTES))


def file_stream(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of the files under ``path`` (a folder or a single file) as a stream.

    Files are picked up as they appear; the checkpoint records which files
    are done, so a restart neither repeats nor skips a file.
    """
    reader = _bounded(spark.readStream.schema(schema).format(fmt), max_files_per_trigger)
    return reader.load(stream_glob(path))


def message_stream(spark: SparkSession, path: str | None = None, fmt: str = "parquet",
                   options: dict[str, str] | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The review topic from the earliest offset.

    ``fmt="kafka"`` subscribes through the Kafka source (``options`` hold
    ``kafka.bootstrap.servers`` and ``subscribe``; ``maxOffsetsPerTrigger``
    bounds a micro-batch).  ``fmt="parquet"`` reads landed topic files with
    the same columns; ``fmt="text"`` reads JSON lines into ``value``.
    """
    if fmt == "kafka":
        opts = {"startingOffsets": "earliest", "failOnDataLoss": "true", **(options or {})}
        return spark.readStream.format("kafka").options(**opts).load()
    if fmt == "text":
        return _bounded(spark.readStream.format("text"), max_files_per_trigger).load(path)
    return file_stream(spark, path, MESSAGES, fmt, max_files_per_trigger)
