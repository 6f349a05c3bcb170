"""Raw CSV review export files -> landed all-string review rows.

A file is RFC 4180 CSV: a header naming the review columns (a leading
byte-order mark is not part of it), LF or CRLF line ends, quoted fields
that may hold commas, doubled quotes and line breaks.  Each file is parsed
on its own, so fields bind to columns by that file's header.  Records
whose field count differs from the header's go to a quarantine with their
file id and record number.

Here a file is one value of a table, so the unit of work is one file: bodies are
parsed with Python's ``csv`` module inside ``mapInPandas`` (Arrow batches, bounded
in bytes by ``spark.sql.execution.arrow.maxBytesPerBatch``), next to the data and
without a shuffle.  ``csv_splits`` reads folders and shares large files between
tasks.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.schemas import REVIEW_COLUMNS

# The parser runs in Python workers; ship this module's code with the task
# so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BOM = "\ufeff"

PARSED_DDL = ("export_id bigint, record_no bigint, field_count int, "
              + ", ".join(f"{c} string" for c in REVIEW_COLUMNS) + ", raw_fields array<string>")
LANDED_COLUMNS = ["export_id", *REVIEW_COLUMNS]


def parse_body(body: str | None) -> Iterator[dict]:
    """Each data record with its number, bound by the header.  Blank lines are not records."""
    reader = csv.reader(io.StringIO((body or "").removeprefix(BOM), newline=""), strict=False)
    header = next(reader, None)
    if header:
        for number, fields in enumerate((fields for fields in reader if fields), 1):
            yield {"record_no": number, **bind(fields, header)}


def bind(fields: list[str], header: list[str]) -> dict:
    """A record's columns by the names in ``header``, or its fields as they are if
    their number differs."""
    if len(fields) != len(header):
        return {"field_count": len(fields), "raw_fields": fields}
    values = dict(zip(header, fields))
    return {"field_count": len(fields), **{c: values.get(c) or None for c in REVIEW_COLUMNS}}


def allow_long_fields() -> None:
    """Let the parser take fields up to Spark's own limit for a value."""
    csv.field_size_limit(min(sys.maxsize, 2**31 - 1))


#: Records per frame that a task hands on, so a large file needs no more memory.
FRAME_RECORDS = 10_000
PARSED_COLUMNS = ["export_id", "record_no", "field_count", *REVIEW_COLUMNS, "raw_fields"]


def frame(rows: list[dict], columns: list[str]) -> pd.DataFrame:
    """The rows as a frame in which missing values are nulls, in lists' columns too."""
    return pd.DataFrame([[row.get(c) for c in columns] for row in rows], columns=columns, dtype=object)


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    allow_long_fields()
    for pdf in batches:
        rows = []
        for export_id, body in zip(pdf["export_id"], pdf["body"]):
            for record in parse_body(body):
                rows.append({"export_id": export_id, **record})
                if len(rows) == FRAME_RECORDS:
                    yield frame(rows, PARSED_COLUMNS)
                    rows = []
        yield frame(rows, PARSED_COLUMNS)


def parse_exports(exports: DataFrame) -> DataFrame:
    """Every data record of every file, with ``field_count`` and ``raw_fields``.

    Landed records have ``raw_fields`` null; quarantined ones carry their
    fields as parsed and null review columns.
    """
    bodies = exports.select(F.col("export_id").cast("bigint"),
                            F.col("body").cast("string"))
    return bodies.mapInPandas(_parse_batches, PARSED_DDL)


def landed(parsed: DataFrame) -> DataFrame:
    """Records with the header's field count, as all-string review rows."""
    return parsed.where(F.col("raw_fields").isNull()).select(*LANDED_COLUMNS)


def quarantined(parsed: DataFrame) -> DataFrame:
    """Records with a wrong field count: file id, record number, fields."""
    return (parsed.where(F.col("raw_fields").isNotNull())
            .select("export_id", "record_no", "field_count", "raw_fields"))


def load_audit(exports: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per file: landed and quarantined record counts, every file included."""
    counts = (parsed.groupBy("export_id")
              .agg(F.count_if(F.col("raw_fields").isNull()).alias("records"),
                   F.count_if(F.col("raw_fields").isNotNull()).alias("rejected")))
    return (exports.select("export_id", "file_name", "received_at")
            .join(counts, "export_id", "left")
            .select("export_id", "file_name", "received_at",
                    F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
                    F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected")))
