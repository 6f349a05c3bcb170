"""Folders of CSV export files, with large files shared between tasks.

Spark cuts a large file into byte ranges, and a range may begin inside a quoted
field.  Whether it does depends on everything before it.  So a first pass notes for
each range whether it ends inside quotes, both for a start inside and for one
outside.  These small maps compose along the file and give every range its true
start and the number of its first record.  The second pass parses each range on its
own; only records that cross into another range are put together after a shuffle.

Records are the same as those of ``csv_exports``, whose format notes hold here too.
A file's header has to end in its first range.  Where a file ends inside quotes, a
last line break in it is not part of the field.
"""

from __future__ import annotations

import csv
import re
import sys
from collections.abc import Iterable, Iterator
from itertools import groupby

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.sources.csv_exports import (BOM, FRAME_RECORDS, PARSED_COLUMNS, PARSED_DDL, allow_long_fields, bind,
                                         frame)
from revlens.sources.tables import replace_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

RANGE = ["export_id", "start", "length"]
RANGE_DDL = "export_id bigint, start bigint, length bigint"
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+'
#: A line that begins a record and ends inside quotes.
_LEFT_OPEN = re.compile(rf'(?:(?:{_QUOTED}"[^,]*+|[^",][^,]*+)?+,)*+{_QUOTED}\Z')


def ends_inside(line: str, inside: bool) -> bool:
    """Whether quotes are open after ``line``, given whether they were before it."""
    if '"' not in line:
        return inside
    return _LEFT_OPEN.match('"' + line if inside else line) is not None


def read_lines(spark: SparkSession, input_dir: str, pattern: str = "*.csv") -> DataFrame:
    """Lines of the files under ``input_dir`` with the byte range that each is in.

    The file id is a 64-bit hash of the path, so it is stable across runs.
    """
    about = F.col("_metadata")
    return (spark.read.option("lineSep", "\n").option("pathGlobFilter", pattern)
            .option("recursiveFileLookup", "true").text(input_dir)
            .select(F.xxhash64(about["file_path"]).alias("export_id"), about["file_block_start"].alias("start"),
                    about["file_block_length"].alias("length"), about["file_size"].alias("size"), "value"))


def _ranges(batches: Iterable[pd.DataFrame], others: list[str]) -> Iterator[tuple[tuple, tuple, Iterator[str]]]:
    """Each range of a task: its key, its other columns and its lines."""

    def lines(rows: Iterable[tuple], first: bool) -> Iterator[str]:
        for *_, value in rows:
            line = (value.removeprefix(BOM) if first else value) + "\n"
            first = False
            # A carriage return on its own ends a line as well.
            yield from re.split(r"(?<=\r)(?!\n)", line) if "\r" in line else (line,)

    rows = (row for pdf in batches for row in zip(*(pdf[c] for c in [*RANGE, *others, "value"])))
    for key, group in groupby(rows, key=lambda row: row[:len(RANGE)]):
        first = next(group)
        yield key, first[len(RANGE):-1], lines((row for part in ([first], group) for row in part), key[1] == 0)


def _map_quotes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per range and for both starts: whether it ends inside quotes, and its records."""
    allow_long_fields()
    for key, _, lines in _ranges(batches, []):
        inside, records, begun, header = [False, True], [0, 0], [], None
        for line in lines:
            for k in (0, 1):
                records[k] += not inside[k] and line.strip("\r\n") != ""
            inside = [ends_inside(line, k) for k in inside]
            if key[1] == 0 and header is None:
                begun.append(line)
                if not inside[0]:
                    header = next(csv.reader(begun))
        yield pd.DataFrame([(*key, *inside, *records, header)],
                           columns=[*RANGE, "from_outside", "from_inside", "records_outside", "records_inside", "header"])


def range_starts(lines: DataFrame) -> DataFrame:
    """For the ranges of files that have several: whether they begin ``inside``
    quotes, the records ``before`` them, and the file's ``header``."""
    maps = lines.where("length < size").select(*RANGE, "value").mapInPandas(
        _map_quotes, f"{RANGE_DDL}, from_outside boolean, from_inside boolean, records_outside bigint, "
                     "records_inside bigint, header array<string>")
    upto = Window.partitionBy("export_id").orderBy("start")
    before = upto.rowsBetween(Window.unboundedPreceding, -1)
    # A range forgets its start, keeps it or turns it round.  The state before a range is
    # that after the last one that forgot, turned round as often as happened since.
    turns = F.sum((F.col("from_outside") & ~F.col("from_inside")).cast("int"))
    forgot = F.when(F.col("from_outside") == F.col("from_inside"), F.struct("from_outside", "turns"))
    last = F.last(forgot, ignorenulls=True).over(before)
    since = F.coalesce(turns.over(before), F.lit(0)) - F.coalesce(last["turns"], F.lit(0))
    return (maps.withColumn("turns", turns.over(upto))
            .withColumn("inside", F.coalesce(last["from_outside"], F.lit(False)) != (since % 2 == 1))
            .withColumn("records", F.when(F.col("inside"), F.col("records_inside")).otherwise(F.col("records_outside")))
            .select(*RANGE, "inside", F.coalesce(F.sum("records").over(before), F.lit(0)).alias("before"),
                    F.first("header").over(upto).alias("header")))


def _parse_ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Whole records as ``csv_exports`` gives them, and the pieces of others, which
    have the header in ``raw_fields``."""
    allow_long_fields()
    columns = [*PARSED_COLUMNS, "start", "piece"]
    rows: list[dict] = []
    for (export_id, start, _), (inside, number, header), lines in _ranges(batches, ["inside", "before", "header"]):
        if start and header is None:
            raise ValueError(f"The header of file {export_id} doesn't end in the file's first range")
        number = int(number) if start else 0
        header = list(header) if start else None
        held: list[str] = []
        if start and inside:
            for line in lines:
                held.append(line)
                inside = ends_inside(line, inside)
                if not inside:
                    break
            rows.append({"export_id": export_id, "record_no": number - 1, "raw_fields": header, "start": start,
                         "piece": "".join(held)})
            held.clear()
        ended = False

        def feed() -> Iterator[str]:
            nonlocal ended
            for line in lines:
                held.append(line)
                yield line
            ended = True

        for fields in csv.reader(feed()):
            if header is None:
                header = fields
            if not header:
                break  # as a file whose first line is blank has no columns
            if ended:  # the parser asked for more lines: the record goes on in the next range
                rows.append({"export_id": export_id, "record_no": number, "raw_fields": header, "start": start,
                             "piece": "".join(held)})
            elif fields and number:
                rows.append({"export_id": export_id, "record_no": number, **bind(fields, header)})
            number += bool(fields)
            held.clear()
            if len(rows) >= FRAME_RECORDS:
                yield frame(rows, columns)
                rows = []
        for _ in lines:
            pass
    yield frame(rows, columns)


def _parse_joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    allow_long_fields()
    for pdf in batches:
        rows = []
        for export_id, number, text, header in zip(*(pdf[c] for c in ("export_id", "record_no", "text", "header"))):
            # Line ends are kept; the last one only ends the record.
            fields = next(csv.reader(re.split(r"(?<=\n)(?!\Z)", text.removesuffix("\n"))))
            rows.append({"export_id": export_id, "record_no": number, **bind(fields, list(header))})
        yield frame(rows, PARSED_COLUMNS)


def parse_folder(spark: SparkSession, input_dir: str, work_dir: str) -> DataFrame:
    """Every data record of the files under ``input_dir``, like ``parse_exports``.

    The starts of ranges and the records are stored under ``work_dir``.
    """
    lines = read_lines(spark, input_dir)
    replace_table(range_starts(lines), f"{work_dir}/ranges")
    starts = spark.read.parquet(f"{work_dir}/ranges")
    # One row for each full byte range before it, so a tiny share of the data.
    later = F.broadcast(starts.where("start > 0"))
    parsed = lines.drop("size").join(later, RANGE, "left").mapInPandas(
        _parse_ranges, f"{PARSED_DDL}, start bigint, piece string")
    replace_table(parsed, f"{work_dir}/parsed")
    parsed = spark.read.parquet(f"{work_dir}/parsed")
    pieces = F.array_sort(F.collect_list(F.struct("start", "piece")))
    joined = (parsed.where("piece is not null").groupBy("export_id", "record_no")
              .agg(F.array_join(pieces["piece"], "").alias("text"), F.first("raw_fields").alias("header"))
              .where("record_no > 0").mapInPandas(_parse_joined, PARSED_DDL))
    return parsed.where("piece is null").select(*PARSED_COLUMNS).unionByName(joined)
