"""Files shared between tasks give the records of the parser that reads them whole."""

from __future__ import annotations

import csv
import io
import os
import random
from collections import Counter

import pytest

from revlens.plans.exports import land_export_folder
from revlens.sources import csv_exports as cx
from revlens.sources.csv_splits import ends_inside, parse_folder


def test_quotes_open_after_a_line_as_the_parser_sees_them():
    rng = random.Random(2)
    for _ in range(20_000):
        line = "".join(rng.choice('"",a ') for _ in range(rng.randrange(9)))
        for inside in (False, True):
            text = ('"' if inside else "") + line + "\n"
            # One more line joins the last record only where quotes are open.
            found = list(csv.reader(io.StringIO(text + "x\n", newline="")))
            assert ends_inside(line + "\n", inside) == (found[-1] != ["x"]), (line, inside)


def made_up_file(rng, records, end="\n"):
    """A file with quoted line breaks, doubled quotes, stray quotes and odd records."""
    fields = ['"a,b"', '"say ""hi"""', f'"two{end}lines"', f'"{end}{end}"', '5" pipe', "", '""', "é",
              f'"x, ""y""{end}1,2,3"', '"cut"off', "plain words", '"' + f"long {end}" * 40 + '"']
    lines = ["Id,Text,Score,Other"]
    for k in range(records):
        lines.append(",".join([str(k), *(rng.choice(fields) for _ in range(rng.choice([3, 3, 3, 3, 2, 4])))]))
        if rng.random() < 0.1:
            lines.append("")
    return end.join(lines)


@pytest.mark.parametrize("range_bytes", [700, 4000, 1 << 20])
def test_byte_ranges_give_the_same_records_as_whole_files(spark, scratch_dir, range_bytes):
    rng = random.Random(range_bytes)
    bodies = [made_up_file(rng, 100), cx.BOM + made_up_file(rng, 40, "\r\n"), made_up_file(rng, 0), "", "\nId\n1",
              "Id,Text\n1,x\n2,\"never closed\n3,y", "Text,Id\nplain,7\n" * 60]
    folder = os.path.join(scratch_dir, "in")
    os.makedirs(folder)
    for k, body in enumerate(bodies):
        with open(f"{folder}/{k}.csv", "w", encoding="utf-8", newline="") as f:
            f.write(body)
    before = {c: spark.conf.get(c) for c in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", range_bytes)
        spark.conf.set("spark.sql.files.openCostInBytes", 10)
        parsed = parse_folder(spark, folder, f"{scratch_dir}/out")
        shared = [tuple(r) for r in parsed.drop("export_id").collect()]
        landed = land_export_folder(spark, folder, f"{scratch_dir}/landed").count()
        ranges = spark.read.parquet(f"{scratch_dir}/out/ranges").where("start > 0").count()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    exports = spark.createDataFrame(list(enumerate(bodies)), "export_id bigint, body string")
    whole = [tuple(r) for r in cx.parse_exports(exports).drop("export_id").collect()]
    key = lambda row: tuple(tuple(v) if isinstance(v, list) else v for v in row)
    assert Counter(map(key, shared)) == Counter(map(key, whole))
    assert landed == cx.landed(cx.parse_exports(exports)).count()
    assert ranges > 10 or range_bytes > 700


def test_an_empty_folder_has_no_records(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/in")
    assert parse_folder(spark, f"{scratch_dir}/in", f"{scratch_dir}/out").count() == 0
