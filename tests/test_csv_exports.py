"""RFC 4180 parsing of export files, quarantine and per-file audit."""

from __future__ import annotations

import datetime as dt

from revlens.sources import csv_exports as cx

HEADER = "Id,ProductId,UserId,ProfileName,HelpfulnessNumerator,HelpfulnessDenominator,Score,Time,Summary,Text"


def _exports(spark, bodies):
    rows = [(i + 1, f"f{i}.csv", dt.datetime(2012, 1, 1 + i), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "export_id bigint, file_name string, received_at timestamp, body string")


def test_quoting_line_breaks_and_nulls(spark):
    # A made-up export file exercising quoting rules.
    body = (HEADER + "\n"
            '1,P1,U1,"Al ""Bo, Jr""",0,0,5,100,S,fine\n'
            '2,P2,U2,Cy,0,0,4,200,S,"said ""wow"", twice"\n'
            '3,P3,U3,Di,0,0,3,300,S,"two\nlines"\n'
            '4,P4,U4,Ed,0,0,2,400,"",\n'
            '5,P5,U5,Fo,0,0,1,500,S, keep spaces ')
    out = {r["Id"]: r for r in cx.landed(cx.parse_exports(_exports(spark, [body]))).collect()}
    assert out["1"]["ProfileName"] == 'Al "Bo, Jr"' and out["1"]["Score"] == "5"
    assert out["2"]["Text"] == 'said "wow", twice'
    assert out["3"]["Text"] == "two\nlines"
    assert out["4"]["Summary"] is None and out["4"]["Text"] is None
    assert out["5"]["Text"] == " keep spaces "


def test_bom_crlf_quoted_fields_and_header_order(spark):
    crlf = "\ufeff" + HEADER + "\r\n" + '"1","P1","U1","N","0","0","5","100","S","a\r\nb"\r\n'
    reordered = ("Text,Id,ProductId,UserId,ProfileName,HelpfulnessNumerator,"
                 "HelpfulnessDenominator,Score,Time,Summary\nhello,9,P9,U9,N,0,0,3,900,S\n")
    out = {r["Id"]: r for r in cx.landed(cx.parse_exports(_exports(spark, [crlf, reordered]))).collect()}
    assert out["1"]["Text"] == "a\r\nb" and out["1"]["export_id"] == 1
    assert out["9"]["Text"] == "hello" and out["9"]["Score"] == "3" and out["9"]["export_id"] == 2


def test_wrong_field_counts_are_quarantined_and_audited(spark):
    # Records with too few or too many fields, made up for the test.
    body = (HEADER + "\n1,P,U,N,0,0,5,1,S,T\n2,P,U,N,0,0,5,1,S\n3,P,U,N,0,0,5,1,S,T,extra\n"
            "4,P,U,N,0,0,5,1,S,T\n")
    header_only = HEADER + "\n"
    exports = _exports(spark, [body, header_only])
    parsed = cx.parse_exports(exports)
    assert sorted(r["Id"] for r in cx.landed(parsed).collect()) == ["1", "4"]
    bad = sorted((r["export_id"], r["record_no"], r["field_count"]) for r in cx.quarantined(parsed).collect())
    assert bad == [(1, 2, 9), (1, 3, 11)]
    audit = {r["export_id"]: (r["records"], r["rejected"]) for r in cx.load_audit(exports, parsed).collect()}
    assert audit == {1: (2, 2), 2: (0, 0)}


def test_repeated_records_stay_repeated(spark):
    body = HEADER + "\n1,P,U,N,0,0,5,1,S,T\n1,P,U,N,0,0,5,1,S,T"
    assert cx.landed(cx.parse_exports(_exports(spark, [body]))).count() == 2


def test_spark_csv_reader_modes(spark, scratch_dir):
    from revlens.operators.prepare import prepare
    from revlens.sources.csv_files import read_review_csv
    path = f"{scratch_dir}/reviews.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write('Id,ProductId,Time,Score,Text\n'
                '1,P,1,5,"Al ""Bo, Jr"" says fine"\n'
                '2,P,2,4,"said ""wow"", twice"\n'
                '3,P,3,3,"two\nlines"\n'
                '4,P,4,2,\n')
    rfc = {r["Id"]: r for r in read_review_csv(spark, path).collect()}
    assert rfc["1"]["Text"] == 'Al "Bo, Jr" says fine' and rfc["1"]["Score"] == "5"
    assert rfc["2"]["Text"] == 'said "wow", twice'
    assert rfc["3"]["Text"] == "two\nlines"
    assert rfc["4"]["Text"] is None and rfc["4"]["UserId"] is None
    legacy = read_review_csv(spark, path, rfc4180=False)
    legacy_rows = {r["Id"]: r for r in legacy.collect()}
    assert legacy_rows["3"]["Text"] == "two"
    assert legacy_rows["2"]["Text"] != 'said "wow", twice'
    assert prepare(read_review_csv(spark, path)).count() == 4


def test_landing_a_folder_of_files_matches_landing_the_table(spark, scratch_dir):
    import os
    from collections import Counter
    from revlens.plans import exports
    from revlens.sources.tables import read_table
    from tests.conftest import data_dir
    table = read_table(spark, data_dir("sf0.01"), "review_exports")
    folder = os.path.join(scratch_dir, "incoming")
    os.makedirs(folder)
    for r in table.collect():
        with open(os.path.join(folder, f"export-{r['export_id']}.csv"), "w",
                  encoding="utf-8", newline="") as f:
            f.write(r["body"])
    from_files = exports.land_export_folder(spark, folder, os.path.join(scratch_dir, "out"))
    from_table = cx.landed(cx.parse_exports(table))
    strip = [c for c in from_table.columns if c != "export_id"]
    assert Counter(tuple(r) for r in from_files.select(strip).collect()) == \
        Counter(tuple(r) for r in from_table.select(strip).collect())
    assert from_files.select("export_id").distinct().count() == table.count()
