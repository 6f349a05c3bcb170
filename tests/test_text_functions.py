"""Column expressions: cleaning, labels, integer parsing, formats."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from revlens.functions import text as tx
from revlens.operators import features as fe

# Python's \s on str is the white-space set the cleaning rule keeps.
PY_RULE = re.compile(r"[^a-z\s]")


def py_clean(s):
    return "" if s is None else PY_RULE.sub("", s.lower())


# Inputs made up for the test, with the cleaned text, tokens and filtered
# tokens each must give.
CLEAN_CASES = [
    (None, "", [""], [""]),
    ("12345", "", [""], [""]),
    ("!! ??", " ", [], []),
    ("Not good!", "not good", ["not", "good"], ["good"]),
    ("I don't like it", "i dont like it", ["i", "dont", "like", "it"], ["dont", "like"]),
    ("5 stars - tasty", " stars  tasty", ["", "stars", "", "tasty"], ["", "stars", "", "tasty"]),
    ("Great.<br />Buy", "greatbr buy", ["greatbr", "buy"], ["greatbr", "buy"]),
    ("Crème brûlée", "crme brle", ["crme", "brle"], ["crme", "brle"]),
    ("a\xa0b", "a\xa0b", ["a\xa0b"], ["a\xa0b"]),
    ("good\nfood  ", "good\nfood  ", ["good", "food"], ["good", "food"]),
    ("Crème.<br />OK", "crmebr ok", ["crmebr", "ok"], ["crmebr", "ok"]),
]


def test_clean_tokenize_and_stop_words(spark):
    rows = [(i, c[0]) for i, c in enumerate(CLEAN_CASES)]
    df = spark.createDataFrame(rows, "i int, text string")
    cleaned = df.select("i", tx.clean_text("text").alias("clean_text"))
    out = {r["i"]: r for r in fe.tokenize(cleaned).collect()}
    for i, (_, clean, words, filtered) in enumerate(CLEAN_CASES):
        assert out[i]["clean_text"] == clean
        assert out[i]["words"] == words
        assert out[i]["filtered"] == filtered


def test_clean_matches_python_white_space_set(spark):
    # Every code point Python's \s accepts must survive; nothing else but a-z.
    spaces = "".join(chr(c) for c in range(0x3001) if chr(c).isspace()) + "  "
    sample = "Ab" + spaces + "ß€9_x"
    got = spark.createDataFrame([(sample,)], "t string").select(
        tx.clean_text("t").alias("c")).first()["c"]
    assert got == py_clean(sample)


@settings(max_examples=40, deadline=None)
@given(st.text(alphabet=st.characters(max_codepoint=0x3100), max_size=40))
def test_clean_is_idempotent_and_python_compatible(spark, s):
    df = spark.createDataFrame([(s,)], "t string")
    once = df.select(tx.clean_text("t").alias("c"))
    row = once.select("c", tx.clean_text("c").alias("cc")).first()
    assert row["c"] == row["cc"]
    assert re.fullmatch(r"[a-z\s]*", row["c"])
    assert row["c"] == py_clean(s)


def test_ascii_case_does_not_matter(spark):
    df = spark.createDataFrame([("Hello WORLD",), ("hello world",)], "t string")
    got = {r["c"] for r in df.select(tx.clean_text("t").alias("c")).collect()}
    assert got == {"hello world"}


def test_score_rules(spark):
    scores = ["1", "2", "3", "4", "5", "0", "6", "5.0", " 5", "4 ", "", "n/a", "five", None]
    df = spark.createDataFrame([(s,) for s in scores], "s string")
    out = df.select("s", tx.valid_score("s").alias("v"),
                    F.when(tx.valid_score("s"), tx.star_label("s")).alias("l")).collect()
    got = {r["s"]: (r["v"], r["l"]) for r in out}
    assert got["1"] == (True, 0.0) and got["2"] == (True, 0.0)
    assert got["3"] == (True, 1.0)
    assert got["4"] == (True, 2.0) and got["5"] == (True, 2.0)
    for bad in ["0", "6", "5.0", " 5", "4 ", "", "n/a", "five", None]:
        assert got[bad] == (False, None)


def test_binary_label_compares_strings(spark):
    cases = {"2": 0.0, "3": 0.0, "4": 2.0, "10": 0.0, "30": 2.0, "x": 2.0, None: 0.0}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: r["f"] for r in df.select("s", tx.binary_label("s").alias("f")).collect()}
    assert got == cases


def test_int_or_zero(spark):
    cases = {"7": 7, " 42 ": 42, "-3": -3, "+5": 5, "": 0, None: 0, "n/a": 0, "1.5": 0,
             "9223372036854775807": 9223372036854775807, "9223372036854775808": 0,
             "1300000000000": 1300000000000, "\t42\n": 42, "\u00a0-7 ": -7, "4 2": 0,
             "007": 7}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: r["n"] for r in df.select("s", tx.int_or_zero("s").alias("n")).collect()}
    assert got == cases


def test_class_names_and_codes(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (2.0,), (3.0,), (None,)], "c double")
    out = df.select("c", tx.class_name("c").alias("n"), tx.code_to_string("c").alias("s"))
    got = {r["c"]: (r["n"], r["s"]) for r in out.collect()}
    assert got == {0.0: ("negatif", "0"), 1.0: ("neutre", "1"), 2.0: ("positif", "2"),
                   3.0: ("unknown", "3"), None: ("unknown", "0")}


@pytest.mark.parametrize("value,expected", [
    (0.8541, "85.41%"), (0.9, "90.00%"), (1.0, "100.00%"), (0.0, "0.00%"),
    (0.00125, "0.13%"), (0.0312, "3.12%"), (None, None)])
def test_format_percent(spark, value, expected):
    df = spark.createDataFrame([(value,)], "v double")
    assert df.select(tx.format_percent("v").alias("p")).first()["p"] == expected


def test_sentiment_badge(spark):
    df = spark.createDataFrame([("positif",), ("neutre",), ("negatif",), ("unknown",)], "n string")
    got = [r["b"] for r in df.select(tx.sentiment_badge("n").alias("b")).collect()]
    assert got == ["\U0001F60A positif", "\U0001F610 neutre", "\U0001F620 negatif",
                   "\U0001F620 unknown"]


def test_text_prefix_counts_code_points(spark):
    df = spark.createDataFrame([("é" * 120 + "\U0001F60A",), (None,)], "t string")
    got = [r["p"] for r in df.select(tx.text_prefix("t", 100).alias("p")).collect()]
    assert got == ["é" * 100, ""]
