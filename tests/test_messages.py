"""Message decoding, quarantine, encoding round trip and audits."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from revlens.operators import messages as msg

T0 = dt.datetime(2026, 3, 2, 8, 0, 0)


def _messages(spark, payloads):
    rows = [(None, p if p is None else p.encode("utf-8"), "t", 0, i, T0 + dt.timedelta(seconds=i), 0)
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, "
                                       "offset bigint, timestamp timestamp, timestampType int")


def test_decode_payload_kinds(spark):
    # Payloads made up for the test, including deliberately broken JSON.
    payloads = ['{"order":7,"text":"x","z":1}', '{"text":{"a":1}}', "{bad", "[]", "", "null",
                '{"order": "3", "text": "cut', '{"id":"1","score":"2","summary":"","text":"é ✓",'
                '"order":"1"}', '{"score": true, "order": null}']
    rows = {r["offset"]: r for r in msg.decode(_messages(spark, payloads)).collect()}
    assert (rows[0]["order"], rows[0]["text"]) == ("7", "x")
    assert rows[1]["order"] is None and json.loads(rows[1]["text"]) == {"a": 1}
    for i in (2, 3, 4, 5, 6):
        assert all(rows[i][f] is None for f in ("id", "score", "summary", "text", "order"))
    assert rows[7]["text"] == "é ✓" and rows[7]["score"] == "2"
    assert rows[8]["score"] == "true" and rows[8]["order"] is None


def test_numbers_keep_their_text(spark):
    # Made up: numbers of many forms, also inside strings, objects and arrays.
    numbers = ["1.50", "1e2", "-0.0", "12345678901234567890123", "0", "-7E+3"]
    payloads = [f'{{"id": {n}, "order":{n}, "text": "a: {n}, \\"{n}\\"", "score" : "{n}"}}' for n in numbers]
    payloads += ['{"text": {"a": 1.50, "b": ["2"]}, "summary": [1, "x"], "id": 1.0, "order": "[1]", "score": "{5"}',
                 '{"id": true, "order": null, "text": "", "x": 1.0}']
    rows = {r["offset"]: r for r in msg.decode(_messages(spark, payloads)).collect()}
    for k, n in enumerate(numbers):
        assert (rows[k].id, rows[k].order, rows[k].text, rows[k].score) == (n, n, f'a: {n}, "{n}"', n)
    odd = rows[len(numbers)]
    assert json.loads(odd.text) == {"a": 1.5, "b": ["2"]} and json.loads(odd.summary) == [1, "x"]
    assert (odd.id, odd.order, odd.score) == ("1.0", "[1]", "{5")
    assert tuple(rows[len(numbers) + 1])[2:] == ("true", None, None, "", None)


def test_malformed_quarantine(spark):
    # Deliberately broken payloads, made up for the test.
    payloads = ['{"a":1}', "{bad", "[]", "", "null", '{"x": "cut', '{"text": {"a": [1]}}']
    got = {r["offset"]: r["payload"] for r in msg.malformed(_messages(spark, payloads)).collect()}
    assert got == {1: "{bad", 2: "[]", 3: "", 4: "null", 5: '{"x": "cut'}


def test_publish_then_decode_round_trip(spark):
    replay = spark.createDataFrame(
        [(0, "good food", 2.0), (1, None, None), (2, "crème ✓ \"quoted\"", 0.0), (3, "", 1.0)],
        "order bigint, text string, label double")
    encoded = msg.encode_replay(replay)
    as_messages = encoded.select(F.lit(None).cast("binary").alias("key"),
                                 F.col("value").cast("binary").alias("value"),
                                 F.lit("t").alias("topic"), F.lit(0).alias("partition"),
                                 F.col("order").alias("offset"),
                                 F.current_timestamp().alias("timestamp"),
                                 F.lit(0).alias("timestampType"))
    decoded = {r["offset"]: r for r in msg.decode(as_messages).collect()}
    assert {k: (r["id"], r["order"], r["score"], r["summary"], r["text"]) for k, r in decoded.items()} == {
        0: ("0", "0", "2", "", "good food"), 1: ("1", "1", "0", "", ""),
        2: ("2", "2", "0", "", "crème ✓ \"quoted\""), 3: ("3", "3", "1", "", "")}
    for r in encoded.collect():
        assert set(json.loads(r["value"])) == {"id", "order", "score", "summary", "text"}


def test_prediction_records_and_feed_keep_nulls(spark):
    scored = spark.createDataFrame(
        [(" 12 ", "t" * 200, None, 2.0), ("n/a", None, "1", 0.0), (None, "x", "0", 1.0)],
        "order string, text string, score string, prediction double")
    recs = msg.prediction_records(scored).collect()
    assert [(r["order"], len(r["text"]), r["score"], r["predicted_sentiment"], r["sentiment_value"])
            for r in recs] == [(12, 150, None, "positif", 2), (0, 0, "1", "negatif", 0),
                               (0, 1, "0", "neutre", 1)]
    log = msg.prediction_records(scored).withColumn("_id", F.monotonically_increasing_id().cast("string"))
    values = [json.loads(r["value"]) for r in msg.prediction_json(log).collect()]
    assert values[0] == {"order": 12, "text": "t" * 150, "score": None,
                         "predicted_sentiment": "positif", "sentiment_value": 2}


def test_resent_rate_and_offset_audit(spark):
    payloads = ["a", "b", "a", "c", "a"]
    df = _messages(spark, payloads).withColumn(
        "offset", F.when(F.col("offset") == 4, F.lit(9)).otherwise(F.col("offset")))
    resent = msg.resent(df).collect()
    assert [(r["payload"], r["copies"]) for r in resent] == [("a", 3)]
    audit = msg.offset_audit(df).first()
    assert (audit["messages"], audit["min_offset"], audit["max_offset"], audit["gaps"]) == (5, 0, 9, 5)
    late = df.withColumn("timestamp", F.when(F.col("offset") == 0,
                                             F.lit(T0 + dt.timedelta(minutes=3))).otherwise(F.col("timestamp")))
    rate = {r["minute_start"]: r["messages"] for r in msg.rate_per_minute(late).collect()}
    assert rate == {T0: 4, T0 + dt.timedelta(minutes=3): 1}
