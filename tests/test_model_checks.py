"""Jobs that check labels, features and the stream against the classifier."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from revlens.operators import features as fe
from revlens.operators import prepare as prep
from revlens.operators import split as sp
from revlens.plans import features, streams, training
from revlens.plans.exports import exports_table
from revlens.sources import csv_exports as cx
from revlens.sources.tables import read_table
from tests.conftest import data_dir


def test_suspect_ratings_follow_from_the_returned_rows(spark, scratch_dir):
    source, table = data_dir("sf0.001"), f"{scratch_dir}/suspects"
    rows = training.suspect_star_ratings(spark, source, output_path=table).collect()
    texts = {r.Id: r.clean_text for r in prep.prepare(read_table(spark, source, "reviews")).collect()}
    names = ("p_negatif", "p_neutre", "p_positif")
    mean = [sum(r[c] for r in rows if r.label == k) / sum(r.label == k for r in rows) for k, c in enumerate(names)]
    for r in rows:
        assert r.fold == int(hashlib.md5(texts[r.Id].encode()).hexdigest()[:8], 16) % 5
        p = r[names[int(r.prediction)]]
        assert r.suspect == (r.prediction != r.label and p >= mean[int(r.prediction)]) or abs(p - mean[int(r.prediction)]) < 1e-9
    assert spark.read.parquet(table).count() == sum(r.suspect for r in rows)


def test_replayed_stream_agrees_with_batch(spark, scratch_dir):
    source = data_dir("sf0.001")
    for _ in range(2):  # a second run counts only its own messages
        row = streams.train_and_replay_run(spark, source, f"{scratch_dir}/model", f"{scratch_dir}/out",
                                           f"{scratch_dir}/topic").first()
        assert row.published == row.scored == row.test_size > 0
        assert row.disagreements == 0 and row.test_accuracy == row.stream_accuracy


def test_stored_frequencies_equal_a_full_recount(spark, scratch_dir, monkeypatch):
    exports = exports_table(spark, data_dir("sf0.01"))
    ids = [r[0] for r in exports.select("export_id").orderBy("export_id").limit(3).collect()]
    parsed = []
    parse = cx.parse_exports
    monkeypatch.setattr(cx, "parse_exports", lambda rows: parsed.append(rows.count()) or parse(rows))
    for k in range(3):
        exports.where(F.col("export_id") == ids[k]).write.mode("append").parquet(f"{scratch_dir}/review_exports.parquet")
        got = features.export_idf_weights(spark, scratch_dir, f"{scratch_dir}/counts").collect()
        landed = cx.landed(parse(exports.where(F.col("export_id").isin(ids[:k + 1]))))
        want = fe.idf_weights(sp.tag_split(prep.prepare(landed)).where("split = 'train'")).collect()
        assert {r.bucket: r.doc_freq for r in got} == {r.bucket: r.doc_freq for r in want}
        assert {r.bucket: r.idf for r in got} == pytest.approx({r.bucket: r.idf for r in want})
    assert parsed == [1, 1, 1]
