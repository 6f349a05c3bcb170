"""Report edge cases: empty tables, ties, ordering and badges."""

from __future__ import annotations

import random

from revlens.operators import reports as rp
from revlens.schemas import HOLDOUT_PREDICTIONS, MODEL_RUNS, PREDICTION_LOG


def _log(spark, rows):
    return spark.createDataFrame(rows, PREDICTION_LOG)


def _holdout(spark, rows):
    return spark.createDataFrame(rows, HOLDOUT_PREDICTIONS)


def test_totals_count_unknown_only_in_total(spark):
    log = _log(spark, [("1", 1, "a", "2", "positif", 2), ("2", 2, "b", "2", "positif", 2),
                       ("3", 3, "c", None, "unknown", 3)])
    assert tuple(rp.sentiment_totals(log).first()) == (3, 2, 0, 0)
    assert tuple(rp.sentiment_totals(log.limit(0)).first()) == (0, 0, 0, 0)


def test_recent_series_takes_highest_ordinals(spark):
    orders = list(range(150))
    random.Random(7).shuffle(orders)
    log = _log(spark, [(str(o), o, "t", "2", "positif", o % 3) for o in orders])
    got = [r["order"] for r in rp.recent_series(log, 100).collect()]
    assert got == list(range(50, 150))


def test_latest_reviews_preview_and_badge(spark):
    log = _log(spark, [("a", 5, "ok", "1", "unknown", 3), ("b", 5, "x" * 90, "2", "positif", 2),
                       ("c", 4, "", "0", "negatif", 0)])
    got = [tuple(r) for r in rp.latest_reviews(log, 10).collect()]
    assert got == [(5, "\U0001F60A positif", "x" * 80 + "..."),
                   (5, "\U0001F620 unknown", "ok..."),
                   (4, "\U0001F620 negatif", "...")]


def test_offline_reports_on_empty_tables(spark):
    empty = _holdout(spark, [])
    runs = spark.createDataFrame([], MODEL_RUNS)
    assert rp.sentiment_distribution(empty).count() == 0
    assert rp.sample_accuracy(empty).count() == 0
    assert rp.top_products(empty).count() == 0
    assert rp.metrics_summary(runs).count() == 0
    row = rp.offline_report(runs, empty).first()
    assert row["model"] is None and row["total"] == 0 and row["accuracy_pct"] is None
    assert row["top_products"] == []
    drift = {r["class"]: r for r in rp.class_share_drift(_log(spark, []), empty).collect()}
    assert set(drift) == {"negatif", "neutre", "positif"}
    assert all(r["stream_share"] is None and r["difference"] is None for r in drift.values())


def test_top_products_tie_break_and_distribution_zeros(spark):
    rows = [(str(i), i, "t", "positif", "positif", True, p, 0)
            for i, p in enumerate(["B", "A", "C", "A", "B", "D"])]
    holdout = _holdout(spark, rows)
    top = [tuple(r) for r in rp.top_products(holdout, 3).collect()]
    assert top == [(1, "A", 2), (2, "B", 2), (3, "C", 1)]
    dist = {r["Sentiment"]: r["Count"] for r in rp.sentiment_distribution(holdout).collect()}
    assert dist == {"Positif": 6, "Neutre": 0, "Négatif": 0}


def test_class_metrics_null_on_zero_denominator(spark):
    holdout = _holdout(spark, [("1", 1, "t", "neutre", "positif", False, "P", 0),
                               ("2", 2, "t", "positif", "positif", True, "P", 0)])
    got = {r["class"]: r for r in rp.class_metrics(holdout).collect()}
    assert got["neutre"]["precision"] is None and got["neutre"]["recall"] == 0.0
    assert got["neutre"]["f1"] is None
    assert got["positif"]["precision"] == 0.5 and got["positif"]["recall"] == 1.0


def test_accuracy_by_year_unknown_time_is_null_year(spark):
    holdout = _holdout(spark, [("1", 1, "t", "neutre", "neutre", True, "P", 0),
                               ("2", 2, "t", "neutre", "neutre", True, "P", 1136073600),
                               ("3", 3, "t", "neutre", "positif", False, "P", 1167609599)])
    got = {r["year"]: (r["rows"], r["correct"]) for r in rp.accuracy_by_year(holdout).collect()}
    assert got == {None: (1, 1), 2006: (2, 1)}


def test_run_history_changes(spark):
    runs = spark.createDataFrame([("b", "LR", 0.9, None, 10, 1, 1), ("a", "LR", 0.8, 0.7, 10, 1, 1),
                                  ("c", "LR", 0.85, 0.75, 10, 1, 1)], MODEL_RUNS)
    got = [(r["run"], r["_id"], r["val_change"], r["test_change"])
           for r in rp.run_history(runs).orderBy("run").collect()]
    assert got[0] == (1, "a", None, None)
    assert got[1][:2] == (2, "b") and abs(got[1][2] - 0.1) < 1e-12 and got[1][3] is None
    assert got[2][:2] == (3, "c") and got[2][3] is None
