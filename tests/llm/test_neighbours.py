"""Nearest neighbours against brute force, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.llm import neighbours

SCHEMA = "vec_id bigint, embedding array<float>, row string"


def found(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    return out


@pytest.mark.parametrize("dim", [5, 48])
def test_recall_and_scores_against_brute_force(spark, monkeypatch, dim):
    monkeypatch.setattr(neighbours, "QUERY_BYTES", 8 * dim * 20)  # several blocks of queries
    rng = np.random.default_rng(dim)
    centres = rng.normal(size=(40, dim))
    vectors = (centres[rng.integers(0, 40, 3000)] + rng.normal(size=(3000, dim))).astype(np.float32)
    vectors[500:560] = vectors[500]  # copies: ties go to the smaller id
    table = spark.createDataFrame([(k, v.tolist(), "x") for k, v in enumerate(vectors)], SCHEMA).repartition(4)
    got = found(neighbours.nearest(table, F.col("vec_id") % 50 == 0))
    hits, exact = 0, vectors.astype(float)
    for q in range(0, 3000, 50):
        apart = np.sqrt(((exact - exact[q]) ** 2).sum(axis=1))
        apart[q] = np.inf
        best = np.lexsort((np.arange(3000), apart))[:10]
        assert [rank for rank, _, _ in got[q]] == list(range(1, 11))
        assert all(abs(apart[i] - score) < 1e-9 for _, i, score in got[q])
        assert got[q] == sorted(got[q], key=lambda r: (r[2], r[1]))
        hits += len({i for _, i, _ in got[q]} & set(best.tolist()))
    assert hits >= 0.9 * 600 and len(got) == 60
    assert [i for _, i, _ in got[500]] == list(range(501, 511))


def test_probing_finds_every_code_within_the_radius():
    rng = np.random.default_rng(3)
    codes = rng.integers(0, 1 << 16, (4000, 3)).astype(np.uint16)
    index = neighbours.MultiIndex(codes)
    for radius in (0, 1, 5, 17, 48):
        apart = neighbours._BITS[codes ^ codes[7]].sum(axis=1)
        assert index.within(codes[7], radius).tolist() == np.flatnonzero(apart <= radius).tolist()


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    # Made up: three sound vectors, one of them twice, among others that can't be compared.
    rows = [(0, [1.0, 0.0]), (100, [1.0, 0.0]), (100, [1.0, 0.0]), (None, [0.0, 2.0]), (200, None), (300, []),
            (400, [0.0, 0.0]), (500, [nan, 1.0]), (600, [inf, 1.0]), (700, [None, 1.0]), (800, [1.0, 1.0, 1.0])]
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    got = neighbours.nearest(table, F.col("vec_id") % 100 == 0).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id if r.vec_id is not None else -1) for r in got) == [
        (0, 1, 100), (0, 2, 100), (0, 3, -1), (100, 1, 0), (100, 1, 0), (100, 2, 100), (100, 2, 100),
        (100, 3, -1), (100, 3, -1)]
    assert neighbours.nearest(table.limit(0), F.lit(True)).collect() == []
    assert neighbours.nearest(table, F.lit(False)).collect() == []
