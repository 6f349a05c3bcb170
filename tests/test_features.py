"""Hashed buckets, IDF, TF-IDF, collisions and top terms, checked by brute force."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from revlens.operators import features as fe
from revlens.operators.model import fit

BUCKETS = {"": 3372, "a": 6467, "ab": 6919, "abc": 7976, "abcd": 7100,
           "good": 6168, "terrible": 3932, "delicious": 6726}


def test_token_buckets_match_known_values(spark):
    df = spark.createDataFrame([(t,) for t in BUCKETS], "token string")
    got = {r["token"]: r["bucket"] for r in fe.token_buckets(df).collect()}
    assert got == BUCKETS


def _docs(spark, texts, labels=None):
    labels = labels or [0.0] * len(texts)
    return spark.createDataFrame([(str(i), t, labels[i]) for i, t in enumerate(texts)],
                                 "Id string, clean_text string, label double")


def test_idf_example(spark):
    # Token lists [good, good, a], [a], [a, ab]: keep "a" by using a stop
    # list that does not hold it.
    keep_all = ["zzz"]
    train = _docs(spark, ["good good a", "a", "a ab"])
    idf_table = fe.idf_weights(train, stop_words=keep_all)
    idf = {r["bucket"]: (r["doc_freq"], r["idf"]) for r in idf_table.collect()}
    assert len(idf) == fe.NUM_FEATURES
    assert idf[BUCKETS["good"]] == (1, pytest.approx(math.log(2)))
    assert idf[BUCKETS["a"]] == (3, pytest.approx(0.0))
    assert idf[0] == (0, pytest.approx(math.log(4)))
    counts = fe.hashed_term_counts(train, stop_words=keep_all)
    weights = {(r["Id"], r["bucket"]): r["weight"]
               for r in fe.tfidf_vectors(counts, idf_table).collect()}
    assert weights[("0", BUCKETS["good"])] == pytest.approx(2 * math.log(2))
    assert weights[("0", BUCKETS["a"])] == 0.0


def test_hashed_counts_sum_to_token_count_and_dedupe_ids(spark):
    texts = ["good good terrible", "", " ", "the good the bad", "a  b"]
    df = _docs(spark, texts).unionByName(_docs(spark, texts))  # every Id twice
    counts = fe.hashed_term_counts(df)
    per_id = defaultdict(float)
    for r in counts.collect():
        per_id[r["Id"]] += r["count"]
    filtered = {r["Id"]: len(r["filtered"]) for r in fe.tokenize(_docs(spark, texts)).collect()}
    assert dict(per_id) == {k: float(v) for k, v in filtered.items() if v > 0}
    assert counts.groupBy("Id", "bucket").count().where("count > 1").count() == 0


def test_idf_weights_equal_mllib_idf(spark):
    texts = ["good food", "bad food here", "good good good", "", "x y z", "food"]
    train = _docs(spark, texts, [0.0, 1.0, 2.0, 0.0, 1.0, 2.0])
    model = fit(train, max_iter=2)
    mllib = model.stages[4].idf.toArray()
    ours = {r["bucket"]: r["idf"] for r in fe.idf_weights(train).collect()}
    assert all(math.isclose(ours[b], mllib[b], rel_tol=1e-12) for b in range(fe.NUM_FEATURES))


def test_bucket_collisions_brute_force(spark):
    rows = spark.createDataFrame(
        [(str(i), t) for i, t in enumerate(["good food", "delicious", "a ab abc", "good"])],
        "Id string, clean_text string")
    tok = fe.tokenize(rows)
    occurrences = Counter(t for r in tok.collect() for t in r["filtered"])
    vocab = spark.createDataFrame([(t,) for t in occurrences], "token string")
    bucket_of = {r["token"]: r["bucket"] for r in fe.token_buckets(vocab, num_features=16).collect()}
    want = defaultdict(lambda: [set(), 0])
    for t, n in occurrences.items():
        want[bucket_of[t]][0].add(t)
        want[bucket_of[t]][1] += n
    expected = {b: (len(s), n) for b, (s, n) in want.items() if len(s) >= 2}
    got = {r["bucket"]: (r["distinct_tokens"], r["occurrences"])
           for r in fe.bucket_collisions(tok, num_features=16).collect()}
    assert got == expected and got


def test_top_terms_brute_force(spark):
    texts = ["apple pie", "apple tart", "pie pie", "zest", "banana apple", "", "cherry"]
    labels = [0.0, 0.0, 0.0, 0.0, 1.0, 1.0, 1.0]
    tok = fe.tokenize(_docs(spark, texts, labels))
    got = [(r["label"], r["rank"], r["token"], r["doc_count"])
           for r in fe.top_terms(tok, k=2).orderBy("label", "rank").collect()]
    docs = defaultdict(Counter)
    for r in tok.collect():
        docs[r["label"]].update(set(r["filtered"]))
    want = []
    for label in sorted(docs):
        ranked = sorted(docs[label].items(), key=lambda kv: (-kv[1], kv[0]))[:2]
        want += [(label, i + 1, t, n) for i, (t, n) in enumerate(ranked)]
    assert got == want


def test_approximate_statistics_within_bounds(spark):
    texts = [" ".join(f"w{(i * 7 + j) % 997}" for j in range(i % 30 + 1)) for i in range(600)]
    tok = fe.tokenize(_docs(spark, texts, [float(i % 3) for i in range(600)]))
    rows = tok.collect()
    exact = defaultdict(set)
    lengths = defaultdict(list)
    for r in rows:
        exact[r["label"]].update(r["filtered"])
        lengths[r["label"]].append(len(r["filtered"]))
    for r in fe.approx_distinct_terms(tok).collect():
        assert abs(r["distinct_terms"] - len(exact[r["label"]])) <= 0.05 * len(exact[r["label"]])
    for r in fe.approx_length_quantiles(tok).collect():
        values = sorted(lengths[r["label"]])
        n = len(values)
        assert r["rows"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo = sum(v < got for v in values)
            hi = sum(v <= got for v in values)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_feature_reports_equal_direct_recomputation(spark):
    from revlens.plans import features as jobs
    from revlens.plans import preparation
    from tests.compare import rows_of_spark
    from tests.conftest import data_dir
    source = data_dir("sf0.01")
    prepared_rows = preparation.prepared(spark, source)
    split_rows = preparation.split_table(spark, source)
    tokenized = fe.tokenize(prepared_rows)
    train = split_rows.where(F.col("split") == "train")
    pairs = [
        (jobs.hashed_term_counts(spark, source), fe.hashed_term_counts(prepared_rows)),
        (jobs.idf_weights(spark, source), fe.idf_weights(train)),
        (jobs.tfidf_vectors(spark, source),
         fe.tfidf_vectors(fe.hashed_term_counts(prepared_rows), fe.idf_weights(train))),
        (jobs.bucket_collisions(spark, source), fe.bucket_collisions(tokenized)),
        (jobs.top_terms_per_class(spark, source), fe.top_terms(tokenized)),
    ]
    for got, want in pairs:
        assert rows_of_spark(got) == rows_of_spark(want)
