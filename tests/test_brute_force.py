"""Dataset-level checks of jobs without reference SQL, against plain Python."""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import functions as F

from revlens.operators import messages as msg
from revlens.plans import exports, features, messages, preparation
from revlens.sources.tables import read_table
from tests.conftest import data_dir

MASK = 0xFFFFFFFF


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Standard MurmurHash3 x86 32-bit, as a signed integer."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & MASK
    n = len(data)
    for i in range(0, n - n % 4, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = (k * c1) & MASK
        k = ((k << 15) | (k >> 17)) & MASK
        h ^= (k * c2) & MASK
        h = ((h << 13) | (h >> 19)) & MASK
        h = (h * 5 + 0xE6546B64) & MASK
    tail = data[n - n % 4:]
    k = 0
    for shift, byte in enumerate(tail):
        k |= byte << (8 * shift)
    if tail:
        k = (k * c1) & MASK
        k = ((k << 15) | (k >> 17)) & MASK
        h ^= (k * c2) & MASK
    h ^= n
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & MASK
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & MASK
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def bucket(token: str, n: int = 10_000) -> int:
    return murmur3_32(token.encode("utf-8")) % n


def py_tokens(clean: str) -> list[str]:
    words = re.split(r"[ \t\n\x0b\f\r]", clean.lower())
    while words and words[-1] == "" and len(words) > 1:
        words.pop()
    return [] if words == [""] and clean != "" else words


def test_known_buckets():
    assert [bucket(t) for t in ("", "a", "good", "terrible")] == [3372, 6467, 6168, 3932]


def test_tokens_counts_and_idf_match_python(spark):
    source = data_dir("sf0.01")
    stop = set(StopWordsRemover.loadDefaultStopWords("english"))
    split_rows = preparation.split_table(spark, source).collect()
    filtered = {}
    for r in split_rows:
        words = py_tokens(r["clean_text"])
        filtered[r["Id"]] = [w for w in words if w.lower() not in stop]
    got_tokens = {r["Id"]: r["filtered"] for r in features.tokenize_reviews(spark, source).collect()}
    assert got_tokens == filtered

    want_counts = Counter()
    for rid, toks in filtered.items():
        for t in toks:
            want_counts[(rid, bucket(t))] += 1
    got_counts = {(r["Id"], r["bucket"]): r["count"]
                  for r in features.hashed_term_counts(spark, source).collect()}
    assert got_counts == {k: float(v) for k, v in want_counts.items()}

    train = [r for r in split_rows if r["split"] == "train"]
    doc_freq = Counter()
    for r in train:
        doc_freq.update({bucket(t) for t in filtered[r["Id"]]})
    got_idf = {r["bucket"]: (r["doc_freq"], r["idf"])
               for r in features.idf_weights(spark, source).collect()}
    for b in range(10_000):
        df_b = doc_freq.get(b, 0)
        assert got_idf[b][0] == df_b
        assert math.isclose(got_idf[b][1], math.log((len(train) + 1) / (df_b + 1)),
                            rel_tol=1e-12)


def _py_decode(value: bytes):
    text = value.decode("utf-8", errors="replace")
    try:
        obj = json.loads(text, parse_float=str, parse_int=str)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    for field in ("id", "score", "summary", "text", "order"):
        v = obj.get(field)
        if v is None:
            out[field] = None
        elif isinstance(v, bool):
            out[field] = "true" if v else "false"
        elif isinstance(v, (dict, list)):
            out[field] = ("json", json.dumps(v, sort_keys=True))
        else:
            out[field] = str(v)
    return out


def test_decode_and_quarantine_match_python_json(spark):
    source = data_dir("sf0.01")
    raw = {(r["partition"], r["offset"]): bytes(r["value"])
           for r in read_table(spark, source, "review_messages").collect()}
    decoded = messages.decode_review_messages(spark, source).collect()
    assert len(decoded) == len(raw)
    malformed = set()
    for r in decoded:
        want = _py_decode(raw[(r["partition"], r["offset"])])
        if want is None:
            malformed.add((r["partition"], r["offset"]))
            want = dict.fromkeys(("id", "score", "summary", "text", "order"))
        for field, value in want.items():
            got = r[field]
            if isinstance(value, tuple):
                got = ("json", json.dumps(json.loads(got), sort_keys=True))
            assert got == value, (r["partition"], r["offset"], field)
    quarantined = {(r["partition"], r["offset"])
                   for r in messages.malformed_messages(spark, source).collect()}
    assert quarantined == malformed


def test_export_audit_sums_to_landed_rows(spark, scratch_dir):
    source = data_dir("sf0.01")
    audit = exports.export_load_audit(spark, source)
    landed = exports.land_review_exports(spark, source, f"{scratch_dir}/landed")
    totals = audit.agg(F.sum("records"), F.count(F.lit(1))).first()
    assert totals[0] == landed.count()
    assert totals[1] == read_table(spark, source, "review_exports").count()


def test_published_messages_decode_to_the_replay_rows(spark):
    source = data_dir("sf0.01")
    published = messages.publish_replay_messages(spark, source)
    replay = {r["order"]: r for r in read_table(spark, source, "replay_reviews").collect()}
    as_topic = published.select(F.col("value").cast("binary").alias("value"),
                                F.col("order").alias("offset"), F.lit(0).alias("partition"))
    decoded = {r["offset"]: r for r in msg.decode(as_topic).collect()}
    assert set(decoded) == set(replay)
    for order, r in replay.items():
        d = decoded[order]
        assert (d["id"], d["order"], d["summary"]) == (str(order), str(order), "")
        assert d["score"] == (str(int(r["label"])) if r["label"] is not None else "0")
        assert d["text"] == (r["text"] if r["text"] is not None else "")
    counts = defaultdict(int)
    for r in published.collect():
        counts[r["order"]] += 1
    assert set(counts.values()) == {1}


def _filtered_by_row(spark, source):
    stop = set(StopWordsRemover.loadDefaultStopWords("english"))
    rows = preparation.split_table(spark, source).collect()
    return [(r["label"], [w for w in py_tokens(r["clean_text"]) if w.lower() not in stop])
            for r in rows]


def test_term_reports_match_python(spark):
    source = data_dir("sf0.01")
    rows = _filtered_by_row(spark, source)
    doc_count = defaultdict(Counter)
    vocab = defaultdict(set)
    occurrences = Counter()
    for label, toks in rows:
        doc_count[label].update(set(toks))
        vocab[label].update(toks)
        occurrences.update(toks)
    want_top = []
    for label in sorted(doc_count):
        ranked = sorted(doc_count[label].items(), key=lambda kv: (-kv[1], kv[0]))[:20]
        want_top += [(label, i + 1, t, n) for i, (t, n) in enumerate(ranked)]
    got_top = sorted(tuple(r) for r in features.top_terms_per_class(spark, source).collect())
    assert got_top == sorted(want_top)

    per_bucket = defaultdict(lambda: [set(), 0])
    for t, n in occurrences.items():
        per_bucket[bucket(t)][0].add(t)
        per_bucket[bucket(t)][1] += n
    want_coll = {b: (len(s), n) for b, (s, n) in per_bucket.items() if len(s) >= 2}
    got_coll = {r["bucket"]: (r["distinct_tokens"], r["occurrences"])
                for r in features.bucket_collisions(spark, source).collect()}
    assert got_coll == want_coll

    for r in features.approx_distinct_terms_per_class(spark, source).collect():
        exact = len(vocab[r["label"]])
        assert abs(r["distinct_terms"] - exact) <= 0.05 * exact


def test_length_quantiles_and_reviewers_within_bounds(spark):
    source = data_dir("sf0.01")
    lengths = defaultdict(list)
    for label, toks in _filtered_by_row(spark, source):
        lengths[label].append(len(toks))
    for r in features.approx_review_length_quantiles(spark, source).collect():
        values = sorted(lengths[r["label"]])
        n = len(values)
        assert r["rows"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo = sum(v < got for v in values)
            hi = sum(v <= got for v in values)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
    reviewers = defaultdict(set)
    for r in read_table(spark, source, "reviews").collect():
        if r["ProductId"] is not None and r["UserId"] is not None:
            reviewers[r["ProductId"]].add(r["UserId"])
    got = {r["ProductId"]: r["reviewers"]
           for r in preparation.approx_distinct_reviewers_per_product(spark, source).collect()}
    assert set(got) == set(reviewers)
    for product, users in reviewers.items():
        assert abs(got[product] - len(users)) <= 0.05 * len(users)
