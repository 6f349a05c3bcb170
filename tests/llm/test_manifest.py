"""Merkle manifests against a brute-force version, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from revlens.llm import manifest
from revlens.llm.running import running


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """The top and, per leaf, the digests beside its way there."""
    beside, level = [[] for _ in leaves], list(leaves)
    under = [[k] for k in range(len(leaves))]
    while len(level) > 1:
        for k, below in enumerate(under):
            for leaf in below:
                beside[leaf] += level[k ^ 1:(k ^ 1) + 1]
        level = [digest(*level[k:k + 2]) for k in range(0, len(level), 2)]
        under = [sum(under[k:k + 2], []) for k in range(0, len(under), 2)]
    return level[0], beside


@pytest.mark.parametrize("levels", [2, 10])
def test_manifest_equals_brute_force(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "FEW_NODES", 20)
    rng = random.Random(1)
    # Made up: a large group, a null group, a lone row, null keys, repeated rows.
    data = [(k, "x" * rng.randrange(5), "big") for k in range(77)] + [(k, None, None) for k in range(5)]
    data += [(7, "é", "one"), (None, "a", "é"), (3, "b", "é"), (3, "b", "é"), (None, "a", "é"), (3, "a", "é")]
    rng.shuffle(data)
    docs = spark.createDataFrame([(*row, 1) for row in data], "doc_id bigint, text string, lang string, tree int")
    built = manifest.build_manifest(docs.repartition(5), manifest.record_digest(F.col("doc_id"), F.col("text")),
                                    "lang", "doc_id", keep=("doc_id",))
    got = built.select("doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("proof")),
                       manifest.fold(F.col("leaf"), F.col("proof")), manifest.fold(F.lit("x"), F.col("proof"))).collect()

    part = lambda value: "-" if value is None else f"{len(str(value).encode())}:{value}"
    groups = {}
    for key, text, lang in data:
        groups.setdefault(lang, []).append((key is not None, key or 0, digest(part(key), part(text)), key))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([row[2] for row in sorted(groups[g], key=lambda r: r[:3])]) for g in names}
    root, above = tree([trees[g][0] for g in names])
    want = [(row[3], row[2], trees[g][0], root, digest(*trees[g][1][k], *above[names.index(g)]), root)
            for g in names for k, row in enumerate(sorted(groups[g], key=lambda r: r[:3]))]
    order = lambda rows: sorted(rows, key=str)
    assert order(tuple(r)[:6] for r in got) == order(want)
    assert all(r[6] != root for r in got)


def test_empty_and_single_tables(spark):
    docs = spark.createDataFrame([(1, "a", "b")], "doc_id bigint, text string, lang string")
    build = lambda rows: manifest.build_manifest(rows, manifest.record_digest(F.col("text")), "lang", "doc_id").collect()
    assert build(docs.limit(0)) == []
    assert [(r.root, r.proof) for r in build(docs)] == [(digest("1:a"), [])]


def test_running_sums_go_on_across_parts(spark):
    rows = spark.createDataFrame([(None if k % 3 == 0 else "hot", k, k % 5) for k in range(200)],
                                 "name string, k int, n int").repartition(4)
    seen = {}
    want = []
    for k in range(200):
        name = None if k % 3 == 0 else "hot"
        at, total = seen.get(name, (-1, 0))
        seen[name] = at + 1, total + k % 5
        want.append((name, k, *seen[name]))
    got = running(rows, "name", ["k"], ("n",)).select("name", "k", "at", "n").collect()
    assert sorted((tuple(r) for r in got), key=lambda r: r[1]) == want
