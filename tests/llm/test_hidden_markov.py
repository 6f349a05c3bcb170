"""The hidden Markov model against sums over all paths and plain recursion."""

from __future__ import annotations

import math
import random
import re
import time
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.llm import language_model as lm


@pytest.fixture()
def model():
    rng = np.random.default_rng(3)
    made = lm.HiddenMarkov.guess(5)
    made.start = rng.dirichlet(np.ones(lm.STATES))
    made.move = rng.dirichlet(np.ones(lm.STATES), lm.STATES)
    return made


def paths(model, seen):
    """The probability of every path of states and the seen classes."""
    for states in product(range(lm.STATES), repeat=len(seen)):
        p = model.start[states[0]] * model.emit[seen[0], states[0]]
        for a, b, c in zip(states, states[1:], seen[1:]):
            p *= model.move[a, b] * model.emit[c, b]
        yield states, p


def test_forward_and_expected_counts_equal_sums_over_all_paths(model):
    texts = [[5, 9, 5, 2000], [7, 7], [3]]
    seen, sizes = np.concatenate(texts), np.array([len(t) for t in texts])
    begins = np.cumsum(sizes) - sizes
    start, move, emit = lm.HiddenMarkov.parts(model.expected(seen, sizes))
    want_start, want_move, want_emit = np.zeros_like(start), np.zeros_like(move), np.zeros_like(emit)
    for text, log in zip(texts, model.forward(seen, begins, sizes)):
        found = list(paths(model, text))
        total = sum(p for _, p in found)
        assert log == pytest.approx(math.log(total))
        for states, p in found:
            want_start[states[0]] += p / total
            for a, b in zip(states, states[1:]):
                want_move[a, b] += p / total
            for c, state in zip(text, states):
                want_emit[c, state] += p / total
    assert np.allclose(start, want_start) and np.allclose(move, want_move) and np.allclose(emit, want_emit)


@pytest.mark.parametrize("extra", [1, 2, lm.CHUNK, lm.CHUNK + 1])
def test_chunks_of_long_texts_give_the_same_likelihood(model, extra):
    rng = np.random.default_rng(extra)
    sizes = np.array([3, 2 * lm.CHUNK + extra, 1, 2 * lm.CHUNK])
    seen = rng.integers(0, lm.CLASSES, sizes.sum())
    begins = np.cumsum(sizes) - sizes
    plain = [model.forward(seen, begins[k:k + 1], sizes[k:k + 1])[0] for k in range(4)]
    assert model.score(seen, begins, sizes) == pytest.approx(plain, rel=1e-12)


def test_counts_and_base_score_equal_brute_force(spark):
    # Made up, with nulls, blanks, repeated rows and rows without an identifier.
    rng = random.Random(8)
    texts = [None, "", " \n", "A a", "A a"] + [" ".join(rng.choice("ab É é C\x00 d,".split(" ")) for _ in range(
        rng.randrange(30))) for _ in range(80)]
    table = [(k if k % 9 else None, k, t, k % 4 > 0) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(table, "doc_id bigint, row bigint, text string, learned boolean").repartition(3)

    def tokens(text):
        low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        return [*re.findall(r"[^\x20\x09-\x0D]+", low), None]

    counts = Counter(w for _, _, t, learned in table if learned for w in tokens(t))
    n, v = sum(counts.values()), len(counts)
    got = {r.row: r for r in lm.score_texts(docs, F.col("learned"), key="row").collect()}
    assert len(got) == len(texts)
    for _, row, text, _ in table:
        own = tokens(text)
        assert (got[row].n_tokens, got[row].n_known, got[row].train_tokens) == (
            len(own), sum(w in counts for w in own), n)
        assert got[row].base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in own))
    assert lm.score_texts(docs, F.col("learned")).where("doc_id is null").count() == len(texts) // 9 + 1


def test_a_text_of_30_mb_is_scored_within_a_minute(spark):
    docs = spark.range(2).select(F.col("id").alias("doc_id"), F.when(
        F.col("id") == 0, F.repeat(F.lit("some made up words "), 1_600_000)).otherwise("some words").alias("text"))
    begun = time.monotonic()
    got = {r.doc_id: r for r in lm.score_texts(docs, F.lit(True)).collect()}
    assert got[0].n_tokens == 6_400_001 and got[0].score == pytest.approx(got[0].base_score, rel=1e-3)
    assert time.monotonic() - begun < 60
