"""Corpus operators judge each row by itself; texts and identifiers are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.llm import contamination, near_duplicates, quality, repeats, token_counts, toxicity
from tests.llm.test_corpus_operators import frame, rows, tokenizer

SCHEMA = "doc_id bigint, text string, n_words int"


def table(spark, data):
    return spark.createDataFrame([(*r, 1) for r in data], SCHEMA).repartition(3)


def words(seed, n):
    rng = random.Random(seed)
    return " ".join(f"{rng.choice('abcdefg')}{rng.randrange(99)}" for _ in range(n))


@pytest.mark.parametrize("part_bytes", [1, 4 << 20])
def test_contaminated_rows_go_and_clean_ones_stay(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(contamination, "PART_BYTES", part_bytes)  # also a benchmark of many parts
    bench = [("a", words(1, 30)), ("b", words(2, 40)), ("c", words(3, 5)), (None, words(4, 20)), ("e", None)]
    items = spark.createDataFrame(bench, "item_id string, text string")
    clean, bad = words(9, 50), words(8, 7) + " " + " ".join(bench[1][1].split()[3:33]) + " " + bench[0][1]
    docs = table(spark, [(1, clean), (1, bad), (None, bad), (None, clean), (2, None), (2, ""), (3, bench[2][1])])
    kept = contamination.drop_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == sorted(
        [(1, clean), (0, clean), (2, ""), (2, "")])
    found = contamination.find_contamination(docs, items).where("doc_id = 1 and n_hit > 0").first()
    assert sorted(tuple(m) for m in found.matches) == [("a", 37, 0, 30), ("b", 7, 3, 30)]
    assert (found.longest_match, found.n_hit, found["items"]) == (30, 60, ["a", "b"])


def test_near_copies_with_null_and_repeated_keys(spark):
    text = words(5, 80)
    docs = table(spark, [(1, text), (2, text + " end"), (2, "nothing in common"), (None, text), (None, "x " * 9),
                         (None, "x " * 9), (3, None), (3, None), (0, text + " more")])
    kept = near_duplicates.drop_near_copies(docs)
    assert sorted((r.doc_id if r.doc_id is not None else -1, r.text or "") for r in kept.collect()) == sorted(
        [(0, text + " more"), (2, "nothing in common"), (-1, "x " * 9), (3, ""), (3, "")])
    found = near_duplicates.find_near_copies(docs)
    assert found.count() == 9 and found.where("component_id = 0").count() == 4


def test_toxic_rows_go_whatever_their_key(spark):
    docs = table(spark, [(1, "you blorgface"), (1, "fine"), (None, "blorgface again"), (None, None), (2, "")])
    model = toxicity.ToxicityModel(["blorgface"], np.array([[9.0, 5.0]]))
    assert sorted((r.doc_id or 0, r.text or "") for r in toxicity.drop_toxic(docs, model).collect()) == [
        (0, ""), (1, "fine"), (2, "")]


def test_one_copy_of_every_passage_stays(spark):
    a, b = words(6, 60), words(7, 60)
    docs = table(spark, [(1, a), (1, a), (None, b), (None, b), (2, b + a), (3, None), (None, "short")])
    found = repeats.remove_repeats(docs)
    assert found.count() == 7 and found.columns[0] == "doc_id"
    left = {r.doc_id: [] for r in found.collect()}
    for r in found.collect():
        left[r.doc_id].append(r.n_bytes - r.n_removed)
    assert sorted(left[1]) == [0, len(a)] and left[2] == [len(b)] and left[3] == [0]
    assert sorted(left[None]) == [0, 0, 5]


def test_short_insults_are_learned_as_whole_words(spark):
    # Made up: "zok" stands for an insult; "zokari" and "azok" are harmless.
    texts = [words(k, 20) + (" zok" if k % 4 == 0 else " zokari azok") for k in range(200)]
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(200)], "doc_id bigint, toxic int")
    model = toxicity.learn(frame(spark, texts), labels)
    got = rows(toxicity.score_toxicity(frame(spark, ["you zok", "you ZOK!", "zokari azok", "zoks"]), model))
    assert [got[k].predicted for k in range(4)] == [1, 1, 0, 0]


def test_automaton_equals_edit_distance():
    def edits(a, b):  # with swaps of neighbours, at most one of all kinds counts here
        if a == b:
            return 0
        for k in range(len(b) + 1):
            letters = set(a)
            if b[:k] + b[k + 1:] == a or any(b[:k] + c + b[k:] == a or b[:k] + c + b[k + 1:] == a for c in letters) \
                    or b[:k] + b[k + 1:k + 2] + b[k:k + 1] + b[k + 2:] == a:
                return 1
        return 2

    rng = random.Random(2)
    make = lambda: "".join(rng.choice("abc") for _ in range(rng.randrange(3, 9)))
    terms = sorted({make() + rng.choice(["", toxicity.WHOLE]) for _ in range(12)})
    automaton = toxicity.TermAutomaton(terms)
    plain = [t.strip() for t in terms]
    for word in [make() for _ in range(3000)]:
        begun = any(word.startswith(t) for t in terms) or word in plain
        close = any(len(t) >= toxicity.SHORTEST_FUZZY and edits(word, t) == 1 for t in plain)
        found = automaton.match(word)
        assert (found and found[1]) == (0 if begun else 1 if close else None), (word, terms)


@pytest.mark.parametrize("text, quoted", [
    ('he said "a long story ' + "and so on " * 40 + 'blorg ' + "and so on " * 40 + '" to me', True),
    ('"one" blorg "two"', False), ('a 5" blorg and a 7" one', False), ("« blorg »", True), ("“x” blorg", False),
    ('"blorg', False), ('("blorg")', True)])
def test_quotations_of_any_length(text, quoted):
    data = np.frombuffer(("before “ " + text).encode(), np.uint8)
    offsets = np.array([0, len("before “ ".encode()), len(data)])
    hits = toxicity.find_hits(toxicity.TermAutomaton(["blorg"]), data, offsets)
    assert hits[1] == [(0, 0, toxicity.QUOTED_SHARE if quoted else 1.0)]


def test_a_documents_own_evidence_counts_once(spark):
    # Made up: prose labelled good, repeated words labelled bad, and sites of one document each.
    texts = ["spam " * 50 if k % 2 else words(k, 50) for k in range(100)] + ["spam " * 50]
    labels = spark.createDataFrame([(k, 1 - k % 2) for k in range(100)], "doc_id bigint, quality int")
    docs = frame(spark, texts).withColumn("site", F.when(F.col("doc_id") == 100, "own").otherwise("shared"))
    alone = rows(quality.score_quality(docs, labels, F.col("site"), F.lit("x")))[100]
    assert alone.host_share == pytest.approx(0.5, abs=0.02) and alone.path_share == pytest.approx(alone.host_share)


def test_the_transducer_starts_afresh(monkeypatch):
    counter = token_counts._counter.__wrapped__(tokenizer("byte_bpe_50k.json")).transducer
    rng = random.Random(1)
    pieces = ["".join(rng.choice("abcdefghij") for _ in range(12)).encode() for _ in range(300)]
    want = [len(counter.merge(p)) for p in pieces]
    monkeypatch.setattr(token_counts, "MOST_STATES", 50)
    assert [counter.count(p) for p in pieces] == want and len(counter.parts) < 200


def test_ids_of_letters_unknown_to_python():
    import unicodedata
    from tokenizers import Tokenizer
    from revlens.llm.packing import TextEncoder
    path = tokenizer("word_bpe_49k.json")
    encoder, library = TextEncoder(path, 1), Tokenizer.from_file(path)
    new = [chr(c) for c in range(0x10000, 0x20000, 7) if unicodedata.category(chr(c)) == "Cn"]
    for text in ["a" + "b".join(new[k:k + 50]) + " c" for k in range(0, len(new), 50)]:
        data = np.frombuffer(text.encode(), np.uint8)
        ids, _ = encoder.encode(data, np.array([0, len(data)]))
        assert ids.tolist() == [*library.encode(text, add_special_tokens=False).ids, 1]
