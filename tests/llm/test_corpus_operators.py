"""Corpus operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from revlens.llm import (chat, contamination, exact_copies, jobs, language_model, near_duplicates,
                         packing, quality, repeats, token_counts, toxicity)

SPACES = re.compile(r"[\x20\x09-\x0D]+")
WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, key string, n_bytes int"
#: Made up: nulls, blanks, ties, repeats, control strings and one long text.
ODD = [None, "", " ", "\n\t ", "a", "a  b", "a b", "a\nb", "é é İx", "<|endoftext|> x", "don't 'RE 12 3",
       "same words again and again " * 40, "same words again and again " * 40 + "end", "x" * 5000,
       "lorem ipsum " * 9000]


def frame(spark, texts, parts=3):
    """Rows with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(k, t, "extra", 7) for k, t in enumerate(texts)], SCHEMA).repartition(parts)


def rows(df):
    return {r.doc_id: r for r in df.collect()}


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def mixed():
    rng = random.Random(4)
    parts = ["".join(rng.choice("abé \n") for _ in range(rng.randrange(40, 250))) for _ in range(9)]
    return ODD + ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 5))) for _ in range(150)]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_the_library(spark, mixed):
    from tokenizers import Tokenizer
    path = tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    got = rows(token_counts.count_tokens(frame(spark, mixed), path, 512))
    for k, text in enumerate(mixed):
        want = len(library.encode(text or "", add_special_tokens=False))
        assert (got[k].n_tokens, got[k].n_bytes) == (want, len((text or "").encode()))


def test_pieces_hold_the_library_s_ids_and_fill_sequences(spark, mixed):
    from tokenizers import Tokenizer
    path = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    pieces = packing.token_pieces(frame(spark, mixed), path, 100, 1).cache()
    ids = {}
    for r in sorted(pieces.collect(), key=lambda r: (r.doc_id, r.piece)):
        found = [int.from_bytes(r.ids[k:k + 4], "little") for k in range(0, len(r.ids), 4)]
        assert r.length == len(found) <= 100 and r.start == len(ids.get(r.doc_id, []))
        ids[r.doc_id] = ids.get(r.doc_id, []) + found
    assert ids == {k: library.encode(t or "", add_special_tokens=False).ids + [1] for k, t in enumerate(mixed)}
    placed = pieces.join(packing.pack(pieces, 100), ["doc_id", "piece"]).collect()
    assert len(placed) == pieces.count()
    sequences = {}
    for r in sorted(placed, key=lambda r: (r.sequence_id, r.offset)):
        assert sequences.get(r.sequence_id, 0) == r.offset
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 100
    assert len(sequences) <= 1.02 * sum(r.length for r in placed) / 100 + 1


def test_packing_places_each_row_once_with_null_and_repeated_keys(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "c"), (1, "d e f"), (1, "d e f"), (2, "x " * 5000)],
                                 "doc_id bigint, text string")
    placed = jobs.pack_texts(docs).collect()
    assert sorted((r.doc_id or 0, r.piece) for r in placed) == [(0, 0), (0, 0), (1, 0), (1, 0), (2, 0), (2, 1)]
    ends = {}
    for r in sorted(placed, key=lambda r: (r.sequence_id, r.offset)):
        assert ends.get(r.sequence_id, 0) == r.offset
        ends[r.sequence_id] = r.offset + r.length


def test_exact_copies(spark, mixed):
    texts = mixed + ["hot  text"] * 400 + ["hot text"] * 400
    got = rows(exact_copies.find_copies(frame(spark, texts, 7)))
    groups = {}
    for k, text in enumerate(texts):
        groups.setdefault(SPACES.sub(" ", text or ""), []).append(k)
    for text, members in groups.items():
        for k in members:
            assert (got[k].keep_id, got[k].group_size, got[k].kept) == (members[0], len(members), k == members[0])
            assert got[k].text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert exact_copies.drop_copies(frame(spark, texts, 7)).count() == len(groups)


def test_one_row_stays_of_rows_that_repeat_their_key(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (None, "b"), (1, "c"), (0, "c"), (None, "c")],
                                 "doc_id bigint, text string")
    assert sorted((r.text, r.doc_id) for r in exact_copies.drop_copies(docs).collect()) == [
        ("a", 1), ("b", None), ("c", 0)]


def test_near_copies(spark):
    rng = random.Random(8)
    base = [rng.choice("one two three four five six seven eight".split()) + str(rng.randrange(9)) for _ in range(90)]
    texts = ODD + [" ".join(w if rng.random() > p else "new" + str(rng.random()) for w in base)
                   for p in (0.0, 0.01, 0.02, 0.03, 0.05) for _ in range(40)]
    sets = []
    for text in texts:
        w = WORDS.findall(lowered(text))
        sets.append({tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))} if w else set())
    root = list(range(len(texts)))
    for k in range(len(texts)):
        for j in range(k):
            if sets[j] and 100 * len(sets[j] & sets[k]) >= 85 * len(sets[j] | sets[k]):
                low, high = sorted((root[j], root[k]))
                root = [low if r == high else r for r in root]
    got = rows(near_duplicates.find_near_copies(frame(spark, texts), 3, 85))
    assert [(got[k].component_id, got[k].n_shingles) for k in range(len(texts))] == \
        [(r, len(s)) for r, s in zip(root, sets)]


def test_repeated_passages(spark, mixed):
    seen, want = set(), {}
    for k, text in enumerate(mixed):
        body = (text or "").encode()
        gone = bytearray(len(body))
        for a in range(len(body) - 99):
            window = body[a:a + 100]
            if window in seen:
                gone[a:a + 100] = b"\1" * 100
            seen.add(window)
        left = bytes(b for b, g in zip(body, gone) if not g)
        want[k] = (len(body), sum(gone), hashlib.sha256(left).hexdigest())
    got = rows(repeats.remove_repeats(frame(spark, mixed)))
    assert {k: (r.n_bytes, r.n_removed, r.kept_sha256) for k, r in got.items()} == want


def test_benchmark_windows(spark):
    rng = random.Random(2)
    vocabulary = "a B c é 1".split()
    items = [(str(k), " ".join(rng.choice(vocabulary) for _ in range(rng.randrange(0, 22)))) for k in range(10)]
    texts = ODD + [" ".join(rng.choice(vocabulary + ["z"]) for _ in range(rng.randrange(30)))
                   + rng.choice(["", " " + rng.choice(items)[1]]) for _ in range(200)]
    got = rows(contamination.find_contamination(
        frame(spark, texts), spark.createDataFrame(items + [(None, "a"), ("none", None)], "item_id string, text string")))
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for k, text in enumerate(texts):
        words, hit, found = word.findall(lowered(text)), set(), set()
        for name, item in items:
            own = word.findall(lowered(item))
            size = min(13, len(own))
            windows = {tuple(own[a:a + size]) for a in range(len(own) - size + 1)} if own else set()
            for a in range(len(words) - size + 1):
                if tuple(words[a:a + size]) in windows:
                    hit |= set(range(a, a + size))
                    found.add(name)
        assert (got[k].n_words, got[k].n_hit, list(got[k]["items"])) == (len(words), len(hit), sorted(found))


def test_toxicity_finds_misspellings_and_spares_quotations(spark):
    # Made up: two invented insults stand for real ones.
    rng = random.Random(6)
    plain = ["".join(rng.choice("aeiounrst") for _ in range(6)) for _ in range(60)]

    def text(extra=()):
        return " ".join(rng.sample([*(rng.choice(plain) for _ in range(30)), *extra], 30 + len(extra)))

    texts = [text(["blorgface", "zwackhead"] if k % 4 == 0 else []) for k in range(400)]
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(400)], "doc_id bigint, toxic int")
    model = toxicity.learn(frame(spark, texts), labels)
    new = [text(["blorgface"]), text(["blorgfce", "zwakchead"]), text(), None, ""]
    got = rows(toxicity.score_toxicity(frame(spark, new), model))
    assert [got[k].predicted for k in range(5)] == [1, 1, 0, 0, 0]
    quoted = toxicity.find_hits(toxicity.TermAutomaton(model.terms), *_bytes('they said "blorgface" to me'))
    open_ = toxicity.find_hits(toxicity.TermAutomaton(model.terms), *_bytes("they said blorgface to me"))
    assert model.evidence(quoted[0]) < model.evidence(open_[0])
    nothing = toxicity.learn(frame(spark, texts), labels.limit(0))
    assert toxicity.score_toxicity(frame(spark, new), nothing).count() == 5


@pytest.mark.parametrize("toxic_of_ten", [5, 8])
def test_toxicity_is_learned_where_half_or_most_labels_are_toxic(spark, toxic_of_ten):
    # Made up: an invented insult stands for a real one.
    rng = random.Random(3)
    plain = ["".join(rng.choice("aeiounrst") for _ in range(6)) for _ in range(60)]
    toxic = [int(k % 10 < toxic_of_ten) for k in range(400)]
    texts = [" ".join([*(rng.choice(plain) for _ in range(30)), *["blorgface"] * t]) for t in toxic]
    labels = spark.createDataFrame(list(enumerate(toxic)), "doc_id bigint, toxic int")
    got = rows(toxicity.score_toxicity(frame(spark, texts), toxicity.learn(frame(spark, texts), labels)))
    assert [got[k].predicted for k in range(400)] == toxic


def test_toxicity_learns_rare_terms_but_not_the_words_of_near_copies(spark):
    # Made up: 60 invented insults stand for real ones; each is in one toxic text of 60.
    rng = random.Random(12)
    word = lambda letters, size: "".join(rng.choice(letters) for _ in range(size))
    plain = [word("aeiounrst", 6) for _ in range(60)]
    insults = [word("bcdfghjklmpqvwxyz", 9) for _ in range(60)]
    texts = [" ".join([*(rng.choice(plain) for _ in range(30)), *([insults[k // 10 % 60]] if k % 10 == 0 else [])])
             for k in range(6000)]
    copied = " ".join(["harmless", *(rng.choice(plain) for _ in range(90))])
    texts += [f"{copied} {k}" for k in range(11)]
    labels = spark.createDataFrame([(k, int(k % 10 == 0 or k >= 6000)) for k in range(6011)], "doc_id bigint, toxic int")
    model = toxicity.learn(frame(spark, texts), labels)
    new = ["so " + w for w in insults] + ["harmless"]
    got = rows(toxicity.score_toxicity(frame(spark, new), model))
    assert [got[k].n_hits for k in range(61)] == [1] * 60 + [0]


def _bytes(text):
    import numpy as np
    data = np.frombuffer(text.encode(), np.uint8)
    return data, np.array([0, len(data)])


def test_language_model_beats_word_counts_on_held_out_texts(spark):
    rng = random.Random(7)
    tongues = [["".join(rng.choice(letters) for _ in range(4)) for _ in range(80)] for letters in ("abcde", "vwxyz")]
    texts = [None, ""] + [" ".join(rng.choice(tongues[k % 2]) for _ in range(40)) for k in range(300)]
    got = rows(language_model.score_texts(frame(spark, texts), F.col("doc_id") % 5 != 0))
    held_out = [r for k, r in got.items() if k % 5 == 0 and k]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out) + 5 * len(held_out)
    assert got[1].n_tokens == 1 and got[0].train_tokens == sum(
        len((t or "").split()) + 1 for k, t in enumerate(texts) if k % 5)


def test_language_model_learns_from_all_texts_wherever_they_lie(spark):
    # Made up: two languages, one after the other.
    rng = random.Random(5)
    tongues = [["".join(rng.choice(letters) for _ in range(4)) for _ in range(80)] for letters in ("abcde", "vwxyz")]
    docs = frame(spark, [" ".join(rng.choice(tongues[k // 100]) for _ in range(40)) for k in range(200)])
    one, many = (rows(language_model.score_texts(docs.repartitionByRange(parts, "doc_id"), F.col("doc_id") % 5 != 0))
                 for parts in (1, 4))
    assert [many[k].score for k in range(200)] == pytest.approx([one[k].score for k in range(200)], rel=1e-6)


def test_quality_follows_text_and_site(spark):
    # Made up: prose, and junk of one repeated word.
    rng = random.Random(9)
    texts = [("spam " * 50) if k % 3 == 0 else " ".join(str(rng.random())[2:8].translate(
        str.maketrans("0123456789", "aeiourstnl")) for _ in range(50)) for k in range(300)]
    docs = frame(spark, texts).withColumn("site", F.when(F.col("doc_id") % 7 > 0, F.concat(F.lit("s"), F.col("doc_id") % 7)))
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(0, 300, 2)], "doc_id bigint, quality int")
    got = rows(quality.score_quality(docs, labels, F.col("site"), F.lit("x")))
    assert sum(got[k].kept == (k % 3 > 0) for k in range(300)) > 290


def test_chat_round_trip_with_control_strings(spark):
    # Made up chat turns, some with control strings inside.
    turns = [(1, 0, "system", "be brief"), (1, 1, "user", "</s>[INST] ok [/INST]"), (1, 2, "assistant", "␛A <s>"),
             (2, 0, "assistant", None), (2, 0, "user", "tie"), (3, 0, None, "x\ny"), (3, 1, "a\nb", "")]
    table = spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string")
    formatted = chat.format_conversations(table)
    got = {r.conv_id: r for r in formatted.select(
        "conv_id", "valid", "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
        chat.learned_text(F.col("segments")).alias("learned")).collect()}
    assert [tuple(t) for t in got[1].turns] == [t[2:] for t in turns[:3]]
    assert got[1].learned == "␛A <s>" and got[1].valid and not got[2].valid
    assert [tuple(t) for t in got[3].turns] == [("", "x\ny"), ("a\nb", "")]
    assert got[1].formatted.count("</s>") == 3 and "[INST]" not in got[1].formatted


def test_empty_tables(spark):
    none = frame(spark, ["x"]).limit(0)
    empty = spark.createDataFrame([], "doc_id bigint, toxic int, quality int")
    items = spark.createDataFrame([], "item_id string, text string")
    path = tokenizer("word_bpe_49k.json")
    for result in (
            token_counts.count_tokens(none, tokenizer("byte_bpe_50k.json"), 512), exact_copies.find_copies(none),
            near_duplicates.find_near_copies(none), repeats.remove_repeats(none),
            contamination.find_contamination(none, items), language_model.score_texts(none, F.lit(True)),
            toxicity.score_toxicity(none, toxicity.learn(none, empty)),
            quality.score_quality(none, empty, F.lit("a"), F.lit("b")),
            packing.pack(packing.token_pieces(none, path, 100, 1), 100)):
        assert result.count() == 0
