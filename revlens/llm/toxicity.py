"""Toxicity scores from a learned lexicon that tolerates misspellings.

Terms are words, or beginnings of words, that occur far more often in documents
labelled toxic.  They form a trie, and a Levenshtein automaton runs over it: each state
is a set of trie nodes with the edits spent on the way there.  States are
determinised when first reached, so matching a word is a walk over a table
that mostly ends after two or three letters.

A hit counts by how well its term tells toxic documents, more where others
are near, and less inside quotation marks.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.near_duplicates import find_near_copies
from revlens.llm.stored import stored
from revlens.llm.texts import ALPHANUMERIC, LOWER, NOT_SPACE, hashes, keep_texts, slices, words

#: At most about this many labelled documents are used to learn from.
LABELLED_ROWS = 20_000
#: Lengths of the beginnings that are counted besides whole words.
SHORTEST_BEGINNING = 4
LONGEST_BEGINNING = 16
#: Ends a term that has to be the whole word.
WHOLE = " "
#: The odds that a document with a term is toxic are at least so many times those
#: of any document.  Unlike a share, this means the same at every toxic rate.
LEAST_ODDS = 8
#: Shorter terms are matched only as they are.
SHORTEST_FUZZY = 5
#: Words to each side in which other hits strengthen a hit.
NEAR_WORDS = 8
QUOTED_SHARE = 0.25
MOST_EVIDENCE = 12.0
MISSPELLED_SHARE = 0.7
QUOTES = (("“", "”"), ("„", "“"), ("«", "»"))
#: A straight quotation mark opens after one of these, or at the start of a text, if
#: no white space follows.
BEFORE_OPENING = b" \t\n\r([{"


class TermAutomaton:
    """Matches words against terms with at most one edit.

    An edit is a letter added, left out, replaced or swapped with the next.  A
    word that begins with a term matches it exactly, unless the term is marked as
    whole.  With an edit, the whole word has to match.
    """

    def __init__(self, terms: list[str]):
        self.terms = [term.removesuffix(WHOLE) for term in terms]
        self.whole = [term.endswith(WHOLE) for term in terms]
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[int] = [-1]
        for number, term in enumerate(self.terms):
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.ends.append(-1)
                node = self.children[node][letter]
            self.ends[node] = number
        self.numbers: dict[frozenset, int] = {}
        self.sets: list[frozenset] = []
        self.exact: list[int] = []
        self.full: list[int] = []
        self.close: list[int] = []
        self.moves: list[dict[str, int]] = []
        self.start = self._state({(0, 0, "")})

    def _state(self, parts: set[tuple[int, int, str]]) -> int:
        """The number of a set of (node, edits, letter owed by a swap)."""
        for node, edits, owed in list(parts):
            if edits == 0 and not owed:  # a letter of the term is left out
                parts |= {(child, 1, "") for child in self.children[node].values()}
        key = frozenset(parts)
        if key not in self.numbers:
            self.numbers[key] = len(self.sets)
            self.sets.append(key)
            ends = [(self.ends[node], edits) for node, edits, owed in key
                    if not owed and self.ends[node] >= 0]
            self.exact.append(max((n for n, edits in ends if edits == 0 and not self.whole[n]), default=-1))
            self.full.append(max((n for n, edits in ends if edits == 0), default=-1))
            self.close.append(max((n for n, _ in ends if len(self.terms[n]) >= SHORTEST_FUZZY),
                                  default=-1))
            self.moves.append({})
        return self.numbers[key]

    def _move(self, state: int, letter: str) -> int:
        parts = set()
        for node, edits, owed in self.sets[state]:
            if owed:
                if owed == letter:
                    parts.add((node, edits, ""))
                continue
            children = self.children[node]
            if letter in children:
                parts.add((children[letter], edits, ""))
            if edits == 0:
                parts.add((node, 1, ""))  # the word has a letter too many
                for other, child in children.items():
                    parts.add((child, 1, ""))  # one letter stands for another
                    if letter in self.children[child]:
                        parts.add((self.children[child][letter], 1, other))  # two are swapped
        to = self.moves[state][letter] = self._state(parts) if parts else -1
        return to

    def match(self, word: str) -> tuple[int, int] | None:
        """The term's number and the edits, or None."""
        state, moves = self.start, self.moves
        for letter in word:
            to = moves[state].get(letter)
            state = self._move(state, letter) if to is None else to
            if state < 0:
                return None
            if self.exact[state] >= 0:
                return self.exact[state], 0
        if self.full[state] >= 0:
            return self.full[state], 0
        return (self.close[state], 1) if self.close[state] >= 0 else None


def _places(raw: bytes, mark: str) -> np.ndarray:
    data, own = np.frombuffer(raw, np.uint8), mark.encode("utf-8")
    at = np.flatnonzero(data[:max(len(data) - len(own) + 1, 0)] == own[0])
    for k in range(1, len(own)):
        at = at[data[at + k] == own[k]]
    return at


def in_quotes(raw: bytes, offsets: np.ndarray, text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which words stand between an opening mark and its closing one.

    Marks count from the start of the text to its end, however far they are.
    """
    out = np.zeros(len(text), bool)
    straight = _places(raw, '"')
    data = np.frombuffer(raw, np.uint8)
    before, after = data[np.maximum(straight - 1, 0)], data[np.minimum(straight + 1, len(data) - 1)]
    opens = (np.isin(straight, offsets) | np.isin(before, list(BEFORE_OPENING))) & NOT_SPACE[after] & ~np.isin(
        straight + 1, offsets)
    for opening, closing in [(straight[opens], straight[~opens]), *((_places(raw, a), _places(raw, b)) for a, b in QUOTES)]:
        if not len(opening) or not len(closing):
            continue
        last = [np.where(k > 0, marks[np.maximum(k - 1, 0)], -1)
                for marks in (opening, closing) for k in [np.searchsorted(marks, starts)]]
        following = np.searchsorted(closing, ends)
        closed = (following < len(closing)) & (closing[np.minimum(following, len(closing) - 1)] < offsets[text + 1])
        out |= (last[0] >= offsets[text]) & (last[0] > last[1]) & closed
    return out


def find_hits(automaton: TermAutomaton, data: np.ndarray,
              offsets: np.ndarray) -> list[list[tuple[int, int, float]]]:
    """For each text: (term, edits, context factor) of every hit."""
    lowered = LOWER[data]
    starts, ends, first = words(lowered, offsets, ALPHANUMERIC)
    out: list[list[tuple[int, int, float]]] = [[] for _ in range(len(offsets) - 1)]
    if not len(starts):
        return out
    _, where, back = np.unique(hashes(lowered, starts, ends), return_index=True, return_inverse=True)
    raw = lowered.tobytes()
    term = np.full(len(where), -1)
    edits = np.zeros(len(where), int)
    for k, (a, b) in enumerate(zip(starts[where].tolist(), ends[where].tolist())):
        found = automaton.match(raw[a:b].decode("utf-8", "replace").lower())
        if found:
            term[k], edits[k] = found
    at = np.flatnonzero(term[back] >= 0)
    text = np.searchsorted(first, at, "right") - 1
    near = np.zeros(len(at))
    for step in (1, 2):  # hits are in order, so the nearest ones are neighbours
        close = (at[step:] - at[:-step] <= NEAR_WORDS) & (text[step:] == text[:-step])
        near[step:] += close
        near[:-step] += close
    context = (1 + near / 4) * np.where(in_quotes(raw, offsets, text, starts[at], ends[at]), QUOTED_SHARE, 1.0)
    for row, *hit in zip(text.tolist(), term[back[at]].tolist(), edits[back[at]].tolist(), context.tolist()):
        out[row].append(tuple(hit))
    return out


@dataclass
class ToxicityModel:
    """Terms, the weight of each with 0 and 1 edits, and a logistic curve."""

    terms: list[str]
    weights: np.ndarray = field(default_factory=lambda: np.zeros((0, 2)))
    base: float = -3.0
    slope: float = 1.0

    def evidence(self, hits: list[tuple[int, int, float]]) -> float:
        return min(MOST_EVIDENCE, sum(self.weights[t, e] * c for t, e, c in hits))

    def score(self, hits: list[tuple[int, int, float]]) -> float:
        return 1 / (1 + math.exp(-(self.base + self.slope * self.evidence(hits))))


def _beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of each class that hold each word, and a word with each beginning."""
    for batch in batches:
        for rows, data, offsets in slices(batch):
            lowered = LOWER[data]
            starts, ends, first = words(lowered, offsets, ALPHANUMERIC)
            raw = lowered.tobytes()
            counts: tuple[Counter, Counter] = Counter(), Counter()
            for k, label in enumerate(rows.column("label").to_pylist()):
                span = slice(first[k], first[k + 1])
                found = {raw[a:b].decode("utf-8").lower()
                         for a, b in zip(starts[span].tolist(), ends[span].tolist())}
                counts[label].update({w[:n] for w in found for n in range(
                    SHORTEST_BEGINNING, min(len(w), LONGEST_BEGINNING) + 1)} | {w + WHOLE for w in found})
            stems = list(counts[0].keys() | counts[1].keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array(stems, pa.string()), pa.array([counts[1][s] for s in stems], pa.int64()),
                 pa.array([counts[0][s] for s in stems], pa.int64())], ["stem", "toxic", "clean"])


def choose_terms(found: list[tuple[str, int, int]], toxic: int, clean: int) -> list[tuple[str, int, int]]:
    """Terms that chance can't explain, without ones that others imply.

    A term passes if so toxic a set of documents would be expected less than 0.05
    times among all that were counted.  Whole words come after beginnings, which
    also find the word's other forms.
    """
    rate = toxic / max(toxic + clean, 1)
    sure = []
    for stem, t, c in found:
        share = t / (t + c)
        gain = t * math.log(share / rate) + (c and c * math.log((1 - share) / (1 - rate)))
        if t * clean > LEAST_ODDS * c * toxic and gain > math.log(20 * len(found)):
            sure.append((stem.endswith(WHOLE), -round(share, 2), -t, -len(stem), stem, c))
    chosen: list[tuple[str, int, int]] = []
    for _, _, t, _, stem, c in sorted(sure):
        if not any(stem.startswith(s) or s.startswith(stem) for s, _, _ in chosen):
            chosen.append((stem, -t, c))
    return chosen


def learn(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS, key: str = "doc_id",
          text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Learn a model from labelled documents.

    ``labels`` has one row per ``key`` with ``label`` 0 or 1; others are
    ignored.  Of many labels about ``rows`` are used, chosen by a hash of the
    key; copies and near copies of a text with the same label count once, so that
    words which only they share are no terms.  Without labels of both kinds the
    model has no terms.
    """
    known = labels.select(labels[key].alias("key"), labels[label].cast("int").alias("label")).where(
        "key is not null and label in (0, 1)")
    share = max(1, -(-known.count() // rows))
    chosen = known.where(F.pmod(F.xxhash64("key"), F.lit(share)) == 0)
    sample = stored(docs.select(docs[key].alias("key"), docs[text].cast("string").alias("text"))
                    .join(F.broadcast(chosen), "key").dropDuplicates(["text", "label"])
                    .withColumn("row", F.monotonically_increasing_id()), "toxicity-sample")
    groups = find_near_copies(sample, key="row").select("row", "component_id")
    firsts = stored(sample.select("row", "label").join(groups, "row").groupBy("component_id", "label")
                    .agg(F.min("row").alias("row")).select("row"), "toxicity-sample")
    sample = sample.join(F.broadcast(firsts), "row")
    sizes = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return ToxicityModel([])
    counts = (sample.mapInArrow(_beginnings, "stem string, toxic bigint, clean bigint")
              .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
              .where("toxic >= 3"))
    found = [tuple(r) for r in counts.where(F.col("toxic") * clean > F.col("clean") * toxic).collect()]
    terms = choose_terms(found, toxic, clean)
    if not terms:
        return ToxicityModel([])  # without evidence no document is called toxic
    model = ToxicityModel([t for t, _, _ in terms])
    hits = _with_hits(sample, model.terms, "label int").where("size(hits) > 0").collect()
    odds = math.log(toxic / clean)
    close: tuple[Counter, Counter] = Counter(), Counter()
    for row in hits:
        if not any(h.edits == 0 for h in row.hits):
            close[row.label].update({h.term for h in row.hits})
    exact = np.array([math.log((t + 0.5) / (c + 0.5)) - odds for _, t, c in terms])
    t, c = (np.array([counts[k] for k in range(len(terms))]) for counts in (close[1], close[0]))
    # Misspelled terms count for less, until the labels say how much.
    weak = (MISSPELLED_SHARE * exact * 2 + (np.log((t + 0.5) / (c + 0.5)) - odds) * (t + c)) / (2 + t + c)
    model.weights = np.stack([exact, weak], axis=1).clip(0)
    seen = [(model.evidence([tuple(h) for h in row.hits]), row.label) for row in hits]
    silent = [toxic - sum(y for _, y in seen), clean - sum(1 - y for _, y in seen)]
    model.base, model.slope = fit_curve(seen, silent)
    return model


def fit_curve(seen: list[tuple[float, int]], silent: list[int]) -> tuple[float, float]:
    """Logistic regression of the label on the evidence, by Newton's steps.

    ``silent`` counts toxic and clean documents without any evidence.
    """
    x = np.array([e for e, _ in seen] + [0.0, 0.0])
    y = np.array([label for _, label in seen] + [1, 0], float)
    n = np.append(np.ones(len(seen)), np.maximum(silent, 0.5))
    both = np.stack([np.ones(len(x)), x])
    b = np.array([-3.0, 1.0])
    ridge = np.diag([0.01, 0.5])
    for _ in range(50):
        p = 1 / (1 + np.exp(-(b @ both)))
        slope = both @ (n * (y - p)) - ridge @ (b - [-3.0, 1.0])
        curve = (both * (n * p * (1 - p))) @ both.T + ridge
        step = np.linalg.solve(curve, slope)
        b = b + step.clip(-1, 1)
        if np.abs(step).max() < 1e-8:
            break
    return float(b[0]), float(max(b[1], 0.0))


def _with_hits(docs: DataFrame, terms: list[str], others: str) -> DataFrame:
    names = [part.split()[0] for part in others.split(", ")]
    kind = pa.list_(pa.struct([("term", pa.int32()), ("edits", pa.int32()), ("context", pa.float64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = TermAutomaton(terms)
        for batch in batches:
            for rows, data, offsets in slices(batch):
                hits = [[dict(zip(("term", "edits", "context"), h)) for h in found]
                        for found in find_hits(automaton, data, offsets)]
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(n) for n in names), pa.array(hits, kind)], [*names, "hits"])

    return docs.select("text", *names).mapInArrow(
        scan, f"{others}, hits array<struct<term:int,edits:int,context:double>>")


def score_toxicity(docs: DataFrame, model: ToxicityModel, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """``key``, ``score`` from 0 to 1, ``predicted`` 0 or 1 and ``n_hits``.

    Null and empty texts have no hits and get the score of a document without
    evidence.
    """
    kind = docs.select(key).schema[0].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = TermAutomaton(model.terms)
        for batch in batches:
            for rows, data, offsets in slices(batch):
                hits = find_hits(automaton, data, offsets)
                scores = np.array([model.score(h) for h in hits])
                yield pa.RecordBatch.from_arrays(
                    [rows.column("key"), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32)),
                     pa.array([len(h) for h in hits], pa.int32())],
                    ["key", "score", "predicted", "n_hits"])

    return (docs.select(docs[key].alias("key"), docs[text].cast("string").alias("text"))
            .mapInArrow(score, f"key {kind}, score double, predicted int, n_hits int")
            .withColumnRenamed("key", key))


def drop_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that the model doesn't call toxic, with all their columns."""
    def judge():
        automaton = TermAutomaton(model.terms)
        return lambda data, offsets: np.array([model.score(h) < 0.5 for h in find_hits(automaton, data, offsets)], bool)

    return keep_texts(docs, text, judge)
