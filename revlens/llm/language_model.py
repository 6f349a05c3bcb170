"""A hidden Markov language model over word classes.

The log probability of a text is that of its sequence of word classes under a
hidden Markov model, plus that of each word within its class.  Word counts
come from the whole training corpus.  Baum-Welch training adds up expected
counts over all partitions in every pass; a scaled forward recursion then
computes the likelihood of whole texts exactly.  Long texts are cut into chunks
whose transfer matrices are found side by side and then multiplied.

Texts are encoded once, in blocks of a few megabytes with a vocabulary of
their own.  Only one row per block and distinct word is shuffled to count
words, so a frequent word is no hot key.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.stored import stored, stored_by
from revlens.llm.texts import LOWER, NOT_SPACE, hashes, mixed, slices, words

BLOCK_BYTES = 8 << 20
STATES = 8
PASSES = 3
#: Frequent words have classes of their own; others share one by their ending.
FREQUENT = 1000
ENDINGS = 2048
CLASSES = FREQUENT + ENDINGS + 1
END_WORD = np.uint64(0)
#: For training, long texts are cut into segments of this many tokens.
SEGMENT = 256
#: Segments with together about this many tokens are trained on at a time.
PORTION = 1 << 20
#: To score longer texts, the transfer matrices of chunks of this many tokens are multiplied.
CHUNK = 2048
#: Passes over a sample of about this many tokens give training its first guess.
SAMPLE_TOKENS = 200_000
SAMPLE_PASSES = 30

ENCODED = ("block bigint, keys array<{key}>, learned array<boolean>, marks array<bigint>, sizes array<bigint>, "
           "tokens binary, hashes array<bigint>, endings array<int>, counts array<bigint>")


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per block: its texts as numbers in the block's vocabulary."""
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        for rows, data, offsets in slices(batch, limit=BLOCK_BYTES):
            data = LOWER[data]
            starts, ends, first = words(data, offsets, NOT_SPACE)
            ending = data[ends - 1].astype(np.uint64)
            for back in (2, 3):
                there = ends - starts >= back
                ending = ending << np.uint64(8) | np.where(there, data[ends - np.where(there, back, 1)], 0).astype(np.uint64)
            found = np.insert(np.maximum(hashes(data, starts, ends), 1), first[1:], END_WORD)
            ending = np.insert((mixed(ending) % np.uint64(ENDINGS)).astype(np.int32), first[1:], ENDINGS)
            known, where, tokens = np.unique(found, return_index=True, return_inverse=True)
            sizes = np.diff(first) + 1
            learned = rows.column("learned").to_numpy(zero_copy_only=False).astype(bool)
            counts = np.bincount(tokens[np.repeat(learned, sizes)], minlength=len(known))
            one = lambda values, kind: pa.array([values], pa.list_(kind))
            yield pa.RecordBatch.from_arrays(
                [pa.array([block]), pa.array([rows.column("key").to_pylist()], pa.list_(rows.schema.field("key").type)),
                 one(learned, pa.bool_()), one(rows.column("mark").to_numpy(), pa.int64()), one(sizes, pa.int64()),
                 pa.array([tokens.astype("<u4").tobytes()], pa.binary()), one(known.view(np.int64), pa.int64()),
                 one(ending[where], pa.int32()), one(counts, pa.int64())],
                ["block", "keys", "learned", "marks", "sizes", "tokens", "hashes", "endings", "counts"])
            block += 1


@dataclass
class Block:
    """The classes and counts of a block's tokens, text after text."""

    keys: pa.Array
    learned: np.ndarray
    marks: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray
    classes: np.ndarray
    counts: np.ndarray
    firsts: np.ndarray

    @classmethod
    def read(cls, row: dict, frequent: np.ndarray) -> Block:
        found = np.array(row["hashes"], np.int64)
        ending = np.array(row["endings"], np.int64)
        at = np.minimum(np.searchsorted(frequent, found), max(len(frequent) - 1, 0))
        own = frequent[at] == found if len(frequent) else np.zeros(len(found), bool)
        own &= ending < ENDINGS
        total = np.array(row["totals"], np.int64)
        return cls(row["keys"], np.array(row["learned"], bool), np.array(row["marks"], np.int64),
                   np.array(row["sizes"], np.int64),
                   np.frombuffer(row["tokens"], "<u4").astype(np.int64),
                   np.where(own, ENDINGS + 1 + at, ending), total >> 1, total & 1)


@dataclass
class HiddenMarkov:
    """``start`` and ``move`` probabilities, and ``emit[class, state]``."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @classmethod
    def guess(cls, seed: int = 1) -> HiddenMarkov:
        rng = np.random.default_rng(seed)
        emit = rng.uniform(0.5, 1.5, (CLASSES, STATES))
        return cls(np.full(STATES, 1 / STATES), np.full((STATES, STATES), 0.1 / STATES) + 0.9 * np.eye(STATES),
                   emit / emit.sum(axis=0))

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> HiddenMarkov:
        """Probabilities from ``counts``, with a little added to each."""
        start, move, emit = cls.parts(counts)
        start, move, emit = start + 0.1, move + 0.1, emit + 0.01
        return cls(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))

    @staticmethod
    def parts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        start, move, emit = np.split(counts, [STATES, STATES + STATES ** 2])
        return start, move.reshape(STATES, STATES), emit.reshape(CLASSES, STATES)

    def forward(self, seen: np.ndarray, begins: np.ndarray, sizes: np.ndarray,
                trace: np.ndarray | None = None, scales: np.ndarray | None = None) -> np.ndarray:
        """Natural log probability of each class sequence ``seen[begin:begin + size]``.

        ``sizes`` fall, so the sequences that go on are always the first ones.
        """
        logs = np.zeros(len(sizes))
        state = np.repeat(self.start[None], len(sizes), axis=0)
        rising = -sizes
        for t in range(int(sizes[0]) if len(sizes) else 0):
            n = int(np.searchsorted(rising, -t))
            at = begins[:n] + t
            state = (state[:n] @ self.move if t else state[:n]) * self.emit[seen[at]]
            scale = state.sum(axis=1)
            state /= scale[:, None]
            logs[:n] += np.log(scale)
            if trace is not None:
                trace[at] = state
                scales[at] = scale
        return logs

    def transfers(self, chunks: np.ndarray) -> np.ndarray:
        """For each row of classes, the log probability of seeing it and ending in
        one state after another state."""
        logs = np.zeros((len(chunks), STATES))
        state = np.repeat(np.eye(STATES)[None], len(chunks), axis=0)
        for seen in chunks.T:
            state = (state @ self.move) * self.emit[seen][:, None]
            scale = state.sum(axis=2)
            state /= scale[:, :, None]
            logs += np.log(scale)
        return logs[:, :, None] + np.log(np.maximum(state, np.finfo(float).tiny))

    def long_forward(self, seen: np.ndarray) -> float:
        """Like ``forward`` for one long sequence, in steps of whole chunks."""
        first = 1 + (len(seen) - 1) % CHUNK
        trace, scales = np.zeros((first, STATES)), np.ones(first)
        total = self.forward(seen[:first], np.zeros(1, np.int64), np.array([first]), trace, scales)[0]
        state = trace[-1]
        chunks = seen[first:].reshape(-1, CHUNK)
        for part in range(0, len(chunks), CHUNK):
            for transfer in self.transfers(chunks[part:part + CHUNK]):
                top = transfer.max()
                state = state @ np.exp(transfer - top)
                scale = state.sum()
                state /= scale
                total += top + np.log(scale)
        return float(total)

    def score(self, seen: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Natural log probability of each sequence, in any order of sizes."""
        order = np.argsort(-sizes, kind="stable")
        long = int(np.count_nonzero(sizes > 2 * CHUNK))
        logs = np.empty(len(sizes))
        for k in order[:long]:
            logs[k] = self.long_forward(seen[begins[k]:begins[k] + sizes[k]])
        rest = order[long:]
        logs[rest] = self.forward(seen, begins[rest], sizes[rest])
        return logs

    def expected(self, seen: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Baum-Welch: expected counts of starts, moves and emissions.

        ``seen`` holds the sequences one after the other; their ``sizes`` fall.
        """
        begins = np.cumsum(sizes) - sizes
        trace, scales = np.zeros((len(seen), STATES)), np.ones(len(seen))
        self.forward(seen, begins, sizes, trace, scales)
        moves = np.zeros((STATES, STATES))
        ahead = np.ones((len(sizes), STATES))
        rising = -sizes
        for t in range(int(sizes[0]) - 1 if len(sizes) else -1, -1, -1):
            on = int(np.searchsorted(rising, -(t + 1)))  # these have a token after this one
            at = begins[:on] + t
            later = ahead[:on] * self.emit[seen[at + 1]] / scales[at + 1][:, None]
            moves += trace[at].T @ later
            ahead[:on] = later @ self.move.T
            trace[at] *= ahead[:on]
        emits = [np.bincount(seen, trace[:, k], CLASSES) for k in range(STATES)]
        return np.concatenate([trace[begins].sum(axis=0), (moves * self.move).ravel(),
                               np.stack(emits, axis=1).ravel()])


def segments(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Begin and size of the training segments, longest first."""
    begins = (np.cumsum(block.sizes) - block.sizes)[block.learned]
    sizes = block.sizes[block.learned]
    count = -(-sizes // SEGMENT)
    part = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
    cut = np.minimum(SEGMENT, np.repeat(sizes, count) - part * SEGMENT)
    order = np.argsort(-cut, kind="stable")
    return (np.repeat(begins, count) + part * SEGMENT)[order], cut[order]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for k in range(len(batch)):
            row = {name: column[k] for name, column in zip(batch.schema.names, batch.columns)}
            yield {name: value.as_py() if name in ("block", "tokens") else value.values if name == "keys"
                   else value.values.to_numpy(zero_copy_only=False) for name, value in row.items()}


def frequent_words(corpus: DataFrame) -> np.ndarray:
    """Sorted hashes of the words that occur most often in all training texts."""
    # Each word has its total in every block that holds it, and an odd one in the first.
    top = (corpus.select(F.explode(F.arrays_zip("hashes", "totals")).alias("word")).select("word.*")
           .where((F.col("totals") % 2 == 1) & (F.col("totals") > 1) & (F.col("hashes") != int(END_WORD)))
           .orderBy(F.desc("totals"), "hashes").limit(FREQUENT).collect())
    return np.sort(np.array([r.hashes for r in top], np.int64))


def first_guess(corpus: DataFrame, frequent: np.ndarray) -> HiddenMarkov:
    """A first model, from segments that a hash draws from all training texts."""
    total = (corpus.select(F.explode(F.arrays_zip("learned", "sizes")).alias("text"))
             .where("text.learned").agg(F.sum("text.sizes")).first()[0])
    if not total:
        return HiddenMarkov.guess()
    share = SAMPLE_TOKENS / total

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block = Block.read(row, frequent)
            begins, sizes = segments(block)
            first = np.cumsum(block.sizes) - block.sizes
            text = np.searchsorted(first, begins, "right") - 1
            part = ((begins - first[text]) // SEGMENT).astype(np.uint64)
            mark = mixed(block.marks[text].view(np.uint64) + mixed(part + np.uint64(1)))
            drawn = np.flatnonzero((mark >> np.uint64(11)) * 2.0 ** -53 < share)
            seen = [block.classes[block.tokens[a:a + n]] for a, n in zip(begins[drawn], sizes[drawn])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(mark[drawn].view(np.int64)), pa.array(seen, pa.list_(pa.int32()))], ["mark", "seen"])

    # Rows that repeat a key and its text have the same marks; they count once here.
    sample = corpus.mapInArrow(draw, "mark bigint, seen array<int>").dropDuplicates(["mark"]).collect()
    sample.sort(key=lambda r: (-len(r.seen), r.mark))
    sizes = np.array([len(r.seen) for r in sample], np.int64)
    seen = np.array([c for r in sample for c in r.seen], np.int64)
    model = HiddenMarkov.guess()
    for _ in range(SAMPLE_PASSES if len(sample) else 0):
        model = HiddenMarkov.from_counts(model.expected(seen, sizes))
    return model


def baum_welch(corpus: DataFrame, frequent: np.ndarray, model: HiddenMarkov) -> np.ndarray:
    """Expected counts over the whole corpus, and after them each class's
    number of different words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(STATES + STATES ** 2 + CLASSES * STATES + CLASSES)
        for row in _rows(batches):
            block = Block.read(row, frequent)
            begins, sizes = segments(block)
            for part in np.array_split(np.arange(len(sizes)), -(-int(sizes.sum()) // PORTION) or 1):
                own = sizes[part]
                at = np.repeat(begins[part] - np.cumsum(own) + own, own) + np.arange(int(own.sum()))
                total[:-CLASSES] += model.expected(block.classes[block.tokens[at]], own)
            new = (block.firsts == 1) & (block.counts > 0)
            total[-CLASSES:] += np.bincount(block.classes[new], minlength=CLASSES)
        yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.float64()))], ["counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(STATES + STATES ** 2 + CLASSES * STATES + CLASSES)
        for row in _rows(batches):
            total += row["counts"]
        yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.float64()))], ["counts"])

    # Tasks add up vectors before Spark adds up their parts, of which a vector has many.
    parts = math.isqrt(int(corpus.sparkSession.conf.get("spark.sql.shuffle.partitions"))) + 1
    sums = (corpus.mapInArrow(count, "counts array<double>").repartition(parts)
            .mapInArrow(add, "counts array<double>").select(F.posexplode("counts"))
            .groupBy("pos").agg(F.sum("col").alias("total")).toPandas())
    out = np.zeros(STATES + STATES ** 2 + CLASSES * STATES + CLASSES)
    out[sums["pos"]] = sums["total"]
    return out


def score_texts(docs: DataFrame, learned: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Train on the rows where ``learned`` holds, and score all rows.

    Tokens are words between ASCII white space, A-Z lower-cased, and one end
    per text.  Per row: ``n_tokens``; ``n_known`` of them occur in training
    texts; ``train_tokens``; ``base_score``, the log10 probability under
    smoothed word counts alone; and ``score``, that under the model.  A null or
    empty text is its end alone.  With nothing to learn from, all words are
    unknown.
    """
    kind = docs.select(key).schema[0].dataType.simpleString()
    rows = docs.select(docs[key].alias("key"), docs[text].cast("string").alias("text"),
                       F.coalesce(learned, F.lit(False)).alias("learned"),
                       F.xxhash64(docs[key], docs[text].cast("string")).alias("mark"))
    encoded = stored_by(rows.mapInArrow(_encode, ENCODED.format(key=kind)), "block", "language-model")
    same = Window.partitionBy("hash")
    counted = (encoded.select("block", F.posexplode(F.arrays_zip("hashes", "counts")))
               .select("block", "pos", F.col("col.hashes").alias("hash"), F.col("col.counts").alias("count"))
               .select("block", "pos", (F.sum("count").over(same) * 2
                                        + (F.row_number().over(same.orderBy("block")) == 1).cast("int")).alias("total")))
    totals = counted.groupBy("block").agg(
        F.array_sort(F.collect_list(F.struct("pos", "total"))).alias("totals"))
    corpus = stored(encoded.drop("counts").join(totals.select("block", "totals.total"), "block")
                    .withColumnRenamed("total", "totals"), "language-model")
    frequent = frequent_words(corpus)
    model = first_guess(corpus, frequent)
    for _ in range(PASSES):
        counts = baum_welch(corpus, frequent, model)
        model = HiddenMarkov.from_counts(counts[:-CLASSES])
    kinds = counts[-CLASSES:]
    sizes = np.round(HiddenMarkov.parts(counts[:-CLASSES])[2].sum(axis=1))
    n_train, n_words = int(round(sizes.sum())), int(kinds.sum())
    within = np.log10(sizes + kinds + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block = Block.read(row, frequent)
            begins = np.cumsum(block.sizes) - block.sizes
            logs = model.score(block.classes[block.tokens], begins, block.sizes)
            each = np.log10(block.counts + 1.0)
            base = np.add.reduceat(each[block.tokens], begins)
            inner = base - np.add.reduceat(within[block.classes][block.tokens], begins)
            known = np.add.reduceat((block.counts > 0)[block.tokens].astype(np.int64), begins)
            yield pa.RecordBatch.from_arrays(
                [row["keys"], pa.array(block.sizes), pa.array(known),
                 pa.array(np.full(len(logs), n_train)),
                 pa.array(base - block.sizes * np.log10(n_train + n_words + 1.0)),
                 pa.array(logs / np.log(10) + inner)],
                ["key", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return (corpus.mapInArrow(score, f"key {kind}, n_tokens bigint, n_known bigint, train_tokens bigint, "
                                     "base_score double, score double")
            .withColumnRenamed("key", key))
