"""Token counts of whole texts from a compiled byte-pair tokenizer.

A byte-level BPE vocabulary is compiled to a deterministic transducer.  It
reads a piece byte by byte; each transition is annotated with the tokens that
it adds to the encoding of what has been read.  The state holds, for every
suffix that may still grow into a longer token, the token that ends before it.
That suffices, because an encoding is the right one exactly when all pairs of
neighbouring tokens survive merging, so the last token of a prefix is unique.
States are compiled when first reached and kept for later texts.

Splitting into pieces is a second transducer (see ``pieces``), run over chunks
whose state maps compose through a prefix scan.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from revlens.llm.pieces import GAP, PieceTable, Splitter, code_points, spaced_pieces
from revlens.llm.texts import slices


def byte_alphabet() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one printable character:
    itself where printable, else the next free code point from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


#: With more states than this the transducer starts afresh.
MOST_STATES = 200_000


class CountingTransducer:
    """Bytes of a piece -> number of its tokens."""

    def __init__(self, merges: list[tuple[bytes, bytes]]):
        self.ranks = {pair: k for k, pair in enumerate(merges)}
        self.joined = {a + b for a, b in merges} | {bytes([b]) for b in range(256)}
        self.growing = {t[:k] for t in self.joined for k in range(len(t))}
        self._clear()

    def _clear(self) -> None:
        self.pairs: dict[tuple[bytes, bytes], bool] = {}
        self.states = {((b"", b"", 0),): 0}
        self.parts = [((b"", b"", 0),)]
        self.moves: dict[int, tuple[int, int]] = {}

    def merge(self, piece: bytes) -> list[bytes]:
        """Byte-pair encoding by its definition: the best-ranked pair first."""
        parts = [piece[k:k + 1] for k in range(len(piece))]
        while len(parts) > 1:
            rank, pair = min((self.ranks.get(p, len(self.ranks)), p)
                             for p in zip(parts, parts[1:]))
            if rank == len(self.ranks):
                break
            merged, k = [], 0
            while k < len(parts):
                if tuple(parts[k:k + 2]) == pair:
                    merged.append(parts[k] + parts[k + 1])
                    k += 2
                else:
                    merged.append(parts[k])
                    k += 1
            parts = merged
        return parts

    def stable(self, before: bytes, token: bytes) -> bool:
        """Do the two tokens stay as they are when their bytes are encoded?"""
        key = (before, token)
        if key not in self.pairs:
            self.pairs[key] = self.merge(before + token) == ([before, token] if before else [token])
        return self.pairs[key]

    def compile(self, state: int, byte: int) -> tuple[int, int]:
        """The transition for ``byte``: next state and tokens added."""
        more = [(tail + bytes([byte]), before, count) for tail, before, count in self.parts[state]]
        last, added = next((tail, count + 1) for tail, before, count in more
                           if tail in self.joined and self.stable(before, tail))
        parts = ((b"", last, 0), *((tail, before, count - added)
                                   for tail, before, count in more if tail in self.growing))
        if parts not in self.states:
            self.states[parts] = len(self.parts)
            self.parts.append(parts)
        move = self.moves[state << 8 | byte] = self.states[parts], added
        return move

    def count(self, piece: bytes) -> int:
        if len(self.parts) > MOST_STATES:
            self._clear()
        state = total = 0
        moves = self.moves
        for byte in piece:
            move = moves.get(state << 8 | byte) or self.compile(state, byte)
            state = move[0]
            total += move[1]
        return total


class TokenCounter:
    """Counts the tokens of texts for one ``tokenizers`` JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        if spec["model"]["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError("a byte-level BPE tokenizer is needed")
        alphabet = byte_alphabet()
        plain = [tuple(bytes(alphabet[c] for c in side) for side in
                       (merge if isinstance(merge, list) else merge.split(" ")))
                 for merge in spec["model"]["merges"]]
        self.transducer = CountingTransducer(plain)
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.splitter = Splitter(spaced_pieces, any_case=False)
        self.table = PieceTable(self._encode)

    def _encode(self, pieces: list[str]) -> list[np.ndarray]:
        count = self.transducer.count
        return [np.array([count(p.encode("utf-8"))], np.int32) for p in pieces]

    def counts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokens of each text of a slice."""
        points, first = code_points(data, offsets)
        tokens = np.zeros(len(points) + 1, np.int64)
        for mark in self.special:
            found = np.array([ord(c) for c in mark], np.uint32)
            if len(points) < len(found):
                continue
            at = np.flatnonzero(points[:len(points) - len(found) + 1] == found[0])
            for k in range(1, len(found)):
                at = at[points[at + k] == found[k]]
            for place in at:  # a special string is one token and ends the text before it
                points[place:place + len(found)] = GAP
            tokens[at] = 1
        starts = self.splitter.starts(points)
        ends = np.append(starts[1:], len(points))
        real = points[starts] != GAP
        at, _ = self.table.look_up(points, starts[real], ends[real])
        tokens[starts[real]] += self.table.values[at]
        total = np.zeros(len(tokens) + 1, np.int64)
        np.cumsum(tokens, out=total[1:])
        return np.diff(total[first])


@cache
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, UTF-8 bytes, tokens and whether they exceed ``limit``, per row.

    ``tokenizer`` is a byte-level BPE file in the ``tokenizers`` JSON format
    that every executor can read under that path.  Nothing is added at the
    ends, nothing is truncated, and the file's special strings count as one
    token each.  A null text counts as empty: 0 bytes, 0 tokens.  Rows are
    neither merged nor dropped, whatever the key holds.
    """
    kind = docs.select(key).schema[0].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer)
        for batch in batches:
            for rows, data, offsets in slices(batch):
                tokens = counter.counts(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("key"), pa.array(np.diff(offsets)), pa.array(tokens),
                     pa.array(tokens > limit)],
                    ["key", "n_bytes", "n_tokens", "over_limit"])

    return (docs.select(docs[key].alias("key"), docs[text].cast("string").alias("text"))
            .mapInArrow(count, f"key {kind}, n_bytes bigint, n_tokens bigint, over_limit boolean")
            .withColumnRenamed("key", key))
