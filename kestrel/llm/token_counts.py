"""Count tokens with a finite-state transducer compiled from a BPE vocabulary.

A prefix of a word has one encoding, and it depends on few of its last tokens.
Those make up a state. Reading a byte leads to the next state and changes the
number of tokens by a known amount, so each transition carries that number.
Transitions are compiled when a text first needs them.

Texts are cut into chunks where a new word starts. There the transducer starts
afresh whatever came before, so a chunk maps every state to one state and one
count. Words longer than a chunk may be are cut inside as well. Such a chunk maps
the state that it is entered with to the one it leaves, and nearly always leaves
in the same state however it was entered. So all chunks run side by side in
numpy, those inside words from a guessed state first and then from the state that
the chunk before them left. A prefix sum over the counts composes the chunks into
the counts of whole documents.
"""

from __future__ import annotations

import json
import os
import re
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from kestrel.llm.byte_bpe import WHITE_SPACE, text_slices
from kestrel.llm.common import read_table

#: Tokenizer file of the default vocabulary, in the folder that TOKENIZER_DIR names, and tokens that fit a training window.
TOKENIZER_FILE, TOKEN_LIMIT = "byte_bpe_50k.json", 512
#: Bytes in a chunk, most bytes in one inside a word, and states that are kept before the transducer is compiled anew.
CHUNK_BYTES, WORD_BYTES, MAX_STATES = 64, 1024, 180_000
#: Times that chunks inside words are entered anew side by side, before the rest goes one by one.
ROUNDS = 3
#: Bytes whose chunks run side by side; between such blocks the transducer may be compiled anew, which bounds its states.
BLOCK_BYTES = 1 << 20
OTHER, LETTER, NUMBER, SPACE, BLANK, END = range(6)


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """Class of every character: letter, number, space, other white space or anything else."""
    classes = np.zeros(sys.maxunicode + 1, np.uint8)
    for code in range(sys.maxunicode + 1):
        kind = unicodedata.category(chr(code))[0]
        classes[code] = LETTER if kind == "L" else NUMBER if kind == "N" else OTHER
    classes[[ord(c) for c in WHITE_SPACE]] = BLANK
    classes[32] = SPACE
    return classes


def word_starts(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether a separately encoded word starts at each character; texts stop at `ends`.

    A word is a run of one class with at most one space before it, or a
    contraction. Of white space before a word, the last character stands alone.
    """
    classes = character_classes()[codes]
    classes[ends] = END
    blank = (classes == SPACE) | (classes == BLANK)
    run = np.where(blank, BLANK, classes)
    starts = np.r_[True, run[1:] != run[:-1]]
    before_word = np.flatnonzero(blank[:-1] & ~blank[1:] & (classes[1:] != END))
    starts[before_word] = True
    starts[before_word[classes[before_word] == SPACE] + 1] = False
    quotes = np.flatnonzero((codes == ord("'")) & starts & (classes == OTHER))
    first, second = codes[np.minimum(quotes + 1, len(codes) - 1)], codes[np.minimum(quotes + 2, len(codes) - 1)]
    for ending in ("s", "t", "m", "d", "re", "ve", "ll"):
        at = quotes[(first == ord(ending[0])) & ((second == ord(ending[-1])) | (len(ending) == 1))]
        starts[at + 1] = False
        starts[at + 1 + len(ending)] = True
    return starts


class CountingTransducer:
    """Deterministic transducer over bytes whose transitions carry changes in the number of tokens."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(rest)}
        special = [token["content"] for token in spec.get("added_tokens", [])]
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True)))) if special else None

        def as_bytes(token: str) -> bytes:
            return bytes(byte_of[c] for c in token)

        merges = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.ranks = {(as_bytes(a), as_bytes(b)): rank for rank, (a, b) in enumerate(merges)}
        self.tokens = {as_bytes(token) for token in spec["model"]["vocab"] if token not in special}
        self.prefixes = {token[:n] for token in self.tokens for n in range(len(token))}
        self.adjacent: dict[tuple[bytes, bytes], bool] = {}
        self._restart()

    def _restart(self, *kept: tuple) -> None:
        """Forget all states but the first, where words start, and those given."""
        self.states = list(dict.fromkeys([(b"", ((None, 0),)), *kept]))
        self.numbers = {state: number for number, state in enumerate(self.states)}
        self.next = np.full((1024, 128), -1, np.int32)  # next state and count change + 128, in one number
        self.column, self.bytes = np.full(256, -1), []  # columns of `next` by byte, in the order of their first use

    def _columns(self, data: np.ndarray) -> np.ndarray:
        """The column of each byte; few of the 256 occur."""
        new = np.setdiff1d(data, self.bytes).tolist()
        self.column[new] = range(len(self.bytes), len(self.bytes) + len(new))
        self.bytes += new
        if len(self.bytes) > self.next.shape[1]:
            self.next = np.concatenate([self.next, np.full_like(self.next, -1)], axis=1)
        return self.column[data].astype(np.uint8)

    def _stay_apart(self, left: bytes, right: bytes) -> bool:
        """Whether `left` followed by `right` is encoded as just these two tokens."""
        if (known := self.adjacent.get((left, right))) is None:
            parts = [bytes([b]) for b in left + right]
            while len(parts) > 1:
                rank, at = min((self.ranks.get(pair, len(self.ranks)), n) for n, pair in enumerate(zip(parts, parts[1:])))
                if rank == len(self.ranks):
                    break
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            known = self.adjacent[left, right] = parts == [left, right]
        return known

    def _compile(self, state: int, column: int) -> None:
        """Add the transition of a state by the byte of a column.

        A state holds the bytes that a longer token could still begin with, and
        for each place in them the token that ends there and its number.
        """
        tail, lasts = self.states[state]
        tail += bytes([self.bytes[column]])
        for length in range(len(tail), 0, -1):
            token, (previous, count) = tail[-length:], lasts[length - 1]
            if token in self.tokens and previous != b"" and (previous is None or self._stay_apart(previous, token)):
                break
        change = count + 1
        while tail not in self.prefixes:
            tail = tail[1:]
        reached = ((token, 0), *((t, n - change) for t, n in lasts[:len(tail)]))
        # Places where no token can start any more don't tell states apart.
        reached = tuple(x if tail[len(tail) - n:] in self.prefixes else (b"", 0) for n, x in enumerate(reached))
        number = self.numbers.setdefault((tail, reached), len(self.states))
        if number == len(self.states):
            self.states.append((tail, reached))
            if number == len(self.next):
                self.next = np.concatenate([self.next, np.full_like(self.next, -1)])
        self.next[state, column] = number << 8 | change + 128

    def _run(self, data: np.ndarray, starts: np.ndarray, begin: np.ndarray, end: np.ndarray,
             entered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens in each chunk of `data` and the state it leaves; all chunks take one step at a time."""
        order = np.argsort(begin - end, kind="stable")
        at, lengths = begin[order], (end - begin)[order]
        state, total = entered[order], np.zeros(len(at), np.int64)
        for step in range(lengths[0] if len(lengths) else 0):
            live = int(np.searchsorted(-lengths, -step, "left"))
            place = at[:live] + step
            byte, now = data[place], np.where(starts[place], 0, state[:live])
            reached = self.next[now, byte]
            if (missing := reached < 0).any():
                for key in np.unique(now[missing] << 8 | byte[missing]).tolist():
                    self._compile(key >> 8, key & 255)
                reached = self.next[now, byte]
            state[:live] = reached >> 8
            total[:live] += (reached & 255) - 128
        counts, left = np.empty_like(total), np.empty_like(state)
        counts[order], left[order] = total, state
        return counts, left

    def _compose(self, data: np.ndarray, starts: np.ndarray, begin: np.ndarray, end: np.ndarray,
                 first: int) -> tuple[np.ndarray, int]:
        """Tokens in each chunk, and the last state; `first` is the state that the first chunk is entered with.

        Chunks inside words are entered with the state that the one before left.
        """
        data = self._columns(data)
        entered = np.zeros(len(begin), np.int64)
        entered[0] = first
        counts, left = self._run(data, starts, begin, end, entered)
        inside = np.flatnonzero(~starts[begin[1:]]) + 1
        for _ in range(ROUNDS):
            stale = inside[left[inside - 1] != entered[inside]]
            if not len(stale):
                return counts, int(left[-1])
            entered[stale] = left[stale - 1]
            counts[stale], left[stale] = self._run(data, starts, begin[stale], end[stale], entered[stale])
        # Texts that repeat a few characters never settle, but their chunks and states recur.
        known: dict[tuple[bytes, bytes, int], tuple[int, int]] = {}
        for n in inside.tolist():
            if left[n - 1] != entered[n]:
                chunk, entered[n] = slice(begin[n], end[n]), left[n - 1]
                key = data[chunk].tobytes(), starts[chunk].tobytes(), int(entered[n])
                if key not in known:
                    one = slice(n, n + 1)
                    count, state = self._run(data, starts, begin[one], end[one], entered[one])
                    known[key] = int(count[0]), int(state[0])
                counts[n], left[n] = known[key]
        return counts, int(left[-1])

    def _by_block(self, data: np.ndarray, starts: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Tokens in each chunk, a block of bytes at a time."""
        counts, state = [np.zeros(0, np.int64)], 0
        for chunks in np.split(np.arange(len(begin)), np.flatnonzero(np.diff(begin // BLOCK_BYTES)) + 1) if len(begin) else []:
            if len(self.states) > MAX_STATES:
                self._restart(self.states[state])
                state = len(self.states) - 1
            block = slice(begin[chunks[0]], end[chunks[-1]])
            found, state = self._compose(data[block], starts[block], begin[chunks] - block.start, end[chunks] - block.start, state)
            counts.append(found)
        return np.concatenate(counts)

    def count(self, texts: list[str]) -> np.ndarray:
        """Number of tokens of each text; strings of special tokens count as one token."""
        parts = [self.special.split(text) if self.special else [text] for text in texts]
        joined = "\0".join(part for held in parts for part in held) + "\0"
        lengths = np.array([len(part) for held in parts for part in held])
        ends = np.cumsum(lengths + 1) - 1
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        word = np.flatnonzero(word_starts(codes, ends))
        size = 1 + (codes > 0x7F).astype(np.int64) + (codes > 0x7FF) + (codes > 0xFFFF)
        place = np.cumsum(size) - size
        data, starts = np.frombuffer(joined.encode(), np.uint8), np.zeros(int(place[-1]) + 1, bool)
        starts[place[word]] = True
        stops = place[ends]
        firsts = np.flatnonzero(starts)
        cuts = firsts[np.diff(firsts // CHUNK_BYTES, prepend=-1) > 0]
        begin = np.union1d(cuts, np.r_[0, stops[:-1] + 1])
        begin = begin[~np.isin(begin, stops)]
        stop = stops[np.searchsorted(stops, begin)]
        end = np.minimum(np.r_[begin[1:], len(data)], stop)
        long = np.flatnonzero(end - begin > WORD_BYTES)
        if len(long):
            begin = np.union1d(begin, np.concatenate([np.arange(begin[n], end[n], WORD_BYTES) for n in long]))
            end = np.minimum(np.r_[begin[1:], len(data)], stops[np.searchsorted(stops, begin)])
        sums = np.r_[0, np.cumsum(self._by_block(data, starts, begin, end))]
        by_part = np.diff(sums[np.r_[0, np.searchsorted(begin, stops)]])
        of_text = np.repeat(np.arange(len(texts)), [len(held) for held in parts])
        return np.bincount(of_text, by_part, len(texts)).astype(np.int64) + np.array([len(held) - 1 for held in parts], np.int64)


@lru_cache(maxsize=2)
def load(path: str) -> CountingTransducer:
    """The transducer of a tokenizer file, one in each process."""
    return CountingTransducer(path)


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Tokens of each document's text: doc_id, n_bytes, n_tokens, one row per input row.

    A null text counts as empty and has no tokens. Repeated rows and null ids
    are kept, and other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = load(tokenizer_file)
        for batch in batches:
            for part in text_slices(batch):
                counts = transducer.count([text or "" for text in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("n_bytes"), pa.array(counts)],
                                                 ["doc_id", "n_bytes", "n_tokens"])

    source = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return source.mapInArrow(run, StructType([source.schema["doc_id"], StructField("n_bytes", LongType()), StructField("n_tokens", LongType())]))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and whether it exceeds the training window."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return count_tokens(read_table(spark, data_dir, "documents"), path).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
