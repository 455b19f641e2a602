"""Byte-level BPE encoding and decoding with numpy matrices.

A text is split by the vocabulary's pattern, and each distinct piece is encoded
once. Pieces of similar length form the rows of one padded matrix of token ids.
In each round every row merges its leftmost pair of the lowest rank; the matrix
then shrinks by a column, and rows without a pair left are taken out.
"""

from __future__ import annotations

import base64
import os
import re
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from kestrel.llm.common import read_table

#: Rank file of the default vocabulary, in the folder that TOKENIZER_DIR names.
RANK_FILE = "byte_bpe_50k.tiktoken"
#: Characters that are split at once, distinct pieces that a worker remembers, and rows of one matrix.
SLICE_CHARS, REMEMBERED, MATRIX_ROWS = 2_000_000, 400_000, 1 << 15
#: Pieces longer than this merge all their pairs of the lowest rank in one round.
LONG_PIECE = 512
#: Every white-space character, so that the string serves as a list and inside a regex class.
WHITE_SPACE = "".join(map(chr, (*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))
NO_PAIR = np.iinfo(np.int32).max


def _ranges(kind: str, last: int) -> str:
    """Regular-expression ranges of the characters up to `last` whose Unicode category starts with `kind`."""
    found = (c for c in range(last + 1) if unicodedata.category(chr(c))[0] == kind)
    runs = ([c for _, c in run] for _, run in groupby(enumerate(found), lambda x: x[1] - x[0]))
    return "".join(f"{re.escape(chr(r[0]))}-{re.escape(chr(r[-1]))}" for r in runs)


@lru_cache(maxsize=2)
def split_pattern(last: int = sys.maxunicode) -> re.Pattern:
    """Contractions, then words, numbers and other signs with at most one space before, then white space.

    `last` is the largest character that texts may hold; small sets match faster.
    """
    letters, numbers = _ranges("L", last), _ranges("N", last)
    return re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{numbers}]+| ?[^{WHITE_SPACE}{letters}{numbers}]+"
                      f"|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+")


def split(text: str) -> list[str]:
    """The pieces of a text that are encoded separately."""
    narrow = len(text.encode("utf-16-le")) == 2 * len(text)
    return split_pattern(0xFFFF if narrow else sys.maxunicode).findall(text)


class PairTable:
    """Ranks of mergeable token pairs in an open-addressing hash table of numpy arrays."""

    def __init__(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray) -> None:
        self.bits = max(8, int(len(rank) * 3).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.ranks = np.full(1 << self.bits, NO_PAIR, np.int32)
        keys = left.astype(np.int64) << 32 | right
        slots, rank = self._slot(keys), rank.astype(np.int32)
        while len(keys):
            free = np.flatnonzero(self.keys[slots] == -1)
            placed = free[np.unique(slots[free], return_index=True)[1]]
            self.keys[slots[placed]], self.ranks[slots[placed]] = keys[placed], rank[placed]
            waiting = np.ones(len(keys), bool)
            waiting[placed] = False
            keys, rank = keys[waiting], rank[waiting]
            slots = slots[waiting]
            slots = np.where(self.keys[slots] == -1, slots, slots + 1 & len(self.keys) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, NO_PAIR where it can't merge."""
        keys = left.astype(np.int64).ravel() << 32 | right.ravel()
        slots = self._slot(keys)
        at = self.keys[slots]
        out = np.where(at == keys, self.ranks[slots], NO_PAIR)
        open_ = np.flatnonzero((at != keys) & (at != -1))
        while len(open_):
            slots[open_] = slots[open_] + 1 & len(self.keys) - 1
            at = self.keys[slots[open_]]
            hit = open_[at == keys[open_]]
            out[hit] = self.ranks[slots[hit]]
            open_ = open_[(at != keys[open_]) & (at != -1)]
        return out.reshape(left.shape)


class ByteBpe:
    """Encoder and decoder for one rank file (base64 token and rank per line)."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as lines:
            self.ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        pairs = [(self.ids[t[:i]], self.ids[t[i:]], rank) for t, rank in self.ids.items()
                 for i in range(1, len(t)) if t[:i] in self.ids and t[i:] in self.ids]
        self.pairs = PairTable(*np.array(pairs, np.int64).reshape(-1, 3).T)
        self.single = np.array([self.ids.get(bytes([b]), -1) for b in range(256)], np.int32)
        tokens = [b""] * (max(self.ids.values()) + 1)
        for token, rank in self.ids.items():
            tokens[rank] = token
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.seen: dict[str, bytes] = {}

    def _merge_long(self, ids: np.ndarray) -> np.ndarray:
        """One long piece; of equal pairs that overlap, the left one merges."""
        while len(ids) > 1:
            ranks = self.pairs.find(ids[:-1], ids[1:])
            if (best := ranks.min()) == NO_PAIR:
                break
            at = np.flatnonzero(ranks == best)
            run = np.flatnonzero(np.r_[True, np.diff(at) > 1])
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.r_[run, len(at)]))) % 2 == 0]
            ids[at] = best
            ids = np.delete(ids, at + 1)
        return ids

    def _merge_rows(self, ids: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Merge padded rows (-1 at the end); finished rows come as (row numbers, ids)."""
        done, number = [], np.arange(len(ids))
        ranks = self.pairs.find(ids[:, :-1], ids[:, 1:])
        while len(ids):
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(ids), int)
            best = ranks[np.arange(len(ids)), at] if ranks.shape[1] else np.full(len(ids), NO_PAIR)
            live = best != NO_PAIR
            if not live.all():
                done.append((number[~live], ids[~live]))
                ids, ranks, number, at, best = ids[live], ranks[live], number[live], at[live], best[live]
                if not len(ids):
                    break
            rows, column = np.arange(len(ids)), np.arange(ids.shape[1] - 1)
            ids = np.where(column <= at[:, None], ids[:, :-1], ids[:, 1:])
            ids[rows, at] = best
            ranks = np.where(column[:-1] < at[:, None], ranks[:, :-1], ranks[:, 1:])
            for shift in (-1, 0):
                near = np.flatnonzero((at + shift >= 0) & (at + shift < ranks.shape[1]))
                place = at[near] + shift
                ranks[near, place] = self.pairs.find(ids[near, place], ids[near, place + 1])
        return done

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids of each piece as little-endian unsigned 32-bit integers."""
        out = [b""] * len(pieces)
        order = []
        for i, piece in enumerate(pieces):
            if (whole := self.ids.get(piece)) is not None:
                out[i] = whole.to_bytes(4, "little")
            elif len(piece) > LONG_PIECE:
                out[i] = self._merge_long(self.single[np.frombuffer(piece, np.uint8)]).astype("<u4").tobytes()
            else:
                order.append(i)
        order.sort(key=lambda i: len(pieces[i]))
        for first in range(0, len(order), MATRIX_ROWS):
            rows = order[first:first + MATRIX_ROWS]
            lengths = np.array([len(pieces[i]) for i in rows])
            ids = np.full((len(rows), lengths[-1]), -1, np.int32)
            ids[np.arange(lengths[-1]) < lengths[:, None]] = self.single[np.frombuffer(b"".join(pieces[i] for i in rows), np.uint8)]
            for number, merged in self._merge_rows(ids):
                kept = merged >= 0
                data, ends = merged[kept].astype("<u4").tobytes(), 4 * np.cumsum(kept.sum(axis=1))
                for n, a, b in zip(number.tolist(), [0, *ends.tolist()], ends.tolist()):
                    out[rows[n]] = data[a:b]
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, packed as in encode_pieces."""
        pieces = list(map(split, texts))
        if len(self.seen) > REMEMBERED:
            self.seen.clear()
        new = [x for x in set().union(*pieces) if x not in self.seen]
        self.seen.update(zip(new, self.encode_pieces([x.encode() for x in new])))
        return [b"".join(map(self.seen.__getitem__, x)) for x in pieces]

    def decode(self, packed: bytes) -> bytes:
        """The bytes that packed token ids stand for."""
        ids = np.frombuffer(packed, "<u4")
        lengths = self.lengths[ids]
        shift = self.starts[ids] - (np.cumsum(lengths) - lengths)
        return self.bytes[np.repeat(shift, lengths) + np.arange(lengths.sum())].tobytes()


@lru_cache(maxsize=2)
def load(path: str) -> ByteBpe:
    """The vocabulary of a rank file, read once in each process."""
    return ByteBpe(path)


def text_slices(batch: pa.RecordBatch, most: int = SLICE_CHARS) -> Iterator[pa.RecordBatch]:
    """Cut a batch with a text column into slices of few bytes of text, one row at least."""
    part = np.cumsum(pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)) // most
    cuts = np.flatnonzero(np.diff(part, prepend=-1)).tolist()
    for a, b in zip(cuts, [*cuts[1:], len(part)]):
        yield batch.slice(a, b - a)


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """Encode each row's text and decode it again.

    Returns doc_id, token_ids (packed little-endian unsigned 32-bit integers)
    and decoded (the bytes that the ids stand for), one row per input row. A
    null text counts as empty and has no ids. Texts hold no special tokens:
    their strings are ordinary text. Repeated rows and null ids are kept; other
    columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(rank_file)
        for batch in batches:
            for part in text_slices(batch):
                packed = bpe.encode([text or "" for text in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(packed, pa.binary()),
                                                  pa.array(map(bpe.decode, packed), pa.binary())],
                                                 ["doc_id", "token_ids", "decoded"])

    source = docs.select("doc_id", "text")
    return source.mapInArrow(run, StructType([source.schema["doc_id"], StructField("token_ids", BinaryType()),
                                              StructField("decoded", BinaryType())]))


def token_digests(encoded: DataFrame) -> DataFrame:
    """Token count and digests of ids and decoded bytes of encoded documents."""
    return encoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of all documents under the default vocabulary."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    return token_digests(encode_documents(read_table(spark, data_dir, "documents"), path))
