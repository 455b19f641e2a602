"""Find benchmark passages in documents with the q-gram lemma.

A passage with few edits still shares many q-grams with its source, and their
positions lie on neighbouring diagonals (place in the document minus place in
the item). Shared q-grams are counted in overlapping diagonal bands. Regions
with as many as the edit budget implies are kept and verified by a banded
alignment.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kestrel.llm.byte_bpe import text_slices
from kestrel.llm.common import read_table, write_stage

#: Characters in a q-gram, in a window of an item, and edits allowed per character.
Q, WINDOW, EDIT_RATE = 12, 100, 0.05
#: Characters of benchmark text that are indexed and sent to tasks at once.
BLOCK_CHARS = 1_000_000
FILTER_BITS = 22
#: Windows of an item that are aligned side by side.
WINDOWS_AT_ONCE = 4096


def normalise(text: str | None) -> str:
    """Lower case, with one space for each run of white space."""
    return " ".join((text or "").lower().split())


def _codes(texts: list[str]) -> np.ndarray:
    """Code points of texts, each followed by a null character."""
    return np.frombuffer("".join(text.replace("\0", " ") + "\0" for text in texts).encode("utf-32-le"), np.uint32)


def _hashes(codes: np.ndarray) -> np.ndarray:
    """32-bit hash of the Q characters from each place on."""
    out, width, factor = codes * np.uint32(0x9E3779B1), 1, 0x85EBCA6B
    powers = {1: out}
    while 2 * width <= Q:
        out = out[:-width] * np.uint32(factor) + out[width:]
        width, factor = 2 * width, factor * 0xC2B2AE35 & 0xFFFFFFFF
        powers[width] = out
    while width < Q:
        more = max(w for w in powers if width + w <= Q)
        n = len(codes) - width - more + 1
        out = out[:n] * np.uint32(0x27D4EB2F) + powers[more][width:width + n]
        width += more
    return out ^ out >> np.uint32(15)


def edit_budget(length):
    """Edits allowed in a window of so many characters; the q-gram lemma still asks for a shared q-gram."""
    return np.minimum((np.asarray(length) * EDIT_RATE).astype(np.int64), np.maximum(length - Q, 0) // Q)


def window_edits(items: np.ndarray, firsts: np.ndarray, length: int, codes: np.ndarray, low: int, width: int) -> np.ndarray:
    """Fewest edits that turn each window of `length` characters of `items` into a part of `codes`.

    Windows start at `firsts`. An alignment keeps to `width` diagonals (place in
    the text minus place in the item) from `low` on. All windows are aligned side by side.
    """
    steps = np.arange(width)[:, None]
    row = np.zeros((width, len(firsts)), np.int32)
    for i in range(length):
        text = codes[np.clip(firsts + i + low + steps, 0, len(codes) - 1)]
        new = row + (text != items[firsts + i])
        new[:-1] = np.minimum(new[:-1], row[1:] + 1)
        row = np.minimum.accumulate(new - steps, axis=0) + steps
    return row.min(axis=0)


@dataclass
class PassageIndex:
    """Q-gram index of a block of benchmark items, held one after the other in `codes`."""

    codes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    places: np.ndarray
    filter: np.ndarray

    @classmethod
    def build(cls, items: list[str | None]) -> PassageIndex:
        """Index items of Q characters or more; a shorter one can't be told from chance and never matches."""
        texts = [normalise(item) for item in items]
        codes = _codes([*texts, " " * Q])
        lengths = np.array([len(text) for text in texts], np.int64)
        starts = np.cumsum(lengths + 1) - lengths - 1
        places = np.concatenate([np.arange(a, a + n - Q + 1) for a, n in zip(starts, lengths)] or [np.zeros(0, np.int64)])
        hashes = _hashes(codes)[places]
        order = np.argsort(hashes, kind="stable")
        seen = np.zeros(1 << FILTER_BITS, bool)
        seen[hashes >> np.uint32(32 - FILTER_BITS)] = True
        return cls(codes, starts, lengths, hashes[order], places[order], seen)

    def _shared(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in `codes` and in the items that hold the same q-gram."""
        hashes = _hashes(codes)
        at = np.flatnonzero(self.filter[hashes >> np.uint32(32 - FILTER_BITS)])
        low, high = (np.searchsorted(self.hashes, hashes[at], side) for side in ("left", "right"))
        count = high - low
        rank = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        return np.repeat(at, count), self.places[rank]

    def _holds(self, codes: np.ndarray, item: int, text_at: np.ndarray, item_at: np.ndarray, low: int, width: int) -> bool:
        """Whether shared q-grams of one band, `width` diagonals from `low` on, belong to a passage within the edit budget of an item's window."""
        length = min(WINDOW, self.lengths[item])
        budget, grams = edit_budget(length), length - Q + 1
        order = np.lexsort((item_at, text_at - item_at))
        line, place = (text_at - item_at)[order], item_at[order]
        ends = slice(grams - 1, None), slice(None, max(0, len(place) - grams + 1))
        if ((line[ends[0]] == line[ends[1]]) & (place[ends[0]] - place[ends[1]] == grams - 1)).any():
            return True  # word for word
        place = np.sort(item_at)
        firsts = np.arange(max(self.starts[item], place[0] - length + Q), min(self.starts[item] + self.lengths[item] - length, place[-1]) + 1)
        inside = np.searchsorted(place, firsts + grams) - np.searchsorted(place, firsts)
        firsts = firsts[inside >= grams - budget * Q]
        return any((window_edits(self.codes, firsts[n:n + WINDOWS_AT_ONCE], length, codes, low, width) <= budget).any()
                   for n in range(0, len(firsts), WINDOWS_AT_ONCE))

    def find(self, texts: list[str | None]) -> list[tuple[int, int]]:
        """(text number, item number) for each text that holds a passage of an item."""
        margin = " " * WINDOW  # regions then never leave the array
        codes = _codes([margin, *map(normalise, texts), margin])
        text_at, item_at = self._shared(codes)
        owner = np.searchsorted(np.flatnonzero(codes == 0), text_at) - 1
        item = np.searchsorted(self.starts, item_at, "right") - 1
        width = edit_budget(np.minimum(self.lengths, WINDOW))[item] + 1
        least = np.minimum(self.lengths, WINDOW) - Q + 1 - edit_budget(np.minimum(self.lengths, WINDOW)) * Q
        found = set()
        for half in (0, 1):  # bands are two widths wide and overlap by one
            band = ((text_at - item_at + len(self.codes)) // width + half) // 2
            order = np.lexsort((band, item, owner))
            key = np.stack([owner, item, band])[:, order]
            cuts = np.flatnonzero((np.diff(key, axis=1, prepend=-1) != 0).any(axis=0))
            ends = np.r_[cuts[1:], key.shape[1]]
            enough = ends - cuts >= least[key[1, cuts]]
            for a, b in zip(cuts[enough].tolist(), ends[enough].tolist()):
                pair = int(key[0, a]), int(key[1, a])
                step = int(width[order[a]])
                low = (2 * int(key[2, a]) - half) * step - len(self.codes)
                if pair not in found and self._holds(codes, pair[1], text_at[order[a:b]], item_at[order[a:b]], low, 2 * step):
                    found.add(pair)
        return sorted(found)


def item_blocks(benchmark: DataFrame) -> Iterator[list]:
    """Benchmark rows (item_id, text) in blocks of bounded text, one row at least."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        if block and size + len(row["text"] or "") > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append(row)
        size += len(row["text"] or "")
    if block:
        yield block


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs (doc_id, item_id) where a document holds a passage of a benchmark item.

    A passage is a whole item, or a window of WINDOW characters of a longer
    one, found again with at most EDIT_RATE edits per character; case and runs
    of white space don't matter. Null texts hold nothing. Repeated rows give
    repeated pairs. The benchmark is taken in blocks, each sent to all tasks,
    so neither table needs to fit in memory.
    """
    spark, source = docs.sparkSession, docs.select("doc_id", "text")
    schema = StructType([source.schema["doc_id"], benchmark.schema["item_id"]])
    found = spark.createDataFrame([], schema)
    for block in item_blocks(benchmark):
        shared = spark.sparkContext.broadcast((PassageIndex.build([row["text"] for row in block]),
                                               pa.array([row["item_id"] for row in block])))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index, items = shared.value
            for batch in batches:
                for part in text_slices(batch):
                    pairs = np.array(index.find(part.column("text").to_pylist()), np.int64).reshape(-1, 2)
                    yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(pairs[:, 0])),
                                                      items.take(pa.array(pairs[:, 1]))], ["doc_id", "item_id"])

        found = found.unionByName(write_stage(source.mapInArrow(run, schema), "benchmark-passages"))
        shared.unpersist()
    return found


def mark_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: doc_id, contaminated, and item_ids, the sorted benchmark items it holds passages of.

    Rows that repeat a doc_id share their items. An empty benchmark marks nothing.
    """
    items = (find_passages(docs, benchmark).groupBy("doc_id")
             .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids")).withColumnRenamed("doc_id", "found_id"))
    return (docs.select("doc_id").join(items, F.col("doc_id").eqNullSafe(F.col("found_id")), "left")
            .select("doc_id", F.col("found_id").isNotNull().alias("contaminated"),
                    F.coalesce("item_ids", F.array().cast(items.schema["item_ids"].dataType)).alias("item_ids")))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and of which items."""
    return mark_contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
