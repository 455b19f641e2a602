"""Remove passages that an earlier document already holds, found with suffix arrays.

Every string of SPAN bytes contains one anchor: its least hashed run of ANCHOR
bytes. Equal strings have equal anchors, so texts are cut into segments that
share an anchor, and only segments with a common anchor are compared. Segments
that are equal as a whole are settled by their hashes. For the rest, a suffix
array brings equal strings next to each other.

The array is built by grouping. Suffixes start in groups by their first byte.
From the highest group down, each suffix looks up the nearest smaller one before
it, and those are moved up within their group, which sorts all suffixes by their
longest Lyndon prefix. One pass in ascending order then places each suffix in
its group by the suffix that follows its prefix.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from kestrel.llm.byte_bpe import text_slices
from kestrel.llm.common import read_table, write_stage

#: Bytes of a string that counts as repeated, and of the anchors in it.
SPAN, ANCHOR = 50, 16
#: Bytes of text per bucket of anchors.
BUCKET_BYTES = 16_000_000
#: Strings of a segment that are compared together, and bytes of segments that are compared at once.
STEP, ARRAY_BYTES = 9, 2_000_000
#: Most segments of one anchor that are compared in one task: as many as fill ARRAY_BYTES.
GROUP_SEGMENTS = ARRAY_BYTES // (2 * SPAN - ANCHOR)
MARK = np.dtype([("anchor", "<u8"), ("content", "<u8"), ("doc", "<i8"), ("start", "<u4"), ("n", "<u2"), ("at", "<u2")])
#: What travels of each mark; its bucket tells anchors of equal number apart.
SENT = np.dtype([("anchor", "<u4"), ("content", "<u8"), ("doc", "<i8"), ("start", "<u4"), ("n", "u1"), ("at", "u1")])
#: Consecutive repeated strings of a document: offset of the first, and their number.
RUN = np.dtype([("start", "<u4"), ("n", "<u4")])
SETTLED, COMPARED, CROWDED = range(3)
#: Stands for the anchor's place in marks that are settled before they travel.
DONE = 255
PLACE_BITS = 24
#: Odd multiplier of the rolling hashes, and its inverse modulo 2^64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def suffix_array(symbols: list[int]) -> list[int]:
    """Suffixes of a list of small integers in ascending order; the last symbol is the single least one."""
    n = len(symbols)
    order = sorted(range(n), key=symbols.__getitem__)
    place, group, size, before = [0] * n, [0] * n, [0] * n, [-1] * n
    first = 0
    for at, i in enumerate(order):
        if symbols[i] != symbols[order[first]]:
            first = at
        place[i], group[i] = at, first
        size[first] += 1
    end = n
    while end:
        low = group[order[end - 1]]
        followed: dict[int, int] = {}
        for i in sorted(order[low:end]):
            j = i - 1
            while j >= 0 and group[j] >= low:
                j = before[j]
            before[i] = j
            if j >= 0:
                followed[j] = followed.get(j, 0) + 1
        by_count: dict[int, list[int]] = {}
        for i, count in followed.items():
            by_count.setdefault(count, []).append(i)
        for count in sorted(by_count, reverse=True):
            moved: dict[int, list[int]] = {}
            for i in by_count[count]:
                old = group[i]
                size[old] -= 1
                last, at = old + size[old], place[i]
                other = order[last]
                order[at], order[last], place[other], place[i] = other, i, at, last
                moved.setdefault(old, []).append(i)
            for old, members in moved.items():
                new = old + size[old]
                size[new] = len(members)
                for i in members:
                    group[i] = new
        end = low
    # The longest Lyndon prefix of a suffix ends where the next one of no higher group starts.
    waiting: list[list[int]] = [[] for _ in range(n + 1)]
    stack: list[int] = []
    for i in range(n):
        while stack and group[i] <= group[stack[-1]]:
            waiting[i].append(stack.pop())
        stack.append(i)
    waiting[n] = stack
    out, heads = [-1] * n, {g: g for g in group}
    for i in waiting[n]:
        out[heads[group[i]]] = i
        heads[group[i]] += 1
    for at in range(n):
        for i in waiting[out[at]]:
            out[heads[group[i]]] = i
            heads[group[i]] += 1
    return out


def _least_places(hashes: np.ndarray) -> np.ndarray:
    """Place of the least hashed anchor in each string of SPAN bytes.

    Hash and place share one number, so that one minimum finds both. Long texts
    are taken in pieces whose places fit PLACE_BITS.
    """
    wanted, found = SPAN - ANCHOR + 1, []
    piece = (1 << PLACE_BITS) - wanted + 1
    for first in range(0, len(hashes) - wanted + 1, piece):
        part, width = hashes[first:first + piece + wanted - 1], 1
        least = part >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | np.arange(len(part), dtype=np.uint64)
        while 2 * width <= wanted:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width  # least of so many anchors from each place on
        least = np.minimum(least[:len(least) - (wanted - width)], least[wanted - width:])
        found.append((least & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64) + first)
    return np.concatenate(found)


def segments(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Segments of joined texts that stop at `ends`: start, number of strings, place, anchor hash and content hash."""
    if len(data) < SPAN:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    value = (np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93) ^ np.uint64(0xA5A5F00DCAFE1234))[data]
    hashes, width, factor = value, 1, BASE
    while width < ANCHOR:
        hashes = hashes[:-width] * np.uint64(factor) + hashes[width:]
        width, factor = 2 * width, factor * factor & (1 << 64) - 1
    hashes = (hashes ^ hashes >> np.uint64(31)) * np.uint64(BASE)
    anchor = _least_places(hashes)
    whole = np.ones(len(anchor) + 1, bool)
    for back in range(1, SPAN):  # strings that run over the end of a text
        at = ends - back
        whole[at[(at >= 0) & (at < len(anchor))]] = False
    place = np.flatnonzero(whole[:-1])
    cut = np.flatnonzero((np.diff(anchor[place], prepend=-1) != 0) | (np.diff(place, prepend=-2) != 1))
    start, count = place[cut], np.diff(np.r_[cut, len(place)])
    powers = np.cumprod(np.r_[np.uint64(1), np.full(len(data), BASE, np.uint64)])
    undo = np.cumprod(np.r_[np.uint64(1), np.full(len(data), INVERSE, np.uint64)])
    sums = np.r_[np.uint64(0), np.cumsum(value * powers[:-1])]
    content = (sums[start + count + SPAN - 1] - sums[start]) * undo[start] ^ count.astype(np.uint64)
    return start, count, anchor[start] - start, hashes[anchor[start]], content


def _repeated_here(anchor: np.ndarray, content: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which segments equal one of a smaller document among the same texts."""
    key = anchor ^ content * np.uint64(BASE)
    order = np.lexsort((doc, key))
    new = np.r_[True, key[order][1:] != key[order][:-1]][:len(order)]
    repeated = np.empty(len(order), bool)
    repeated[order] = doc[order] > doc[order][np.flatnonzero(new)][np.cumsum(new) - 1]
    return repeated


def _anchors(docs: DataFrame, buckets: int) -> DataFrame:
    """Packed segment marks by bucket of their anchors.

    Segments that repeat within the texts of one call are settled there. They
    travel to any bucket, so a line that all documents share sends only one mark
    for each call to its own.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                texts = [(text or "").encode() for text in part.column("text").to_pylist()]
                ends = np.cumsum([len(text) for text in texts])
                ids = part.column("doc_id").to_numpy(zero_copy_only=False)
                start, count, at, anchor, content = segments(np.frombuffer(b"".join(texts), np.uint8), ends)
                owner = np.searchsorted(ends, start, "right")
                marks = np.empty(len(start), SENT)
                marks["anchor"], marks["content"], marks["doc"], marks["n"], marks["at"] = anchor >> np.uint64(32), content, ids[owner], count, at
                marks["start"] = start - np.r_[0, ends][owner]
                done = _repeated_here(anchor, content, marks["doc"])
                marks["at"][done] = DONE
                bucket = np.where(done, marks["doc"] % buckets, (anchor % np.uint64(buckets)).astype(np.int64))
                order = np.argsort(bucket, kind="stable")
                cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1)).tolist()
                rows = [marks[order[a:b]].tobytes() for a, b in zip(cuts, [*cuts[1:], len(order)])]
                yield pa.RecordBatch.from_arrays([pa.array(bucket[order][cuts]), pa.array(rows, pa.binary())], ["bucket", "marks"])

    return docs.select("doc_id", "text").mapInArrow(run, "bucket long, marks binary")


def _shared(marks: np.ndarray) -> dict[int, np.ndarray]:
    """Marks of one bucket by what becomes of them.

    Settled ones repeat an earlier document's segment. The first ones of each
    content may hold parts of others, and are compared; those of an anchor with
    very many of them are crowded.
    """
    done, marks = marks[marks["at"] == DONE], marks[marks["at"] != DONE]
    marks = marks[np.lexsort((marks["doc"], marks["content"], marks["anchor"]))]
    new_anchor = np.r_[True, marks["anchor"][1:] != marks["anchor"][:-1]][:len(marks)]
    new_content = new_anchor | np.r_[True, marks["content"][1:] != marks["content"][:-1]][:len(marks)]
    first = marks["doc"][np.flatnonzero(new_content)][np.cumsum(new_content) - 1]
    contents = np.add.reduceat(new_content, np.flatnonzero(new_anchor), dtype=np.int64)[np.cumsum(new_anchor) - 1]
    compared = (marks["doc"] == first) & (contents > 1)
    return {SETTLED: np.concatenate([done, marks[marks["doc"] > first]]), COMPARED: marks[compared & (contents <= GROUP_SEGMENTS)],
            CROWDED: marks[compared & (contents > GROUP_SEGMENTS)]}


def _compared_marks(anchors: DataFrame) -> DataFrame:
    """A row for each mark that matters, with its kind: the run of a settled one, the whole mark of others."""
    def run(table: pa.Table) -> pa.Table:
        marks = np.frombuffer(b"".join(table.column("marks").to_pylist()), SENT).astype(MARK)
        marks["anchor"] |= np.uint64(table.column("bucket")[0].as_py() << 32)
        parts = []
        for kind, found in _shared(marks).items():
            packed = _runs(found["start"], found["n"]) if kind == SETTLED else found
            parts.append(pa.table({"doc_id": found["doc"], "kind": np.full(len(found), kind, np.int32), "marks": _one_each(packed)}))
        return pa.concat_tables(parts)

    return anchors.groupBy("bucket").applyInArrow(run, "doc_id long, kind int, marks binary")


def _one_each(packed: np.ndarray) -> pa.Array:
    """The bytes of each element of an array."""
    ends = np.arange(len(packed) + 1, dtype=np.int64) * packed.itemsize
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(packed), [None, pa.py_buffer(ends), pa.py_buffer(packed.tobytes())]).cast(pa.binary())


def _runs(start: np.ndarray, n: np.ndarray | int) -> np.ndarray:
    runs = np.empty(len(start), RUN)
    runs["start"], runs["n"] = start, n
    return runs


def _segment_texts(docs: DataFrame, compared: DataFrame) -> DataFrame:
    """Text of each segment to compare."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, packed in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "marks"))):
                data = (text or "").encode()
                for anchor, _, _, start, n, at in np.frombuffer(b"".join(packed), MARK).tolist():
                    rows.append((anchor, doc, start, at, data[start:start + n + SPAN - 1]))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns[:4]] + [pa.array(columns[4], pa.binary())],
                                             ["anchor", "doc_id", "start", "at", "segment"])

    marks = compared.groupBy("doc_id").agg(F.collect_list("marks").alias("marks"))
    return docs.join(marks, "doc_id").select("doc_id", "text", "marks").mapInArrow(
        run, "anchor long, doc_id long, start long, at long, segment binary")


def least_owners(texts: list[bytes], owners: list[int]) -> list[list[int]]:
    """For each string of SPAN bytes in each text, the least owner of a text that holds it, from a suffix array."""
    symbols, place = [], []
    for k, text in enumerate(texts):
        symbols += [b + 2 for b in text]
        symbols.append(1)
        place += [(k, i) for i in range(len(text) - SPAN + 1)]
        place += [None] * SPAN
    symbols.append(0)
    place.append(None)
    least = [[owner] * (len(text) - SPAN + 1) for text, owner in zip(texts, owners)]
    equal, string = [], None

    def settle() -> None:
        if len(equal) > 1:
            owner = min(owners[k] for k, _ in equal)
            for k, i in equal:
                least[k][i] = owner

    for k, i in filter(None, map(place.__getitem__, suffix_array(symbols))):
        if (now := texts[k][i:i + SPAN]) != string:
            settle()
            equal, string = [], now
        equal.append((k, i))
    settle()
    return least


def repeated_strings(held: list[tuple[int, int, bytes]]) -> Iterator[tuple[int, int]]:
    """(row number, offset) of every string that a segment with a smaller owner holds too, from (owner, anchor's place, segment).

    Strings whose distances to the anchor are alike share all but a few bytes.
    Where no other owner has those bytes, there is nothing to compare.
    """
    cores: dict[bytes, dict[bytes, list[tuple[int, int]]]] = {}
    for k, (_, at, text) in enumerate(held):
        last = len(text) - SPAN
        for block in range((at - last) // STEP, at // STEP + 1):
            high = at - block * STEP
            piece = text[max(0, high - STEP + 1):min(last, high) + SPAN]
            cores.setdefault(text[high:high + SPAN - STEP + 1], {}).setdefault(piece, []).append((k, max(0, high - STEP + 1)))
    for pieces in cores.values():
        if len({held[k][0] for places in pieces.values() for k, _ in places}) < 2:
            continue
        owners = [min(held[k][0] for k, _ in places) for places in pieces.values()]
        alone = len(pieces) == 1  # equal as a whole
        found = [owners * (len(text) - SPAN + 1) for text in pieces] if alone else least_owners(list(pieces), owners)
        for places, least in zip(pieces.values(), found):
            for k, first in places:
                yield from ((k, first + i) for i, owner in enumerate(least) if owner < held[k][0])


def _compare(segs: DataFrame) -> DataFrame:
    """Packed runs (doc_id, marks) of strings that another segment of the same anchor and a smaller doc_id holds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def result() -> pa.RecordBatch:
            found: dict[int, list[int]] = {}
            for k, offset in repeated_strings([(row[1], row[3], row[4]) for row in held]):
                found.setdefault(held[k][1], []).append(held[k][2] + offset)
            packed = [_runs(np.array(starts), 1).tobytes() for starts in found.values()]
            return pa.RecordBatch.from_arrays([pa.array(list(found), pa.int64()), pa.array(packed, pa.binary())], ["doc_id", "marks"])

        size = 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if size > ARRAY_BYTES and row[0] != held[-1][0]:
                    yield result()
                    held, size = [], 0
                held.append(row)
                size += len(row[4])
        yield result()

    return segs.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, "doc_id long, marks binary")


def _compare_crowded(segs: DataFrame) -> DataFrame:
    """The same for anchors with very many segments: their strings are dealt out one by one, so no task holds them all."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [run.tobytes() for run in _runs(batch.column("start").to_numpy(), 1)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(packed, pa.binary())], ["doc_id", "marks"])

    strings = segs.select("doc_id", "start", "segment", F.explode(F.sequence(F.lit(0), F.octet_length("segment") - SPAN)).alias("offset")).select(
        "doc_id", (F.col("start") + F.col("offset")).alias("start"), F.substring("segment", F.col("offset") + 1, F.lit(SPAN)).alias("string"))
    least = strings.groupBy("string").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most")
    return strings.join(least, "string").where("doc_id > least").select("doc_id", "start").mapInArrow(run, "doc_id long, marks binary")


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove each byte covered by a string of SPAN bytes that also starts in a document with a smaller doc_id.

    Returns one row per input row: doc_id, n_bytes, n_removed, n_spans (maximal
    removed runs), kept_sha256 and kept (the remaining bytes). doc_id is an
    integer. Null texts count as empty. Rows with one doc_id count as one
    document, so they don't repeat each other; a row without an id loses
    nothing. Strings are judged on the input, and never cross documents.
    """
    docs = docs.select("doc_id", "text")
    keyed = docs.where("doc_id is not null")  # one source for both joins, so its rows are shuffled once
    n_bytes = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    marks = write_stage(_compared_marks(_anchors(keyed, 1 + n_bytes // BUCKET_BYTES)), "segment-marks")
    repeats = (marks.where(F.col("kind") == SETTLED).select("doc_id", "marks")
               .unionByName(_compare(_segment_texts(keyed, marks.where(F.col("kind") == COMPARED))))
               .unionByName(_compare_crowded(_segment_texts(keyed, marks.where(F.col("kind") == CROWDED))))
               .groupBy("doc_id").agg(F.collect_list("marks").alias("runs")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, packed in zip(*(batch.column(c).to_pylist() for c in ("text", "runs"))):
                data = np.frombuffer((text or "").encode(), np.uint8)
                runs = np.frombuffer(b"".join(packed or []), RUN).astype([("start", "<i8"), ("n", "<i8")])
                change = np.bincount(runs["start"], minlength=len(data) + 1) - np.bincount(
                    runs["start"] + runs["n"] + SPAN - 1, minlength=len(data) + 1)
                gone = np.cumsum(change)[:-1] > 0
                kept = data[~gone].tobytes()
                rows.append((len(data), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()),
                             hashlib.sha256(kept).hexdigest(), kept))
            columns = list(zip(*rows)) or [()] * 5
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    joined = keyed.join(repeats, "doc_id", "left").select("doc_id", "text", "runs")
    joined = joined.unionByName(docs.where("doc_id is null"), allowMissingColumns=True)
    return joined.mapInArrow(run, StructType([docs.schema["doc_id"], *(StructField(c, LongType()) for c in ("n_bytes", "n_removed", "n_spans")),
                                              StructField("kept_sha256", StringType()), StructField("kept", BinaryType())]))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages that earlier ones hold."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).drop("kept")
