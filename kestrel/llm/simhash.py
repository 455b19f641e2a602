"""Near-duplicate detection by SimHash fingerprints and exact tiled comparison.

A fingerprint has one bit per position, set when over half of the text's
shingle hashes have it set. Two texts are linked when their fingerprints
differ in few bits. Distinct fingerprints are compared exactly: cut into four
blocks, two fingerprints that differ in two bits or fewer agree in at least
two blocks, so comparing those that share a pair of blocks loses no link.
Within such a group, tiles are compared by exclusive-or and bit counts, and
tile pairs are skipped when their population counts differ too much.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from kestrel.llm.common import read_table, write_stage
from kestrel.llm.components import connected_components, join_labels

#: Words in a shingle and bits in which linked fingerprints may differ.
SHINGLE_WORDS, MAX_BITS = 3, 2
#: Fingerprints in one numpy tile, and in one chunk of a group that is split over tasks.
TILE, CHUNK = 512, 4096


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's lower-cased word shingles; zero for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(42)), np.uint64)
    counts = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[part:part + (1 << 16), None].view(np.uint8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (as a signed 64-bit integer) of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((fingerprint(x.as_py(), shingle_words) for x in batch.column("text")), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    source = docs.select("doc_id", "text")
    return source.mapInArrow(run, StructType([source.schema["doc_id"], StructField("fingerprint", LongType())]))


def link_group(values: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """For uint64 fingerprints sorted by population count: the first member each one is connected to."""
    labels, ones = np.arange(len(values)), np.bitwise_count(values)
    for i in range(0, len(values), TILE):
        row = values[i:i + TILE]
        for j in range(i, len(values), TILE):
            if int(ones[j]) - int(ones[i + len(row) - 1]) > max_bits:
                break  # later tiles hold larger counts still
            close = np.bitwise_count(row[:, None] ^ values[None, j:j + TILE]) <= max_bits
            left, right = np.nonzero(close & (labels[i:i + len(row), None] != labels[None, j:j + TILE]))
            if len(left):
                join_labels(labels, left + i, right + j)
    return labels


def _link_sorted(batches: Iterator, max_bits: int) -> Iterator:
    """Links of consecutive groups (equal key and chunks); a group may span batches."""
    import pandas as pd

    held = None
    for frame in batches:
        held = frame if held is None else pd.concat([held, frame], ignore_index=True)
        last = (held[["key", "low", "high"]] == held[["key", "low", "high"]].iloc[-1]).all(axis=1).to_numpy()
        done, held = held[~last], held[last]
        yield _links(done, max_bits)
    if held is not None:
        yield _links(held, max_bits)


def _links(frame, max_bits: int):
    import pandas as pd

    values, owner = frame["fingerprint"].to_numpy().view(np.uint64), frame["owner"].to_numpy()
    groups = frame[["key", "low", "high"]].to_numpy()
    starts = np.flatnonzero(np.r_[True, (groups[1:] != groups[:-1]).any(axis=1)]) if len(frame) else np.zeros(0, int)
    ends = np.r_[starts[1:], len(frame)]
    node, other = [], []
    for a, b in zip(starts[ends - starts > 1], ends[ends - starts > 1]):
        labels = link_group(values[a:b], max_bits)
        linked = np.flatnonzero(labels != np.arange(b - a))
        node.append(owner[a:b][linked])
        other.append(owner[a:b][labels[linked]])
    return pd.DataFrame({"node": np.concatenate(node or [np.zeros(0, np.int64)]),
                         "other": np.concatenate(other or [np.zeros(0, np.int64)])})


def link_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (node, other) between owners of close fingerprints, from (fingerprint, owner).

    The links connect the same fingerprints as all close pairs would, in number
    at most one per fingerprint and group. A group of very many fingerprints is
    cut into chunks, and each pair of chunks is compared in a task of its own.
    """
    blocks = 2 * max_bits if max_bits > 1 else max_bits + 2
    width = 64 // blocks
    part = [F.shiftrightunsigned("fingerprint", width * i).bitwiseAND((1 << width) - 1) for i in range(blocks)]
    chosen = list(combinations(range(blocks), blocks - max_bits))
    keys = F.array(*(F.xxhash64(F.lit(n), *(part[i] for i in pair)) for n, pair in enumerate(chosen)))
    keyed = distinct.select("fingerprint", "owner", F.explode(keys).alias("key"))
    large = (keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > CHUNK)
             .select("key", F.ceil(F.col("n") / CHUNK).cast("int").alias("chunks")))
    own = F.pmod(F.xxhash64("fingerprint"), F.coalesce("chunks", F.lit(1))).cast("int")
    dealt = (keyed.join(large, "key", "left").withColumn("own", own)
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.coalesce("chunks", F.lit(1)) - 1)))
             .select("key", F.least("own", "with").alias("low"), F.greatest("own", "with").alias("high"),
                     "fingerprint", "owner"))
    return (dealt.repartition("key", "low", "high")
            .sortWithinPartitions("key", "low", "high", F.bit_count("fingerprint"), "fingerprint")
            .mapInPandas(lambda frames: _link_sorted(frames, max_bits), "node long, other long"))


def find_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Groups of documents (doc_id, text) connected by close fingerprints.

    Returns one row per input row: doc_id, fingerprint (16 hexadecimal digits)
    and component_id, the smallest doc_id that links reach. Null and empty
    texts have fingerprint zero and are linked like any other. doc_id is an
    integer; rows that repeat it are each returned, and a row without one joins
    its group but never names it. Other columns are ignored.
    """
    marks = write_stage(fingerprints(docs, shingle_words), "fingerprints")
    distinct = write_stage(marks.groupBy("fingerprint").agg(F.min("doc_id").cast("long").alias("owner")), "distinct-fingerprints")
    roots = connected_components(link_fingerprints(distinct.where("owner is not null"), max_bits))
    named = distinct.join(roots, distinct["owner"] == roots["node"], "left").select(
        "fingerprint", F.coalesce("component", "owner").alias("component_id"))
    return marks.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near copies of one another, by SimHash."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))
