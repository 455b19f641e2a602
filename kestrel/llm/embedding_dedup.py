"""Near-duplicate embeddings by binary codes, with exact checks of what the codes can't rule out.

Vectors are turned by a random rotation, and a code keeps the sign of each
coordinate. Beside it stands a correction factor, the share of the vector that
lies along its code. Another vector's product with the code, divided by that
factor, estimates the cosine without bias. How far a pair at the threshold can
stray from its estimate is bounded, so only pairs whose estimate comes within
the bound are computed exactly, and the codes lose no link.

Only vectors with the same label are compared. Labels with many vectors are
cut into groups that share some signs, in several tables of groups, chosen so
that a pair at the threshold meets in at least one of them but for a stated
chance. Labels up to `COMPARED` distinct vectors are compared whole.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StructField, StructType

from kestrel.llm.common import read_table, write_stage
from kestrel.llm.components import connected_components, join_labels

#: Least cosine of linked vectors.
THRESHOLD = 0.98
#: Distinct vectors that each one is compared with, about, and the chance that a pair at the threshold shares no group.
COMPARED, MISSED = 1 << 14, 1e-4
#: Vectors in one chunk of a group that is split over tasks, and rows compared at a time.
CHUNK, TILE = 4096, 1024


def group_tables(n_vectors: int, threshold: float) -> tuple[int, int]:
    """Signs in a group's key, and number of tables, for a label with so many distinct vectors."""
    agree = 1 - math.acos(threshold) / math.pi
    bits, tables = 0, 1
    while tables * n_vectors > COMPARED << bits:
        bits += 1
        tables = math.ceil(math.log(MISSED) / math.log1p(-agree ** bits))
    return bits, tables


@lru_cache(maxsize=64)
def rotation(size: int, number: int) -> np.ndarray:
    """A random rotation, the same in every task."""
    turned, upper = np.linalg.qr(np.random.default_rng([size, number]).standard_normal((size, size)))
    return turned * np.sign(np.diag(upper))


def unit_vectors(column: pa.Array, size: int) -> np.ndarray:
    """Vectors of one size as rows of length one, in double precision."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def encode(units: np.ndarray, bits: int, tables: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes (packed signs), correction factors, and group keys (one column a table) of unit vectors."""
    size = units.shape[1]
    turned = units @ rotation(size, 0)
    signs = [turned > 0, *(units @ rotation(size, number) > 0 for number in range(1, -(-bits * tables // size)))]
    keys = np.hstack(signs)[:, :bits * tables].reshape(len(units), tables, bits) @ (1 << np.arange(bits))
    return np.packbits(signs[0], axis=1), np.abs(turned).sum(axis=1) / math.sqrt(size), keys.astype(np.int64)


def _encode_batches(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kinds = set(zip(batch.column("size").to_pylist(), batch.column("members").to_pylist()))
        for size, members in sorted(kinds):
            part = batch.filter(pc.and_(pc.equal(batch.column("size"), size), pc.equal(batch.column("members"), members)))
            codes, factors, keys = encode(unit_vectors(part.column("vector"), size), *group_tables(members, threshold))
            lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32), keys.ravel())
            yield pa.RecordBatch.from_arrays(
                [*(part.column(name) for name in ("label", "size", "owner", "copies", "vector")),
                 pa.array([code.tobytes() for code in codes], pa.binary()), pa.array(factors), lists],
                ["label", "size", "owner", "copies", "vector", "code", "factor", "keys"])


def link_vectors(units: np.ndarray, codes: np.ndarray, factors: np.ndarray, keys: np.ndarray, copies: np.ndarray,
                 left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Links between the rows `left` and `right`: how many each row has, and the first row it is connected to.

    A link counts once for each copy of the other vector. `keys` are the keys
    of earlier tables; pairs that share one were counted there.
    """
    size, links, labels = units.shape[1], np.zeros(len(units), np.int64), np.arange(len(units))
    signs = (np.unpackbits(codes, axis=1, count=size) * np.float32(2) - 1) / np.float32(math.sqrt(size))
    turned = (units @ rotation(size, 0)).astype(np.float32)
    # A vector within the threshold of another is at most that much further from its code.
    # In terms of the estimate: product / factor >= threshold - sin(angle) * sqrt(1 - factor^2) / factor.
    spread = math.sqrt(1 - threshold ** 2) * np.sqrt(np.maximum(0, 1 - factors ** 2))
    least = (threshold * factors - spread - 1e-5).astype(np.float32)
    one_side = left is right
    for first in range(0, len(left), TILE):
        rows = left[first:first + TILE]
        near = (turned[rows] @ signs[right].T >= least[right]) & (rows[:, None] != right)
        used_rows, used = near.any(axis=1), near.any(axis=0)
        rows, others = rows[used_rows], right[used]
        if not len(rows):
            continue
        linked = near[np.ix_(used_rows, used)] & (units[rows] @ units[others].T >= threshold)
        for key in keys.T:
            linked &= key[rows][:, None] != key[others]
        links[rows] += (linked @ copies[others].astype(np.float64)).astype(np.int64)
        if not one_side:
            links[others] += (copies[rows].astype(np.float64) @ linked).astype(np.int64)
        a, b = np.nonzero(linked & (labels[rows][:, None] != labels[others]))
        join_labels(labels, rows[a], others[b])
    return links, labels


def _link_group(group: pa.Table, threshold: float) -> pa.Table:
    """Links within one chunk, or between two chunks, of one group."""
    group = group.combine_chunks()
    low, high, table, size = (group[name][0].as_py() for name in ("low", "high", "table", "size"))
    own, owner = group["own"].to_numpy(), group["owner"].to_numpy()
    left = np.flatnonzero(own == low)
    codes = np.frombuffer(b"".join(group["code"].to_pylist()), np.uint8).reshape(len(own), -1)
    keys = group["keys"].combine_chunks().flatten().to_numpy().reshape(len(own), -1)[:, :table]
    links, labels = link_vectors(unit_vectors(group["vector"].combine_chunks(), size), codes, group["factor"].to_numpy(), keys,
                                 group["copies"].to_numpy(), left, left if low == high else np.flatnonzero(own == high), threshold)
    found = np.flatnonzero(links)
    return pa.table({"node": owner[found], "other": owner[labels[found]], "links": links[found]})


def find_near_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Vectors (vec_id, embedding, label) with equal labels and a cosine of `threshold` or more are linked.

    Returns one row per input row: vec_id, n_links (other rows linked
    directly), component_id (smallest vec_id that links reach, its own
    included) and kept (whether that is its own). Rows without a label or
    vec_id, and vectors that are null, zero, empty or hold null or non-finite
    numbers link with nothing. Vectors of different sizes are never linked.
    Equal vectors are compared once and counted as often as they occur.
    vec_id is an integer that names one vector; different vectors under one
    vec_id share their component. Other columns are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"), "label")
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    distinct = write_stage(usable.groupBy("label", "vector").agg(F.min("vec_id").alias("owner"), F.count(F.lit(1)).alias("copies"))
                           .withColumn("size", F.size("vector")), "distinct-vectors")
    sized = distinct.join(distinct.groupBy("label", "size").agg(F.count(F.lit(1)).alias("members")), ["label", "size"])
    fields = [distinct.schema[name] for name in ("label", "size", "owner", "copies", "vector")]
    coded = write_stage(sized.mapInArrow(lambda batches: _encode_batches(batches, threshold), StructType(
        [*fields, StructField("code", BinaryType()), StructField("factor", DoubleType()), StructField("keys", ArrayType(LongType()))])),
        "vector-codes")

    keyed, group = coded.select("*", F.posexplode("keys").alias("table", "key")), ["label", "size", "table", "key"]
    large = (keyed.groupBy(group).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > CHUNK)
             .select(*group, F.ceil(F.col("n") / CHUNK).alias("chunks")))
    chunks = F.coalesce("chunks", F.lit(1))
    dealt = (keyed.join(large, group, "left").withColumn("own", F.pmod(F.xxhash64("owner"), chunks))
             .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), chunks - 1)))
             .withColumn("low", F.least("own", "with")).withColumn("high", F.greatest("own", "with")).drop("with", "chunks"))
    found = write_stage(dealt.groupBy(*group, "low", "high").applyInArrow(
        lambda table: _link_group(table, threshold), "node long, other long, links long"), "vector-links")

    totals = found.groupBy(F.col("node").alias("owner")).agg(F.sum("links").alias("links"))
    roots = connected_components(found.select("node", "other")).withColumnRenamed("node", "owner")
    named = (distinct.join(totals, "owner", "left").join(roots, "owner", "left")
             .select("label", "vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("found_links"),
                     F.coalesce("component", "owner").alias("component")))
    match = (rows["label"] == named["label"]) & (rows["vector"] == named["vector"]) & rows["vec_id"].isNotNull()
    component = F.coalesce("component", "vec_id")
    return rows.join(named, match, "left").select(
        "vec_id", F.coalesce("found_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which embeddings are near copies of one another."""
    return find_near_vectors(read_table(spark, data_dir, "embeddings"))
