"""Whiten embeddings: project them on their strongest directions, each scaled to unit variance.

The rows live in a distributed block matrix. Its transpose times itself gives
the scatter, which is small enough to take apart on the driver; a second
product projects all rows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.common import read_table, write_stage

#: Directions kept.
COMPONENTS = 8
#: Rows in one block, and blocks whose products are added up in one task.
BLOCK_ROWS, BLOCKS_A_TASK = 4096, 32
#: Fixed-point form of the entries: steps in a unit, and the value that zero has.
STEPS, ZERO = 1024, 100_000
#: Larger entries don't fit the fixed-point form.
LARGEST_ENTRY = 2.0 ** 31


class Whitening(NamedTuple):
    """Row count, exact column sums, variance in all directions, and the kept directions with their variances."""
    n: int
    sums: list[int]
    total: float
    variances: np.ndarray
    directions: np.ndarray


def fixed_point(vectors: DataFrame) -> DataFrame:
    """vec_id and the entries as whole numbers (`entries`) of all usable vectors.

    Leaves out vectors that are null or empty, or hold null, non-finite or
    immense numbers, and vectors of another size than most (of the sizes that
    are most frequent, the largest counts).
    """
    usable = vectors.where(F.size("embedding") > 0).where(
        F.forall("embedding", lambda x: F.coalesce(F.abs(x) < LARGEST_ENTRY, F.lit(False))))
    entries = F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS).cast("long") + ZERO)
    rows = write_stage(usable.select("vec_id", entries.alias("entries"), F.spark_partition_id().alias("part"),
                                     F.monotonically_increasing_id().alias("place")), "whole-vectors")
    size = rows.groupBy(F.size("entries").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.where(F.size("entries") == (size["size"] if size else 0))


def _numbered(rows: DataFrame) -> DataFrame:
    """Rows with consecutive numbers, from the part and the place that they were written with."""
    parts = rows.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    before = parts.select("part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    in_part = F.row_number().over(Window.partitionBy("part").orderBy("place"))
    return rows.withColumn("in_part", in_part).join(before, "part").withColumn("row", F.col("before") + F.col("in_part") - 1)


def _block_matrix(rows: DataFrame, values: Column) -> BlockMatrix:
    numbered = MLUtils.convertVectorColumnsFromML(rows.select("row", array_to_vector(values).alias("vector")), "vector")
    return IndexedRowMatrix(numbered).toBlockMatrix(BLOCK_ROWS, 1024)


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """The transpose times the matrix. Products of blocks are added up in many tasks first."""
    splits = max(1, matrix.numRowBlocks // BLOCKS_A_TASK)
    # The Python class has no argument for the number of splits, so the wrapped matrix is called.
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, 1024, 1024).toLocalMatrix().toArray()


def _project(matrix: BlockMatrix, directions: np.ndarray, spark: SparkSession) -> DataFrame:
    """Row number and products with the directions, as an array."""
    size, count = directions.shape
    blocks = [((first // 1024, 0), Matrices.dense(len(part), count, part.ravel(order="F")))
              for first in range(0, size, 1024) for part in [directions[first:first + 1024]]]
    projected = matrix.multiply(BlockMatrix(spark.sparkContext.parallelize(blocks), 1024, count)).toIndexedRowMatrix()
    # Rows as a DataFrame; the `rows` of the Python class would pass them through Python.
    rows = callMLlibFunc("getIndexedRows", projected._java_matrix_wrapper._java_model)
    return rows.select(F.col("index").alias("row"), vector_to_array("vector").alias("whitened"))


def whiten(rows: DataFrame, components: int = COMPONENTS) -> tuple[DataFrame, Whitening]:
    """Whiten rows of whole numbers, as `fixed_point` returns them.

    Returns the rows (vec_id, entries, whitened) and the fitted whitening. The
    signs of the directions are arbitrary, but the same for all rows. Directions
    without spread have null values. There are no more of them than entries.
    """
    spark, numbered = rows.sparkSession, write_stage(_numbered(rows), "numbered-vectors")
    first = numbered.select(F.size("entries").alias("size")).first()
    if first is None:
        return rows.select("vec_id", "entries", F.array().cast("array<double>").alias("whitened")), Whitening(0, [], 0.0, np.zeros(0), np.zeros((0, 0)))
    count, *sums = numbered.agg(F.count(F.lit(1)), *(F.sum(F.col("entries")[i]) for i in range(first["size"]))).first()
    means = F.array(*(F.lit(total / count) for total in sums))
    matrix = _block_matrix(numbered, F.zip_with("entries", means, lambda x, mean: x - mean))
    covariance = _scatter(matrix) / count
    variances, directions = np.linalg.eigh(covariance)
    variances, directions = variances[::-1][:components], directions[:, ::-1][:, :components]
    spread = variances > variances[0] * len(sums) * np.finfo(float).eps
    scaled = directions / np.sqrt(np.where(spread, variances, 1.0))
    known = F.array(*(F.lit(bool(kept)) for kept in spread))
    projected = _project(matrix, scaled, spark).withColumn("whitened", F.zip_with("whitened", known, lambda x, kept: F.when(kept, x)))
    result = write_stage(numbered.join(projected, "row").select("vec_id", "entries", "whitened"), "whitened-vectors")
    return result, Whitening(count, sums, float(np.trace(covariance)), variances, directions)


def identity_error(whitened: DataFrame, spread: list[int]) -> float:
    """Largest difference between the covariance of the whitened columns and the identity."""
    column = [F.col("whitened")[i] for i in spread]
    pairs = [(a, b) for a in range(len(spread)) for b in range(a + 1)]
    found = whitened.agg(*(F.covar_pop(column[a], column[b]) for a, b in pairs)).first() if pairs else []
    return max((abs(value - (a == b)) for value, (a, b) in zip(found, pairs)), default=0.0)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight strongest whitened components of each embedding, one row each, with measures of the fit.

    `deviation` is the exact squared distance of a vector's whole numbers from
    their mean, times n squared; null where that outgrows 64 bits.
    """
    rows, fit = whiten(fixed_point(read_table(spark, data_dir, "embeddings")))
    with_spread = [i for i, variance in enumerate(fit.variances) if variance > fit.variances[0] * len(fit.sums) * np.finfo(float).eps]
    error = identity_error(rows, with_spread)
    sums = F.array(*(F.lit(total).cast("long") for total in fit.sums)).cast("array<bigint>")
    apart = F.zip_with("entries", sums, lambda x, total: F.try_subtract(F.try_multiply(F.lit(fit.n).cast("long"), x), total))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, x: F.try_add(total, F.try_multiply(x, x)))
    shares = F.array(*(F.lit(float(variance / fit.total) if fit.total else 0.0) for variance in fit.variances)).cast("array<double>")
    return (rows.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error")))
